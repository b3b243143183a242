"""The quality gate and the end-to-end run from raw batches to gold."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.commerce import ENTITIES
from tidemark.operators import quality
from tidemark.plans.bronze import BRONZE_COLUMNS, ingest, raw_tables_of, read_committed, run_clock
from tidemark.plans.concurrent import run_side_by_side
from tidemark.plans.gold import build_gold, row_counts
from tidemark.plans.silver import SilverStore, build_silver
from tidemark.session import new_run_folder, use_utc
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.versions import current_version, publish


class QualityGateFailed(RuntimeError):
    """Raised when a current-state table has duplicate or missing keys."""


def gate_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows, duplicate keys and missing keys per table, and whether it passes.

    Each table takes one grouped pass by key (partial counts map-side); the
    result has one row per table.
    """
    parts = []
    for name, (df, key) in tables.items():
        k = F.col("_key")
        summary = quality.duplicate_summary(df, F.col(key), null_key=k.isNull() | (k == ""))
        parts.append(
            summary.select(
                F.lit(name).alias("table_name"),
                "rows",
                F.col("duplicates").alias("duplicate_keys"),
                "null_keys",
                ((F.col("duplicates") == 0) & (F.col("null_keys") == 0)).alias("passed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def enforce_gate(report: DataFrame) -> list[dict]:
    """Check every table, then fail naming each failing table with its counts."""
    rows = [r.asDict() for r in report.collect()]
    failing = sorted((r for r in rows if not r["passed"]), key=lambda r: r["table_name"])
    if failing:
        names = ", ".join(r["table_name"] for r in failing)
        counts = "; ".join(f"{r['table_name']}: {r['rows']} rows, {r['duplicate_keys']} duplicate and {r['null_keys']} missing keys" for r in failing)
        raise QualityGateFailed(f"quality gate failed for: {names} ({counts})")
    return rows


def state_tables_of(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, str]]:
    return {
        spec.state_table: (read_table(spark, tables_dir, spec.state_table), spec.key) for spec in ENTITIES.values()
    }


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate rows for the current-state tables (returned even when the gate fails)."""
    return gate_report(state_tables_of(spark, tables_dir))


def _gated_gold(spark: SparkSession, store: SilverStore) -> DataFrame:
    """Check every current table of a store, then rebuild its gold tables; one row count per table."""
    current = {spec.name: store.read_state(spark, spec) for spec in ENTITIES.values()}
    enforce_gate(gate_report({ENTITIES[n].state_table: (df, ENTITIES[n].key) for n, df in current.items()}))
    tables = (current[name] for name in ("orders", "customers", "products", "transactions", "events"))
    return build_gold(spark, *tables, f"{store.root}/gold")


def raw_to_gold(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Raw batches to bronze, silver, a passed gate and the five gold tables.

    Every stage writes under one store folder; the gate runs over the
    published current tables before any gold table is written.
    """
    use_utc(spark)
    root = store_root or new_run_folder(spark, "store")
    run_ts = run_clock()
    bronze_path = table_path(root, "bronze_log")
    ingest(spark, raw_tables_of(spark, tables_dir), bronze_path, ingestion_ts=run_ts)
    bronze = read_committed(spark, bronze_path)
    store = SilverStore(root)
    run_side_by_side(
        {spec.name: (lambda spec=spec: build_silver(spark, spec, bronze, store, run_ts=run_ts)) for spec in ENTITIES.values()}
    )
    return _gated_gold(spark, store)


def daily_run(spark: SparkSession, raw_tables: Mapping[str, DataFrame], store: SilverStore) -> DataFrame:
    """Bring a store up to date with the raw batches: bronze, current tables, gate, gold.

    Only rows of landing files that the store's log does not hold are landed. Each entity
    then runs from its mark. A defect in any current table fails the run before a gold table
    is written. Started again after a stop at any point, the run lands and quarantines
    nothing twice. Returns the rows of every table of the store.
    """
    use_utc(spark)
    run_ts, path = run_clock(), table_path(store.root, "bronze_log")
    ingest(spark, dict(raw_tables), path, known_bronze=read_committed(spark, path), ingestion_ts=run_ts)
    bronze = read_committed(spark, path)
    run_side_by_side({spec.name: (lambda spec=spec: build_silver(spark, spec, bronze, store, run_ts=run_ts)) for spec in ENTITIES.values()})
    gold = _gated_gold(spark, store)
    return row_counts({"bronze_log": bronze} | {spec.state_table: store.read_state(spark, spec) for spec in ENTITIES.values()}).unionByName(gold)


def store_daily_run(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """One daily run on a store that holds the given log, marks and current tables.

    A new store takes these over first; one that has current tables is run on as it is.
    """
    use_utc(spark)
    store = SilverStore(store_root or new_run_folder(spark, "store"))
    adopted = {spec.name: (lambda spec=spec: store.adopt(spark, spec, read_table(spark, tables_dir, spec.state_table))) for spec in ENTITIES.values() if not current_version(spark, store.current(spec))}
    path = table_path(store.root, "bronze_log")
    if not current_version(spark, path):
        log = read_table(spark, tables_dir, "bronze_log").select(*BRONZE_COLUMNS)
        adopted["log"] = lambda: publish(log, path, "ingestion_date")
    if store.read_marks(spark).isEmpty():
        adopted["marks"] = lambda: read_table(spark, tables_dir, "load_marks").write.mode("append").parquet(store.marks)
    if adopted:
        run_side_by_side(adopted)
    return daily_run(spark, raw_tables_of(spark, tables_dir), store)
