"""Bronze to silver: the incremental current-state transform.

Per entity: parse the bronze payloads, keep versions at or after the stored
mark, keep the latest version per key, validate, quarantine the rejects with
their raw payload, report the run's counts, upsert the accepted rows into the
current table, publish the partitions that change as a new version, and only then
advance the mark.

Every step is safe to repeat: quarantine rows already stored are not stored
again, the upsert keeps the newer row whichever side it is on, and the mark
only moves once the table it describes is published. A run stopped at any
point can therefore simply be started again.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.commerce import CUSTOMERS, ENTITIES, ORDERS
from tidemark.operators import latest, quality
from tidemark.operators.marks import (
    MARKS_SCHEMA,
    append_mark,
    before_mark,
    current_marks,
    mark_micros,
    marks_as_micros,
    since_mark,
)
from tidemark.operators.merge import merge_latest, upsert_version
from tidemark.operators.typed import parse_payload, type_raw
from tidemark.plans.bronze import entity_rows, run_clock
from tidemark.plans.concurrent import run_side_by_side
from tidemark.session import new_run_folder, use_utc
from tidemark.sources.tables import read_optional, read_table, table_path
from tidemark.sources.versions import Version, current_version, publish, read_current
from tidemark.spec import EntitySpec

# Appends to the tables all entities share (report, marks) go one at a time:
# two jobs committing into the same folder at once would clash.
_SHARED_APPENDS = threading.Lock()

REPORT_SCHEMA = (
    "entity string, total_rows long, accepted_rows long, rejected_rows long, violations long, report_date date"
)


@dataclass(frozen=True)
class SilverStore:
    """Where the silver layer keeps its tables, under one root folder."""

    root: str

    def current(self, spec: EntitySpec) -> str:
        return f"{self.root}/current/{spec.state_table}"

    def quarantine(self, spec: EntitySpec) -> str:
        return table_path(f"{self.root}/quarantine", spec.name)

    @property
    def report(self) -> str:
        return table_path(self.root, "quality_report")

    @property
    def marks(self) -> str:
        return table_path(self.root, "load_marks")

    def read_state(self, spark: SparkSession, spec: EntitySpec) -> DataFrame:
        return read_current(spark, self.current(spec), spec.state_schema())

    def adopt(self, spark: SparkSession, spec: EntitySpec, rows: DataFrame) -> Version:
        """Publish rows from elsewhere as the entity's current table."""
        return publish(_placed(_conform(rows, spec.state_schema()), spec), self.current(spec), spec.partition_column)

    def read_marks(self, spark: SparkSession) -> DataFrame:
        return read_optional(spark, self.root, "load_marks", MARKS_SCHEMA)

    def read_quarantine(self, spark: SparkSession, spec: EntitySpec) -> DataFrame:
        return read_optional(spark, f"{self.root}/quarantine", spec.name, quarantine_schema(spec))

    def quarantine_total(self, spark: SparkSession) -> int:
        """Quarantine rows over all entities and runs; no quarantine yet counts 0."""
        return sum(self.read_quarantine(spark, spec).count() for spec in ENTITIES.values())


def quarantine_schema(spec: EntitySpec) -> str:
    return (
        spec.typed_schema()
        + ", source_system string, source_file string, ingestion_ts timestamp, batch_id string, payload string,"
        " rejection_reason string, rejected_date date"
    )


@dataclass
class SilverRun:
    entity: str
    total_rows: int = 0
    accepted_rows: int = 0
    rejected_rows: int = 0
    violations: int = 0
    mark_micros: int | None = None
    published: Version | None = None
    extra: dict = field(default_factory=dict)


#: Partitions of a current table without a date, so that a small increment need not rewrite the whole table.
KEY_BUCKETS = 16


def _placed(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rows with the partition column of the entity's current table."""
    if spec.date_column:
        return df
    return df.withColumn(spec.partition_column, F.pmod(F.xxhash64(spec.key), F.lit(KEY_BUCKETS)).cast("int"))


def _conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast a stored table to the declared columns and types."""
    spark = df.sparkSession
    target = spark.createDataFrame([], schema).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def build_silver(
    spark: SparkSession,
    spec: EntitySpec,
    bronze: DataFrame,
    store: SilverStore,
    marks: DataFrame | None = None,
    stored: DataFrame | None = None,
    mark_override_micros: int | None = None,
    run_ts: dt.datetime | None = None,
    ingested_since: dt.date | None = None,
) -> SilverRun:
    """Run the incremental transform of one entity and publish its current table.

    ``marks`` and ``stored`` default to the store's own mark table and current
    version; ``mark_override_micros`` replaces the stored mark (backfill). The store's
    own table is upserted in place; another ``stored`` is written whole, with the
    increment merged in.

    The mark compares a version inside the payload, so it cannot prune the
    bronze scan. A caller who knows that no version at or after the mark was
    ingested before some date can pass ``ingested_since``: the bronze log is
    partitioned by ingestion date, so older partitions are then never read.
    """
    use_utc(spark)
    run_ts = run_ts or run_clock()
    run_date = run_ts.date()
    marks = marks if marks is not None else store.read_marks(spark)
    stored_mark = mark_micros(marks, spec.mark_key)
    mark = mark_override_micros if mark_override_micros is not None else stored_mark

    if ingested_since is not None:
        bronze = bronze.where(F.col("ingestion_date") >= F.lit(ingested_since))
    parsed = parse_payload(entity_rows(bronze, spec.name), spec)
    increment = since_mark(parsed, spec.version, mark)
    checked = quality.check(latest.latest_bronze(increment, spec), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        newest_accepted = F.max(F.when(F.size(quality.FAILED) == 0, F.unix_micros(spec.version)))
        counts = quality.run_counts(checked, newest_accepted.alias("new_mark")).first()
        run = SilverRun(
            spec.name,
            counts["total_rows"],
            counts["accepted_rows"],
            counts["rejected_rows"],
            counts["violations"],
        )

        if run.rejected_rows:
            _quarantine(spark, spec, checked, store, run_date)
        with _SHARED_APPENDS:
            _report(spark, run, store, run_date)

        incoming = quality.accepted(checked).withColumn("processed_ts", F.lit(run_ts).cast("timestamp"))
        run.published = _upsert(spark, spec, store.current(spec), stored, incoming, (spec.version, "ingestion_ts"), spec.state_schema())
    finally:
        checked.unpersist()

    new_mark = counts["new_mark"]
    if new_mark is not None and (stored_mark is None or new_mark > stored_mark):
        with _SHARED_APPENDS:
            append_mark(spark, store.marks, spec.mark_key, new_mark, run_ts)
        run.mark_micros = new_mark
    else:
        run.mark_micros = stored_mark
    return run


def _upsert(
    spark: SparkSession, spec: EntitySpec, table_dir: str, stored: DataFrame | None, incoming: DataFrame, order: Sequence[str], schema: str
) -> Version:
    """Publish the stored rows, by default the table's own, with the incoming ones merged in."""
    incoming = _placed(_conform(incoming, schema), spec)
    current = None if stored is not None else current_version(spark, table_dir)
    if current:
        return upsert_version(spark, current, incoming, spec.key, order, spec.partition_column)
    if stored is not None:
        incoming = merge_latest(_placed(_conform(stored, schema), spec), incoming, spec.key, order, incoming.columns)
    return publish(incoming, table_dir, spec.partition_column)


def _quarantine(spark, spec, checked, store, run_date) -> None:
    """Append one row per rejected record and failed rule, never storing one twice."""
    rows = (
        quality.violations(checked)
        .select(*spec.typed_names, "source_system", "source_file", "ingestion_ts", "batch_id", "payload", "rejection_reason")
        .distinct()
    )
    identity = ["payload", "source_file", "batch_id", "ingestion_ts", "rejection_reason"]
    known = store.read_quarantine(spark, spec)
    known = known.select(*identity).distinct()
    new_rows = rows.join(known, [rows[c].eqNullSafe(known[c]) for c in identity], "left_anti")
    (
        new_rows.withColumn("rejected_date", F.lit(run_date))
        .hint("rebalance", "rejected_date", "rejection_reason")
        .write.mode("append")
        .partitionBy("rejected_date", "rejection_reason")
        .parquet(store.quarantine(spec))
    )


def _report(spark, run: SilverRun, store: SilverStore, run_date) -> None:
    row = spark.createDataFrame(
        [(run.entity, run.total_rows, run.accepted_rows, run.rejected_rows, run.violations, run_date)],
        REPORT_SCHEMA,
    )
    row.write.mode("append").partitionBy("report_date").parquet(store.report)


def run_counts_frame(spark: SparkSession, runs: list[SilverRun]) -> DataFrame:
    return spark.createDataFrame(
        [(r.entity, r.total_rows, r.accepted_rows, r.rejected_rows, r.violations) for r in runs],
        "entity string, total_rows long, accepted_rows long, rejected_rows long, violations long",
    )


# --- queries over a table folder ------------------------------------------------


def _inputs(spark, tables_dir, spec):
    return (
        read_table(spark, tables_dir, "bronze_log"),
        read_table(spark, tables_dir, "load_marks"),
        read_table(spark, tables_dir, spec.state_table),
    )


def silver_entity_job(entity_name: str):
    spec = ENTITIES[entity_name]

    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        use_utc(spark)
        store = SilverStore(new_run_folder(spark, f"silver-{spec.name}"))
        bronze, marks, stored = _inputs(spark, tables_dir, spec)
        build_silver(spark, spec, bronze, store, marks=marks, stored=stored)
        return store.read_state(spark, spec)

    query.__name__ = f"silver_{spec.name}"
    query.__doc__ = f"Incremental bronze-to-silver transform for {spec.name}; returns the published current table."
    return query


silver_customers = silver_entity_job("customers")
silver_products = silver_entity_job("products")
silver_orders = silver_entity_job("orders")
silver_transactions = silver_entity_job("transactions")
silver_events = silver_entity_job("events")


def _run_all(spark: SparkSession, tables_dir: str, store: SilverStore) -> list[SilverRun]:
    """The transform of every entity, side by side, sharing one run time."""
    run_ts = run_clock()

    def job(spec):
        bronze, marks, stored = _inputs(spark, tables_dir, spec)
        return lambda: build_silver(spark, spec, bronze, store, marks=marks, stored=stored, run_ts=run_ts)

    runs = run_side_by_side({spec.name: job(spec) for spec in ENTITIES.values()})
    return [runs[name] for name in ENTITIES]


def silver_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all five entities; validated, accepted and rejected counts per entity."""
    use_utc(spark)
    store = SilverStore(new_run_folder(spark, "silver-all"))
    return run_counts_frame(spark, _run_all(spark, tables_dir, store))


def quarantine_total(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Run all five entities; the rows then in the store's quarantine, over all runs."""
    use_utc(spark)
    store = SilverStore(store_root or new_run_folder(spark, "silver-all"))
    _run_all(spark, tables_dir, store)
    return spark.createDataFrame([(store.quarantine_total(spark),)], "rejected_rows_total long")


def quarantine_trend(spark: SparkSession, store: SilverStore) -> DataFrame:
    """Quarantine rows per entity, failed rule and rejection date, over all runs in a store."""
    parts = [
        store.read_quarantine(spark, spec)
        .groupBy("rejection_reason", "rejected_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("entity"), "rejection_reason", "rejected_date", "rows")
        for spec in ENTITIES.values()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the silver transform for all entities into a new store, then summarise its quarantine."""
    use_utc(spark)
    store = SilverStore(new_run_folder(spark, "silver-all"))
    _run_all(spark, tables_dir, store)
    return quarantine_trend(spark, store)


def silver_orders_first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of current orders from the whole bronze history: no mark, no state."""
    use_utc(spark)
    store = SilverStore(new_run_folder(spark, "silver-orders"))
    build_silver(spark, ORDERS, read_table(spark, tables_dir, "bronze_log"), store)
    return store.read_state(spark, ORDERS)


def silver_orders_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A completed orders run started again on the same inputs."""
    return _restarted(spark, tables_dir, ORDERS)


def silver_customers_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A completed customers run started again on the same inputs."""
    return _restarted(spark, tables_dir, CUSTOMERS)


def run_with_marks(spark: SparkSession, spec: EntitySpec, bronze: DataFrame, store: SilverStore, marks: DataFrame) -> SilverRun:
    """Run on a store's own table, from the later of the given marks and the store's."""
    known = marks.select("mark_key", "mark_ts", "written_at").unionByName(store.read_marks(spark))
    return build_silver(spark, spec, bronze, store, marks=known)


def _restarted(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """The current table after two runs on the same inputs.

    The second reads the mark, quarantine and current table the first left behind, so
    it processes from the advanced mark, stores no quarantine row twice and leaves the
    same current table.
    """
    use_utc(spark)
    store = SilverStore(new_run_folder(spark, f"silver-{spec.name}"))
    bronze, marks, stored = _inputs(spark, tables_dir, spec)
    store.adopt(spark, spec, stored)
    for _ in range(2):
        run_with_marks(spark, spec, bronze, store, marks)
    return store.read_state(spark, spec)


BACKFILL_FROM = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def silver_orders_backfill(spark: SparkSession, tables_dir: str, since: dt.datetime = BACKFILL_FROM) -> DataFrame:
    """Replay orders from a caller-given mark; the stored mark never moves back."""
    use_utc(spark)
    store = SilverStore(new_run_folder(spark, "silver-orders"))
    bronze, marks, stored = _inputs(spark, tables_dir, ORDERS)
    since_micros = int(since.timestamp()) * 1_000_000 + since.microsecond
    build_silver(spark, ORDERS, bronze, store, marks=marks, stored=stored, mark_override_micros=since_micros)
    return store.read_state(spark, ORDERS)


def mark_advance_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders mark stored after one incremental orders run."""
    use_utc(spark)
    store = SilverStore(new_run_folder(spark, "silver-orders"))
    bronze, marks, stored = _inputs(spark, tables_dir, ORDERS)
    run = build_silver(spark, ORDERS, bronze, store, marks=marks, stored=stored)
    row = spark.createDataFrame([(ORDERS.mark_key, run.mark_micros)], "mark_key string, m long")
    return row.select("mark_key", F.timestamp_micros("m").alias("mark_ts"))


def current_marks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current high-water mark per key in the mark table."""
    return current_marks(read_table(spark, tables_dir, "load_marks"))


def watermark_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order versions at or after the stored orders mark, or without a version."""
    use_utc(spark)
    m = mark_micros(read_table(spark, tables_dir, "load_marks"), ORDERS.mark_key)
    return since_mark(type_raw(read_table(spark, tables_dir, ORDERS.raw_table), ORDERS), ORDERS.version, m)


MARKED_ENTITIES = ("customers", "products", "orders", "transactions")


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw versions older than the stored mark, per entity and landing file."""
    use_utc(spark)
    marks = marks_as_micros(read_table(spark, tables_dir, "load_marks"))
    parts = []
    for name in MARKED_ENTITIES:
        spec = ENTITIES[name]
        rows = before_mark(type_raw(read_table(spark, tables_dir, spec.raw_table), spec), spec.version, marks.get(spec.mark_key))
        parts.append(
            rows.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("late_rows"),
                F.min(spec.version).alias("oldest_updated_at"),
                F.max(spec.version).alias("newest_updated_at"),
            ).select(F.lit(name).alias("entity"), "source_file", "late_rows", "oldest_updated_at", "newest_updated_at")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_raw_orders(
    spark: SparkSession, raw_orders: DataFrame, marks: DataFrame, stored: DataFrame, store: SilverStore
) -> Version:
    """Merge raw order versions since the mark into stored orders; publish, then advance the mark."""
    run_ts = run_clock()
    m = mark_micros(marks, ORDERS.mark_key)
    incoming = quality.accepted(
        quality.check(latest.latest_raw(since_mark(type_raw(raw_orders, ORDERS), ORDERS.version, m), ORDERS), ORDERS)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        published = _upsert(spark, ORDERS, store.current(ORDERS), stored, incoming, (ORDERS.version,), ORDERS.typed_schema())
        new_mark = incoming.agg(F.max(F.unix_micros(ORDERS.version)).alias("m")).first()["m"]
    finally:
        incoming.unpersist()
    if new_mark is not None and (m is None or new_mark > m):
        append_mark(spark, store.marks, ORDERS.mark_key, new_mark, run_ts)
    return published


def orders_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order versions since the orders mark merged into the current orders."""
    use_utc(spark)
    store = SilverStore(new_run_folder(spark, "orders-upsert"))
    published = upsert_raw_orders(
        spark,
        read_table(spark, tables_dir, ORDERS.raw_table),
        read_table(spark, tables_dir, "load_marks"),
        read_table(spark, tables_dir, ORDERS.state_table),
        store,
    )
    return published.read(spark)


