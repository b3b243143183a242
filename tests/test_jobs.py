"""Jobs that write: round trips, reruns, restarts and the gate."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.commerce import ENTITIES, ORDERS
from tidemark.operators import latest, merge, quality
from tidemark.operators.typed import parse_payload, type_raw
from tidemark.plans import bronze, end_to_end, silver
from tidemark.plans.silver import SilverStore, build_silver
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.versions import current_version


def _store():
    return tempfile.mkdtemp(prefix="store-")


def _multiset(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_bronze_payload_round_trip_is_exact(spark, sf001):
    root = _store()
    path = table_path(root, "bronze_log")
    batch_id, counts = bronze.ingest(spark, bronze.raw_tables_of(spark, sf001), path)
    landed = spark.read.parquet(path)
    for spec in ENTITIES.values():
        raw = read_table(spark, sf001, spec.raw_table)
        assert counts[spec.name] == raw.count()
        parsed = parse_payload(bronze.entity_rows(landed, spec.name), spec, keep_payload=False)
        typed = type_raw(raw, spec)
        cols = spec.typed_names + ["source_file"]
        if spec.trim_source_file:
            parsed = parsed.withColumn("source_file", F.nullif(F.trim("source_file"), F.lit("")))
        assert _multiset(parsed, cols) == _multiset(typed, cols)
    assert landed.select("batch_id").distinct().count() == 1
    assert landed.where(F.col("payload").contains(":null")).count() == 0


def test_ingest_new_files_skips_known_files(spark, sf001):
    root = _store()
    path = table_path(root, "bronze_log")
    raw = bronze.raw_tables_of(spark, sf001)
    bronze.ingest(spark, raw, path)
    known = spark.read.parquet(path)
    _, counts = bronze.ingest(spark, raw, path, known_bronze=known)
    assert sum(counts.values()) == 0


def test_silver_rerun_changes_nothing(spark, sf001):
    store = SilverStore(_store())
    inputs = dict(
        bronze=read_table(spark, sf001, "bronze_log"),
        marks=read_table(spark, sf001, "load_marks"),
        stored=read_table(spark, sf001, "order_state"),
    )
    first = build_silver(spark, ORDERS, inputs["bronze"], store, marks=inputs["marks"], stored=inputs["stored"])
    assert first.total_rows == first.accepted_rows + first.rejected_rows
    assert first.violations >= first.rejected_rows
    state1 = store.read_state(spark, ORDERS)
    q1 = store.read_quarantine(spark, ORDERS).count()
    assert state1.select("order_id").distinct().count() == state1.count()

    marks2 = inputs["marks"].unionByName(store.read_marks(spark))
    build_silver(spark, ORDERS, inputs["bronze"], store, marks=marks2, stored=state1)
    state2 = store.read_state(spark, ORDERS)
    business = ORDERS.typed_names + ["source_system", "source_file", "ingestion_ts", "batch_id"]
    assert _multiset(state1, business) == _multiset(state2, business)
    assert store.read_quarantine(spark, ORDERS).count() == q1


def test_stop_before_publish_leaves_old_table_and_mark(spark, sf001, monkeypatch):
    store = SilverStore(_store())
    bronze_log = read_table(spark, sf001, "bronze_log")
    build_silver(spark, ORDERS, bronze_log, store)
    published = current_version(spark, store.current(ORDERS))
    marks_before = store.read_marks(spark).count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "publish", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        build_silver(spark, ORDERS, bronze_log, store)
    assert current_version(spark, store.current(ORDERS)) == published
    assert store.read_marks(spark).count() == marks_before


def test_first_load_matches_latest_then_rules(spark, sf001):
    store = SilverStore(_store())
    bronze_log = read_table(spark, sf001, "bronze_log")
    build_silver(spark, ORDERS, bronze_log, store)
    got = store.read_state(spark, ORDERS)
    parsed = parse_payload(bronze.entity_rows(bronze_log, "orders"), ORDERS)
    expected = quality.accepted(quality.check(latest.latest_bronze(parsed, ORDERS), ORDERS))
    cols = ORDERS.typed_names + ["ingestion_ts", "batch_id"]
    assert _multiset(got, cols) == _multiset(expected, cols)


def test_backfill_never_moves_mark_back(spark, sf001):
    store = SilverStore(_store())
    marks = read_table(spark, sf001, "load_marks")
    early = int(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    run = build_silver(
        spark, ORDERS, read_table(spark, sf001, "bronze_log"), store, marks=marks,
        stored=read_table(spark, sf001, "order_state"), mark_override_micros=early,
    )
    stored_mark = marks.where("mark_key = 'silver.orders'").agg(F.max(F.unix_micros("mark_ts"))).first()[0]
    assert run.mark_micros >= stored_mark


def test_gate_fails_naming_each_table(spark):
    # Made-up keys for the test: two tables with defects, one clean.
    dup = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    empty_key = spark.createDataFrame([("",), ("c",)], "k string")
    clean = spark.createDataFrame([("x",), ("y",)], "k string")
    report = end_to_end.gate_report({"t_dup": (dup, "k"), "t_empty": (empty_key, "k"), "t_clean": (clean, "k")})
    rows = {r["table_name"]: r for r in report.collect()}
    assert rows["t_dup"]["duplicate_keys"] == 1 and not rows["t_dup"]["passed"]
    assert rows["t_empty"]["null_keys"] == 1 and not rows["t_empty"]["passed"]
    assert rows["t_clean"]["passed"]
    with pytest.raises(end_to_end.QualityGateFailed, match="t_dup, t_empty"):
        end_to_end.enforce_gate(report)


def test_raw_to_gold_twice_keeps_silver(spark, sf001):
    root = _store()
    counts1 = {r["table_name"]: r["rows"] for r in end_to_end.raw_to_gold(spark, sf001, root).collect()}
    assert set(counts1) == {"fact_orders", "daily_sales", "customer_lifetime_value", "payment_metrics", "funnel_metrics"}
    store = SilverStore(root)
    first = {spec.name: _multiset(store.read_state(spark, spec), spec.typed_names) for spec in ENTITIES.values()}
    assert counts1["fact_orders"] == len(first["orders"])
    counts2 = {r["table_name"]: r["rows"] for r in end_to_end.raw_to_gold(spark, sf001, root).collect()}
    assert counts2 == counts1
    for spec in ENTITIES.values():
        assert _multiset(store.read_state(spark, spec), spec.typed_names) == first[spec.name]


def test_quarantine_trend_matches_run_violations(spark, sf001):
    store = SilverStore(_store())
    bronze_log = read_table(spark, sf001, "bronze_log")
    runs = {spec.name: build_silver(spark, spec, bronze_log, store) for spec in ENTITIES.values()}
    trend = silver.quarantine_trend(spark, store)
    per_entity = {r["entity"]: r["n"] for r in trend.groupBy("entity").agg(F.sum("rows").alias("n")).collect()}
    for name, run in runs.items():
        assert per_entity.get(name, 0) <= run.violations
        assert (per_entity.get(name, 0) > 0) == (run.rejected_rows > 0)
