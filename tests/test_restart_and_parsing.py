"""Stopped runs lose and repeat nothing; payloads and tied times are read right."""

import datetime as dt
import tempfile

import pytest

from tidemark.commerce import ORDERS
from tidemark.operators.latest import latest_per_key
from tidemark.operators.typed import is_json_object, parse_payload
from tidemark.plans import bronze, silver
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming.ingest import land_stream
from pyspark.sql import functions as F


class Stopped(Exception):
    pass


def stopping_after_half(monkeypatch, module):
    """The next append leaves half its rows in the log and stops before it lists the batch."""

    def half(rows, path, *_):
        rows.where(F.xxhash64("payload") % 2 == 0).write.mode("append").partitionBy("ingestion_date").parquet(path)
        raise Stopped

    monkeypatch.setattr(module, "append_bronze", half)


def payloads(df):
    return sorted(r["payload"] for r in df.collect())


def test_new_files_land_once_after_a_half_finished_run(spark, sf001, monkeypatch):
    store = tempfile.mkdtemp(prefix="store-")
    expected = bronze.bronze_ingest_new_files_job(spark, sf001)
    with monkeypatch.context() as m:
        stopping_after_half(m, bronze)
        with pytest.raises(Stopped):
            bronze.bronze_ingest_new_files_job(spark, sf001, store_root=store)
    bronze.bronze_ingest_new_files_job(spark, sf001, store_root=store)
    assert bronze.bronze_ingest_new_files_job(spark, sf001, store_root=store).count() == 0
    assert payloads(bronze.read_committed(spark, table_path(store, "bronze_log"))) == payloads(expected)


def test_stream_lands_once_after_a_half_finished_batch(spark, sf001, monkeypatch):
    from tidemark.streaming import ingest

    store, paths = tempfile.mkdtemp(prefix="store-"), {"orders": table_path(sf001, "shop_orders")}
    with monkeypatch.context() as m:
        stopping_after_half(m, ingest)
        with pytest.raises(Exception, match="Stopped"):
            land_stream(spark, paths, store)
    land_stream(spark, paths, store)
    land_stream(spark, paths, store)
    landed = bronze.read_committed(spark, table_path(store, "bronze_log"))
    assert landed.count() == read_table(spark, sf001, "shop_orders").count()


@pytest.mark.parametrize(
    ("payload", "valid"),
    [
        ('{"order_id": "A"}', True), ('{"order_id": "A"}\n', True), ('  {"order_id": "A"} ', True), ("{}", True),
        ('{"order_id": "A"} x', False), ('{"order_id": "A"} {"order_id": "B"}', False), ('{"order_id": "A"}}', False),
        ('{"order_id": "A"}, {"order_id": "B"}', False), ('{"order_id": "A', False), ("[1]", False), ("7", False),
        ("", False), (None, False), ("{'order_id': 'A'}", False),
    ],
)
def test_only_one_whole_object_is_a_payload(spark, payload, valid):
    # Made-up payloads, some damaged on purpose.
    rows = spark.createDataFrame([(payload,)], "payload string").withColumns({c: F.lit(None).cast("string") for c in ("source_system", "source_file", "ingestion_ts", "batch_id")})
    assert rows.select(is_json_object("payload")).first()[0] is valid
    parsed = parse_payload(rows, ORDERS).first()
    assert parsed["order_id"] == ("A" if valid and "A" in payload else None)


def test_bare_numbers_keep_their_digits(spark):
    text = '{"order_id": 10.50, "customer_id": 1e3, "product_id": "7 \\"8\\" 9", "quantity": 2, "unit_price": -1.5}'
    rows = spark.createDataFrame([(text,)], "payload string").withColumns({c: F.lit(None).cast("string") for c in ("source_system", "source_file", "ingestion_ts", "batch_id")})
    found = parse_payload(rows, ORDERS).first()
    assert (found["order_id"], found["customer_id"], found["product_id"], found["quantity"]) == ("10.50", "1e3", '7 "8" 9', 2)
    assert str(found["unit_price"]) == "-1.50"


def test_latest_reads_its_input_once_and_keeps_rows_without_key(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    plan = latest_per_key(orders, "order_id", [F.col("updated_at").desc()])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 1), (None, 1), ("b", 5)], "k string, v int")
    assert sorted(map(str, map(tuple, latest_per_key(rows, "k", [F.col("v").desc()]).collect()))) == ["('a', 2)", "('b', 5)", "(None, 1)", "(None, 1)"]


def test_a_clock_behind_the_ingestion_date_quarantines_nothing_twice(spark, sf001):
    store = silver.SilverStore(tempfile.mkdtemp(prefix="store-"))
    log = read_table(spark, sf001, "bronze_log")
    early = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    counts = []
    for _ in range(2):
        silver.build_silver(spark, ORDERS, log, store, run_ts=early)
        counts.append(store.read_quarantine(spark, ORDERS).count())
    assert counts[0] == counts[1] > 0


def test_a_payload_is_parsed_once_for_all_fields(spark, sf001):
    rows = parse_payload(bronze.entity_rows(read_table(spark, sf001, "bronze_log"), "orders"), ORDERS)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField") == 1
