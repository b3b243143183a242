"""Streams resume without loss or duplicates; CSV landing reads check headers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.commerce import ORDERS
from tidemark.operators import latest, quality
from tidemark.operators.typed import type_raw
from tidemark.plans.bronze import BRONZE_SCHEMA
from tidemark.sources.landing import read_landing_csv
from tidemark.sources.tables import read_optional, read_table
from tidemark.streaming.ingest import land_stream
from tidemark.streaming.upsert import read_current_rows, upsert_stream


def _split_into_files(spark, df, folder, parts):
    """Write a table as several parquet files ``part<N>.parquet`` directly in ``folder``."""
    scratch = tempfile.mkdtemp(prefix="parts-")
    with_part = df.withColumn("_p", F.abs(F.hash(*df.columns)) % parts)
    for p in range(parts):
        out = os.path.join(scratch, f"part{p}")
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(out)
        (data,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        os.rename(os.path.join(out, data), os.path.join(folder, f"part{p}.parquet"))


def test_landing_stream_resumes_without_loss_or_duplicates(spark, sf001):
    raw_orders = read_table(spark, sf001, "shop_orders")
    staging = tempfile.mkdtemp(prefix="landing-all-")
    _split_into_files(spark, raw_orders, staging, 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    for p in range(2):
        os.rename(os.path.join(staging, f"part{p}.parquet"), os.path.join(landing, f"part{p}.parquet"))
    root = tempfile.mkdtemp(prefix="store-")
    land_stream(spark, {"orders": landing}, root, max_files_per_trigger=1)
    for p in range(2, 4):
        os.rename(os.path.join(staging, f"part{p}.parquet"), os.path.join(landing, f"part{p}.parquet"))
    land_stream(spark, {"orders": landing}, root, max_files_per_trigger=1)
    land_stream(spark, {"orders": landing}, root, max_files_per_trigger=1)
    landed = read_optional(spark, root, "bronze_log", BRONZE_SCHEMA)
    assert landed.count() == raw_orders.count()
    assert landed.select("source_file").distinct().count() == raw_orders.select("source_file").distinct().count()


def test_orders_stream_upsert_is_latest_valid_row(spark, sf001):
    raw_orders = read_table(spark, sf001, "shop_orders")
    landing = tempfile.mkdtemp(prefix="landing-")
    _split_into_files(spark, raw_orders, landing, 3)
    root = tempfile.mkdtemp(prefix="store-")
    upsert_stream(spark, landing, ORDERS, root, max_files_per_trigger=1)
    upsert_stream(spark, landing, ORDERS, root, max_files_per_trigger=1)
    got = read_current_rows(spark, root, ORDERS)
    expected = latest.latest_raw(quality.accepted(quality.check(type_raw(raw_orders, ORDERS), ORDERS)), ORDERS)
    cols = ORDERS.typed_names + ["source_file"]
    rows = lambda df: sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())
    assert rows(got) == rows(expected)


def test_csv_landing_rejects_reordered_header(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    for day, header in (("2025-01-01", "order_id,quantity"), ("2025-01-02", "quantity,order_id")):
        os.makedirs(os.path.join(landing, f"batch_date={day}"))
        with open(os.path.join(landing, f"batch_date={day}", "orders.csv"), "w") as f:
            f.write(header + "\nO1,2\n")
    with pytest.raises(Exception):
        read_landing_csv(spark, landing, ["order_id", "quantity"], "orders.csv").collect()
    good = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(good, "batch_date=2025-01-01"))
    with open(os.path.join(good, "batch_date=2025-01-01", "orders.csv"), "w") as f:
        f.write("order_id,quantity\nO1, 2 \n")
    rows = read_landing_csv(spark, good, ["order_id", "quantity"], "orders.csv").collect()
    assert [(r["order_id"], r["quantity"]) for r in rows] == [("O1", " 2 ")]
