"""Streaming current orders: raw order rows upserted as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.commerce import ORDERS
from tidemark.session import new_run_folder, use_utc
from tidemark.sources.tables import table_path
from tidemark.streaming.upsert import read_current_rows, upsert_stream


def orders_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw orders into a current table from empty, restart, return the table."""
    use_utc(spark)
    root = new_run_folder(spark, "stream-orders")
    source = table_path(tables_dir, ORDERS.raw_table)
    upsert_stream(spark, source, ORDERS, root)
    upsert_stream(spark, source, ORDERS, root)
    return read_current_rows(spark, root, ORDERS)
