"""High-water marks: the greatest accepted version per entity, kept in a small
append-only table (``mark_key``, ``mark_ts``, ``written_at``). The current
mark of a key is the greatest ``mark_ts`` stored for it, whatever the write
order, so appending a lower mark can never move it backwards.

Marks travel to the driver as epoch microseconds and come back as Spark
timestamp literals, so no time zone conversion touches them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKS_SCHEMA = "mark_key string, mark_ts timestamp, written_at timestamp"


def current_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("mark_key").agg(F.max("mark_ts").alias("mark_ts"))


def marks_as_micros(marks: DataFrame) -> dict[str, int]:
    """Current mark per key as epoch microseconds (one row per key, a small result)."""
    rows = current_marks(marks).select("mark_key", F.unix_micros("mark_ts").alias("m")).collect()
    return {r["mark_key"]: r["m"] for r in rows if r["m"] is not None}


def mark_micros(marks: DataFrame | None, key: str) -> int | None:
    if marks is None:
        return None
    row = marks.where(F.col("mark_key") == key).agg(F.max(F.unix_micros("mark_ts")).alias("m")).first()
    return None if row is None else row["m"]


def micros_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def since_mark(df: DataFrame, version: str, micros: int | None) -> DataFrame:
    """Rows at or after the mark (inclusive); NULL versions pass on to the rules."""
    if micros is None:
        return df
    return df.where(F.col(version).isNull() | (F.col(version) >= micros_literal(micros)))


def before_mark(df: DataFrame, version: str, micros: int | None) -> DataFrame:
    """Rows an incremental run would skip as older than the mark."""
    if micros is None:
        return df.where(F.lit(False))
    return df.where(F.col(version) < micros_literal(micros))


def append_mark(spark: SparkSession, marks_path: str, key: str, micros: int, written_at: dt.datetime) -> None:
    row = spark.createDataFrame([(key, micros, written_at)], "mark_key string, m long, written_at timestamp")
    row.select("mark_key", F.timestamp_micros("m").alias("mark_ts"), "written_at").write.mode("append").parquet(
        marks_path
    )
