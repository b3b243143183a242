"""Streaming event counts kept current as raw events arrive, late ones included.

Raw events are upserted into a current-events table (re-sent events replace
their older version, so none counts twice); the funnel and hourly counts are
aggregates over that table, partition-pruned by event date when a reader
asks for a range. No event is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.commerce import EVENTS
from tidemark.plans.gold import funnel_metrics
from tidemark.session import new_run_folder, use_utc
from tidemark.sources.tables import table_path
from tidemark.streaming.upsert import read_current_rows, upsert_stream


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events per UTC hour window and event type."""
    return (
        events.groupBy(F.window("event_ts", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "event_type", "events")
    )


def _stream_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    root = new_run_folder(spark, "stream-events")
    source = table_path(tables_dir, EVENTS.raw_table)
    upsert_stream(spark, source, EVENTS, root)
    upsert_stream(spark, source, EVENTS, root)
    return read_current_rows(spark, root, EVENTS)


def events_stream_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel counts over raw events streamed into a current-events table."""
    return funnel_metrics(_stream_events(spark, tables_dir))


def hourly_event_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event counts per type over raw events streamed into a current-events table."""
    return hourly_event_counts(_stream_events(spark, tables_dir))
