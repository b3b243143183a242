"""Continuous landing: raw rows streamed into the bronze log as files arrive.

Each micro-batch lands as one ingest run (its own batch id and time). The version
of the log that it publishes notes the micro-batch, so one that landed is skipped
when it is replayed. A micro-batch that stopped half way lands again in full under a
new batch id, and readers never see the first attempt.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.commerce import ENTITIES
from tidemark.plans.bronze import append_bronze, read_committed, run_clock
from tidemark.session import new_run_folder, use_utc
from tidemark.sources.tables import table_path
from tidemark.sources.versions import current_version
from tidemark.streaming.common import read_stream, run_to_end


def land_stream(
    spark: SparkSession,
    raw_paths: dict[str, str],
    store_root: str,
    source_system: str = "storefront",
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream the raw tables of every entity into ``<store_root>/bronze_log.parquet``."""
    bronze_path = table_path(store_root, "bronze_log")
    stream_name = "landing"

    def tagged(name: str, path: str) -> DataFrame:
        raw = read_stream(spark, path, max_files_per_trigger)
        fields = [c for c in raw.columns if c != "source_file"]
        return raw.select(
            F.to_json(F.struct(*fields)).alias("payload"), F.lit(name).alias("entity"), "source_file"
        )

    stream = reduce(DataFrame.unionByName, [tagged(n, p) for n, p in raw_paths.items()])

    def land(batch: DataFrame, epoch: int) -> None:
        landed = current_version(spark, bronze_path)
        if landed and landed.notes.get(stream_name, -1) >= epoch:
            return
        batch_id = str(uuid.uuid4())
        ts = run_clock()
        rows = batch.select(
            "payload",
            F.lit(source_system).alias("source_system"),
            "entity",
            "source_file",
            F.lit(ts).cast("timestamp").alias("ingestion_ts"),
            F.to_date(F.lit(ts).cast("timestamp")).alias("ingestion_date"),
            F.lit(batch_id).alias("batch_id"),
        )
        append_bronze(rows, bronze_path, batch_id, {stream_name: epoch})

    run_to_end(stream.writeStream.foreachBatch(land), f"{store_root}/_streams/{stream_name}")


def landing_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every raw table into a new bronze log, restart the stream, return the log."""
    use_utc(spark)
    root = new_run_folder(spark, "stream-landing")
    paths = {spec.name: table_path(tables_dir, spec.raw_table) for spec in ENTITIES.values()}
    land_stream(spark, paths, root)
    land_stream(spark, paths, root)
    return read_committed(spark, table_path(root, "bronze_log"))

