"""Shared pieces of the streaming jobs: file sources and idempotent sinks.

Streams keep their progress in a checkpoint folder, so a stopped stream
resumes where it left off. A micro-batch may be replayed after a failure;
every sink here is idempotent per micro-batch, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.versions import hadoop_fs


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file source needs a folder or a glob; a single file is turned into a
    glob that matches only itself.
    """
    fs, hpath = hadoop_fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a table folder (or one file), schema taken from the files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def run_to_end(writer, checkpoint: str):
    """Process everything available now, in as many micro-batches as needed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
