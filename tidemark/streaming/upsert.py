"""Streaming upsert: raw rows typed, checked alone, and merged into a current table.

Each micro-batch is typed and validated row by row; invalid rows go to the
quarantine with their failed rules, valid rows are reduced to the latest
version per key and merged into the current table, of which only the partitions
that change are published anew. The merge keeps, per key, the row that is latest by
version, then landing path, then typed values, so the final table does not
depend on arrival order. Replaying a micro-batch changes nothing: the merge
is idempotent and quarantine rows already stored are not stored again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


from tidemark.operators import latest, quality
from tidemark.operators.merge import upsert_version
from tidemark.operators.typed import type_raw
from tidemark.sources.tables import read_optional, table_path
from tidemark.sources.versions import current_version, publish, read_current
from tidemark.spec import EntitySpec
from tidemark.streaming.common import read_stream, run_to_end


def current_schema(spec: EntitySpec) -> str:
    return spec.typed_schema() + ", source_file string"


def current_path(root: str, spec: EntitySpec) -> str:
    return f"{root}/current/{spec.name}"


def read_current_rows(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    return read_current(spark, current_path(root, spec), current_schema(spec))


def upsert_batch(spark: SparkSession, batch: DataFrame, spec: EntitySpec, root: str) -> None:
    """Apply one micro-batch of raw rows to the current table and the quarantine."""
    checked = quality.check(type_raw(batch, spec), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        columns = spec.typed_names + ["source_file"]
        rejects = quality.violations(checked).select(*columns, "rejection_reason").distinct()
        known = read_optional(spark, f"{root}/quarantine", spec.name, current_schema(spec) + ", rejection_reason string")
        identity = columns + ["rejection_reason"]
        new_rejects = rejects.join(known, [rejects[c].eqNullSafe(known[c]) for c in identity], "left_anti")
        new_rejects.write.mode("append").parquet(table_path(f"{root}/quarantine", spec.name))

        incoming = latest.latest_raw(quality.accepted(checked), spec).persist(StorageLevel.MEMORY_AND_DISK)
        order = [spec.version, "source_file", *spec.typed_names]
        current = current_version(spark, current_path(root, spec))
        if current:
            upsert_version(spark, current, incoming.select(*columns), spec.key, order, spec.partition_column)
        else:
            publish(incoming.select(*columns), current_path(root, spec), spec.partition_column)
        incoming.unpersist()
    finally:
        checked.unpersist()


def upsert_stream(
    spark: SparkSession,
    raw_path: str,
    spec: EntitySpec,
    root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream a raw table into ``<root>/current/<entity>`` until all available rows are in."""
    stream = read_stream(spark, raw_path, max_files_per_trigger)
    run_to_end(
        stream.writeStream.foreachBatch(lambda batch, epoch: upsert_batch(spark, batch, spec, root)),
        f"{root}/_streams/{spec.name}",
    )



