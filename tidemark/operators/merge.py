"""Upserting incoming rows into a current-state table.

Stored and incoming rows are compared per key and the newest whole row wins, whichever
side it is on; there are no deletes. Only keys and versions of the stored table are read
for that, and joined with the increment's keys. Spark broadcasts the smaller side where
its measured size allows.

A table that is published in partitions is upserted in place: the partitions that a
changed row is in, or was in before, are written anew, and all others keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.versions import Version, publish


def _newer(stored: DataFrame, incoming: DataFrame, key: str, order_columns: Sequence[str], partition: str | None = None) -> DataFrame:
    """Incoming rows at least as new as what is stored for their key.

    ``_places`` has the partitions in which the key is stored. Structs compare field by
    field, NULL lowest.
    """
    place = F.struct(F.col(partition).alias("at") if partition else F.lit(0).alias("at"))
    # Named alike on both sides, as structs only compare with equal field names.
    age = F.struct(*(F.col(c).alias(f"_{i}") for i, c in enumerate(order_columns)))
    touched = stored.select(key, age.alias("_held"), place.alias("_place")).join(incoming.select(key), key)
    held = touched.groupBy(key).agg(F.max("_held").alias("_held"), F.collect_set("_place").alias("_places"))
    return incoming.join(held, key, "left").where(F.col("_held").isNull() | (age >= F.col("_held"))).drop("_held")


def merge_latest(stored: DataFrame, incoming: DataFrame, key: str, order_columns: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key keep the row greatest by ``order_columns`` (NULL lowest); incoming wins ties.

    ``incoming`` has at most one row per key.
    """
    newer = _newer(stored, incoming, key, order_columns)
    return stored.join(newer.select(key), key, "left_anti").select(*columns).unionByName(newer.select(*columns))


def upsert_version(
    spark: SparkSession, version: Version, incoming: DataFrame, key: str, order_columns: Sequence[str], partition: str
) -> Version:
    """Merge rows into a published table and publish the partitions that change.

    ``incoming`` has the table's columns and at most one row per key. Without a newer row
    the version stays current.
    """
    stored = version.read(spark)
    newer = _newer(stored, incoming, key, order_columns, partition).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        places = F.array_union(F.array(F.struct(F.col(partition).alias("at"))), F.coalesce("_places", F.array().cast(newer.schema["_places"].dataType)))
        changed = [r["at"] for r in newer.select(F.explode(places).alias("p")).select("p.at").distinct().collect()]
        if not changed:
            return version
        kept = version.read(spark, version.holding(partition, changed)).join(newer.select(key), key, "left_anti")
        columns = version.schema.fieldNames()
        return publish(kept.select(*columns).unionByName(newer.select(*columns)), version.table_dir, partition, based_on=version, replaces=changed)
    finally:
        newer.unpersist()
