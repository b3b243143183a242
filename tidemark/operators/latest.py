"""Keep the latest version of each business key.

The rank-1-per-key window lets Spark insert a partial group limit before
the shuffle, so even a key holding a large share of all rows reaches its
reducer as one candidate per map partition. Rows with a NULL key are not a
group: each one is kept and passed on to validation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import EntitySpec


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL ``key``: the first by ``order``; NULL-key rows all stay."""
    # A number of its own puts each NULL-key row in a group of its own, in the same pass.
    numbered = df.withColumn("_null_row", F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    ranked = Window.partitionBy(key, "_null_row").orderBy(*order)
    first = numbered.withColumn("_version_rank", F.row_number().over(ranked)).where(F.col("_version_rank") == 1)
    return first.drop("_version_rank", "_null_row")


def raw_version_order(spec: EntitySpec) -> list[Column]:
    """Greatest version, then landing path, then typed values in column order; NULL lowest."""
    cols = [spec.version, "source_file", *spec.typed_names]
    return [F.col(c).desc_nulls_last() for c in cols]


def bronze_version_order(spec: EntitySpec) -> list[Column]:
    """Greatest version, then ingestion time, then payload text; NULL lowest.

    Landing path, batch and source system break any remaining tie, so the
    choice is the same every time a partition is recomputed.
    """
    cols = (spec.version, "ingestion_ts", "payload", "source_file", "batch_id", "source_system")
    return [F.col(c).desc_nulls_last() for c in cols]


def latest_raw(typed: DataFrame, spec: EntitySpec) -> DataFrame:
    return latest_per_key(typed, spec.key, raw_version_order(spec))


def latest_bronze(parsed: DataFrame, spec: EntitySpec) -> DataFrame:
    return latest_per_key(parsed, spec.key, bronze_version_order(spec))
