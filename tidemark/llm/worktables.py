"""Intermediate results written to the session's shared folder.

Writing cuts the lineage: an executor lost later costs a re-read, not a
recomputation, and values that are expensive to derive (token ids, shingles)
are derived once. The shuffle files behind a written table are of no more use
and go at once, where Spark would keep them until its garbage collection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_folder
from tidemark.sources.versions import hadoop_fs

#: Bytes of a row group. Every task holds one in memory while it writes or reads.
ROW_GROUP = 16 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders written since the innermost ``written_alone`` began.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query inside when it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back."""
    folder = new_run_folder(df.sparkSession, label)
    made = _on_the_way.get()
    if made is not None:
        made.append(folder)
    with _shuffles_removed(df.sparkSession):
        df.write.option("parquet.block.size", ROW_GROUP).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def written_alone(result: Callable[[], DataFrame], label: str) -> DataFrame:
    """Write what ``result`` returns, then delete the tables that it wrote on the way."""
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        table = written(result(), label)
    finally:
        _on_the_way.reset(outer)
    *others, own = made
    for folder in others:
        fs, path = hadoop_fs(table.sparkSession, folder)
        fs.delete(path, True)
    if (before := _on_the_way.get()) is not None:
        before.append(own)
    return table
