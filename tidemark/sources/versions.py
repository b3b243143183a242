"""Publishing replaced tables as versions that share unchanged partitions.

A job writes new files to a folder of its own, ``<table>/table_version=<id>/``, and only
then lists the new version in ``<table>/_versions/<number>.json``: its columns and the
partition folders that it consists of. Folders of earlier versions may be among them, so
a run that changes three dates writes three dates, and all other dates keep their files.
Readers take the version with the greatest number. A run that stops at any point leaves
the previous version current, and what it had written is in no version.

Two runs that publish at once cannot both take the next number. An append then joins the
version that came first; any other run fails and has to start again from that version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING = "_versions"
#: Folders and listings that this process wrote, and whether the run that did so has ended.
written_here: dict[str, bool] = {}
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class PublishedMeanwhile(RuntimeError):
    """Another run published the table after this one had read it."""


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@dataclass(frozen=True)
class Version:
    """One published state of a table; ``folders`` are relative to the table's folder."""

    table_dir: str
    number: int
    schema: T.StructType = field(compare=False)
    folders: tuple[str, ...]
    #: What the run that published it wants the next one to know.
    notes: Mapping = field(default_factory=dict, compare=False)

    def read(self, spark: SparkSession, folders: Collection[str] | None = None) -> DataFrame:
        """All rows, or those in some of the version's folders."""
        paths = [f"{self.table_dir}/{f}" for f in (self.folders if folders is None else folders)]
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", self.table_dir).parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    def holding(self, partition_by: str, values: Collection) -> list[str]:
        """The folders that hold these values of the partition column (dates or whole numbers)."""
        names = {f"{partition_by}={NULL_FOLDER if v is None else v}" for v in values}
        return [f for f in self.folders if f.rpartition("/")[2] in names]


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the published versions, oldest first."""
    fs, listing = hadoop_fs(spark, f"{table_dir.rstrip('/')}/{LISTING}")
    if not fs.exists(listing):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(listing))
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def listing_path(table_dir: str, number: int) -> str:
    return f"{table_dir}/{LISTING}/{number:012d}.json"


def read_version(spark: SparkSession, table_dir: str, number: int) -> Version:
    """A published version by its number."""
    table_dir = table_dir.rstrip("/")
    fs, path = hadoop_fs(spark, listing_path(table_dir, number))
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    found = json.loads(text)
    return Version(table_dir, number, T.StructType.fromJson(found["schema"]), tuple(found["folders"]), found["notes"])


def current_version(spark: SparkSession, table_dir: str) -> Version | None:
    """The newest published version, or None when there is none."""
    numbers = versions(spark, table_dir)
    return read_version(spark, table_dir, numbers[-1]) if numbers else None


def _list(spark: SparkSession, version: Version) -> bool:
    """Make a version visible, all at once; False when its number is taken."""
    text = json.dumps({"schema": version.schema.jsonValue(), "folders": version.folders, "notes": dict(version.notes)})
    fs, path = hadoop_fs(spark, listing_path(version.table_dir, version.number))
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    listed = not fs.exists(path) and fs.rename(draft, path)
    if listed:
        written_here[listing_path(version.table_dir, version.number)] = True
    return listed


def publish(
    df: DataFrame,
    table_dir: str,
    partition_by: str | None = None,
    based_on: Version | None = None,
    replaces: Collection = (),
    notes: Mapping | None = None,
    rebalance: bool = True,
) -> Version:
    """Write ``df`` and publish it as the table's next version.

    Alone, ``df`` is the whole table. With ``based_on``, that version's partitions stay
    as they are but for those whose value is in ``replaces``; without such values the
    rows are appended. A rebalance on the partition column lets AQE size output files
    and split a hot partition; callers that arrange the rows themselves turn it off.
    """
    spark, table_dir = df.sparkSession, table_dir.rstrip("/")
    if based_on is None:
        number = next(reversed(versions(spark, table_dir)), 0) + 1
    else:
        number = based_on.number + 1
    folder = f"table_version=v{uuid.uuid4().hex[:12]}"
    arranged = df.hint("rebalance", *([partition_by] if partition_by else [])) if rebalance else df
    writer = arranged.write.mode("errorifexists")
    written_here[f"{table_dir}/{folder}"] = False
    try:
        return _write_and_list(spark, writer, df.schema, table_dir, folder, number, partition_by, based_on, replaces, notes)
    finally:
        written_here[f"{table_dir}/{folder}"] = True


def _write_and_list(spark, writer, schema, table_dir, folder, number, partition_by, based_on, replaces, notes) -> Version:
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{table_dir}/{folder}")
    written = [folder]
    if partition_by:
        fs, path = hadoop_fs(spark, f"{table_dir}/{folder}")
        written = sorted(f"{folder}/{s.getPath().getName()}" for s in fs.listStatus(path) if s.isDirectory())
    while True:
        kept: list[str] = []
        if based_on:
            replaced = set(based_on.holding(partition_by, replaces)) if replaces else set()
            kept = [f for f in based_on.folders if f not in replaced]
        said = {**(based_on.notes if based_on else {}), **(notes or {})}
        version = Version(table_dir, number, schema, tuple(kept + written), said)
        if _list(spark, version):
            return version
        if not based_on or replaces:
            raise PublishedMeanwhile(f"version {number} of {table_dir} was published by another run")
        based_on = current_version(spark, table_dir)
        number = based_on.number + 1


def read_current(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """The newest published version; with a schema, its columns, and a missing table reads as empty."""
    version = current_version(spark, table_dir)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no published version under {table_dir}")
        return spark.createDataFrame([], schema)
    rows = version.read(spark)
    return rows if schema is None else rows.select(*spark.createDataFrame([], schema).schema.fieldNames())
