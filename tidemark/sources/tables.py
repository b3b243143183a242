"""A table folder: each table lives at ``<root>/<name>.parquet``.

Landed input tables and the append-only tables of a store have this layout;
tables that jobs replace are published as versions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one table; partition columns of a partitioned folder are recovered."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_optional(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Read a table that may not exist yet; missing or empty reads as zero rows.

    The explicit schema makes an empty folder readable, since Spark cannot
    infer a schema without data files.
    """
    path = table_path(root, name)
    declared = spark.createDataFrame([], schema).schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], declared)
    # Partition columns come back last; restore the declared column order.
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())
