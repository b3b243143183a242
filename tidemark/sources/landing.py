"""Reading landed CSV batches: many headed files of one entity as text columns.

Files are found at any depth under the landing folder by name. Every column
is read as text (no type inference), and each file's header is checked
against the expected column list, so a file whose columns are in another
order fails the read instead of silently swapping values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_landing_csv(
    spark: SparkSession,
    landing_dir: str,
    columns: Sequence[str],
    file_pattern: str,
) -> DataFrame:
    """All files matching ``file_pattern`` below ``landing_dir``, with their path in ``source_file``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        # No field holds this character, so quoted empty text stays apart from a missing value.
        .option("nullValue", "\u0000")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", file_pattern)
        .csv(landing_dir)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
