"""Documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and returns them
with its decisions applied, in the columns of ``documents``; the last one returns
where every piece of text lies in the training sequences. Between stages the
rows are written to the session's shared folder, so a lost executor costs one
stage at most. What a stage writes on the way is deleted when it ends.

Null and empty texts have no language and go in the first stage. Of rows equal in id
and text one stays. Rows without an id go through all stages, but are not told apart
as near duplicates. An empty table gives no sequences.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import benchmark_overlap, language_id, line_dedup, sequence_packing, shingle_join
from tidemark.llm.encoding import tokenizer_file
from tidemark.llm.worktables import written, written_alone
from tidemark.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in the language where it is missing."""
    found = language_id.predict(docs, language_id.fit(docs)).where("NOT rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that match an earlier line; drop documents of which nothing is left."""
    return line_dedup.remove_repeated_lines(docs).select(*docs.columns)


def _one_of_equal_rows(docs: DataFrame) -> DataFrame:
    """One row for each id and text; only rows that repeat are shuffled with their text."""
    keyed = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"))
    repeated = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    first = keyed.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return keyed.join(repeated, "key", "left_anti").select("row.*").union(first.select("row.*"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component, and one of equal rows."""
    docs = written(_one_of_equal_rows(docs), "different-rows")
    copies = shingle_join.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_overlap.leaked_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of 2048 tokens."""
    return sequence_packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_alone(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
