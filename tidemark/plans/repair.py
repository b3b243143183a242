"""Records that the current tables lack or hold outdated, and what to do to get them back."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.commerce import ENTITIES
from tidemark.operators import latest, quality
from tidemark.operators.marks import before_mark, marks_as_micros
from tidemark.operators.typed import parse_payload
from tidemark.plans.bronze import entity_rows
from tidemark.plans.raw import typed
from tidemark.session import use_utc
from tidemark.sources.tables import read_table
from tidemark.spec import EntitySpec


def missed(bronze: DataFrame, state: DataFrame, spec: EntitySpec, mark_micros: int | None) -> DataFrame:
    """Keys of one entity whose newest valid version before the mark is not in the current table.

    Incremental runs skip such versions when they land late. A backfill from
    ``missed_updated_at`` brings them in.
    """
    skipped = before_mark(parse_payload(entity_rows(bronze, spec.name), spec, keep_payload=False), spec.version, mark_micros)
    valid = quality.accepted(quality.check(skipped, spec))
    newest = valid.groupBy(F.col(spec.key).alias("business_key")).agg(F.max(spec.version).alias("missed_updated_at"))
    stored = state.select(F.col(spec.key).alias("business_key"), F.col(spec.version).alias("stored_updated_at"))
    late = F.col("stored_updated_at").isNull() | (F.col("stored_updated_at") < F.col("missed_updated_at"))
    return newest.join(stored, "business_key", "left").where(late).select(F.lit(spec.name).alias("entity"), "business_key", "missed_updated_at", "stored_updated_at")


def missed_updates_of(bronze: DataFrame, states: Mapping[str, DataFrame], marks: Mapping[str, int]) -> DataFrame:
    """Missed keys of all entities. One without a mark has none, as its runs skip nothing."""
    return reduce(DataFrame.unionByName, (missed(bronze, states[s.name], s, marks.get(s.mark_key)) for s in ENTITIES.values()))


def hidden_by_bad_version(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys of one entity whose latest raw version breaks a rule while an older one breaks none."""
    checked = quality.check(rows, spec).where(F.col(spec.key).isNotNull())
    valid = checked.where(F.size(quality.FAILED) == 0).groupBy(spec.key).agg(F.max(spec.version).alias("valid_updated_at"))
    bad = latest.latest_raw(checked, spec).where(F.size(quality.FAILED) > 0)
    return bad.join(valid, spec.key).select(
        F.lit(spec.name).alias("entity"),
        F.col(spec.key).alias("business_key"),
        F.col(spec.version).alias("rejected_updated_at"),
        "source_file",
        F.array_sort(F.array_distinct(quality.FAILED)).alias("failed_rules"),
        "valid_updated_at",
    )


# --- queries over a table folder ------------------------------------------------


def missed_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that incremental runs skipped as late, to decide from which mark to backfill."""
    use_utc(spark)
    states = {spec.name: read_table(spark, tables_dir, spec.state_table) for spec in ENTITIES.values()}
    return missed_updates_of(read_table(spark, tables_dir, "bronze_log"), states, marks_as_micros(read_table(spark, tables_dir, "load_marks")))


def lost_to_bad_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records missing from a first load because a faulty newest version hides a valid one."""
    use_utc(spark)
    return reduce(DataFrame.unionByName, (hidden_by_bad_version(typed(spark, tables_dir, spec), spec) for spec in ENTITIES.values()))
