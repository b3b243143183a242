"""Quality rules, quarantine rows, run counts and key audits.

Rules are evaluated once per row into an array of failed rule names, so
accepting, rejecting and counting all come from a single pass instead of
one scan per rule. A rule whose predicate is NULL (undecidable) fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.spec import EntitySpec

FAILED = "_failed_rules"


def failed_rules(spec: EntitySpec) -> Column:
    """Array of the names of the rules a row fails, in declared order."""
    if not spec.rules:
        return F.array().cast("array<string>")
    checks = [F.when(F.coalesce(F.expr(r.bad_when), F.lit(True)), F.lit(r.name)) for r in spec.rules]
    return F.filter(F.array(*checks), lambda name: name.isNotNull())


def check(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Attach the failed-rule array; downstream steps split on it."""
    return df.withColumn(FAILED, failed_rules(spec))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size(FAILED) == 0).drop(FAILED)


def violations(checked: DataFrame) -> DataFrame:
    """One row per (row, failed rule), the rule named in ``rejection_reason``."""
    cols = [c for c in checked.columns if c != FAILED]
    return checked.select(*cols, F.explode(FAILED).alias("rejection_reason"))


def rule_violations(typed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Quarantine rows: one per distinct typed row and each rule it fails."""
    return violations(check(typed, spec)).distinct()


def run_counts(checked: DataFrame, *extra: Column) -> DataFrame:
    """Validated, accepted and rejected rows and rule violations, in one aggregate."""
    n_failed = F.size(FAILED)
    return checked.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(n_failed == 0).alias("accepted_rows"),
        F.count_if(n_failed > 0).alias("rejected_rows"),
        F.coalesce(F.sum(n_failed), F.lit(0)).cast("bigint").alias("violations"),
        *extra,
    )


def violations_by_rule(checked: DataFrame) -> DataFrame:
    return violations(checked).groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("rows"))


def key_counts(df: DataFrame, key: Column) -> DataFrame:
    """Rows per key value (all NULL keys one group), pre-aggregated map-side."""
    return df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_summary(df: DataFrame, key: Column, null_key: Column | None = None) -> DataFrame:
    """rows, distinct non-NULL keys, surplus rows beyond one per key, NULL keys.

    ``null_key`` decides which key values count as missing (default: NULL).
    """
    counts = key_counts(df, key)
    missing = F.col("_key").isNull() if null_key is None else null_key
    return counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("_key").alias("distinct_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"),
        F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )
