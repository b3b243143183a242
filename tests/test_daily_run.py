"""Daily runs on an existing store, stopped at each step and started again."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.commerce import CUSTOMERS, ENTITIES
from tidemark.plans import end_to_end, silver
from tidemark.plans.bronze import raw_tables_of
from tidemark.plans.end_to_end import daily_run
from tidemark.plans.silver import SilverStore


class Stopped(Exception):
    pass


def stop(*_, **__):
    raise Stopped


def contents(spark, store):
    business = {name: sorted(map(str, store.read_state(spark, spec).drop("processed_ts", "ingestion_ts", "batch_id").collect())) for name, spec in ENTITIES.items()}
    # A rejected record is known by all but the time of the run that rejected it.
    return business | {f"rejected {name}": sorted(map(str, store.read_quarantine(spark, spec).select("payload", "source_file", "rejection_reason").collect())) for name, spec in ENTITIES.items()}


def landed(spark, folder, batches):
    """Raw rows of the landing batches of some days."""
    return {name: rows.where(F.col("source_file").rlike(f"batch_date={batches}")) for name, rows in raw_tables_of(spark, folder).items()}


def test_a_stopped_run_is_made_up_for(spark, odd, monkeypatch):
    first, later = landed(spark, odd, "2025-08-0"), landed(spark, odd, "2025-0(8|9)-0")
    whole, stopped = (SilverStore(tempfile.mkdtemp(prefix="daily-")) for _ in "ab")
    for store in (whole, stopped):
        daily_run(spark, first, store)
    counts = {r["table_name"]: r["rows"] for r in daily_run(spark, later, whole).collect()}
    assert len(counts) == 11 and counts["fact_orders"] == counts["order_state"] > 0
    assert counts["bronze_log"] == sum(rows.count() for rows in later.values())
    # A second run with nothing new only adds rejected versions without a time, which every run reads.
    assert {r["table_name"]: r["rows"] for r in daily_run(spark, later, whole).collect()} == counts
    for module, step in ((silver, "_upsert"), (end_to_end, "build_gold")):
        with monkeypatch.context() as m:
            m.setattr(module, step, stop)
            with pytest.raises(Stopped):
                daily_run(spark, later, stopped)
    assert {r["table_name"]: r["rows"] for r in daily_run(spark, later, stopped).collect()} == counts
    assert contents(spark, stopped) == contents(spark, whole)


def test_a_restarted_customers_run_leaves_the_same_table(spark, odd):
    rows = lambda df: sorted(map(str, df.drop("processed_ts").collect()))
    found = silver.silver_customers_restart(spark, odd)
    assert rows(found) == rows(silver.silver_customers(spark, odd)) and found.columns == [*CUSTOMERS.typed_names, *CUSTOMERS.lineage]
