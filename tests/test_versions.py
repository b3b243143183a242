"""Published versions: untouched partitions keep their files, and a stop or a race loses nothing."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import merge_latest, upsert_version
from tidemark.sources import versions
from tidemark.sources.versions import PublishedMeanwhile, current_version, publish, read_current

SCHEMA = "k string, day date, v int, at int"


def day(n):
    return dt.date(2025, 1, n)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark):
    folder = tempfile.mkdtemp(prefix="versions-") + "/t"
    publish(spark.createDataFrame([("a", day(1), 1, 5), ("b", day(1), 1, 5), ("c", day(2), 1, 5), ("d", day(3), 1, None)], SCHEMA), folder, "day")
    return folder


def upsert(spark, folder, incoming):
    return upsert_version(spark, current_version(spark, folder), spark.createDataFrame(incoming, SCHEMA), "k", ["at"], "day")


def test_only_changed_partitions_are_written(spark, table):
    before = current_version(spark, table)
    # b moves to another date, c is older than what is stored, d ties with a stored NULL, e is new.
    after = upsert(spark, table, [("b", day(4), 2, 6), ("c", day(5), 2, 4), ("d", day(3), 2, None), ("e", day(4), 2, 1)])
    assert rows(read_current(spark, table).drop("at")) == [("a", day(1), 1), ("b", day(4), 2), ("c", day(2), 1), ("d", day(3), 2), ("e", day(4), 2)]
    assert set(before.folders) & set(after.folders) == set(before.holding("day", [day(2)]))
    assert rows(before.read(spark).drop("at")) == [("a", day(1), 1), ("b", day(1), 1), ("c", day(2), 1), ("d", day(3), 1)]


def test_a_partition_left_without_rows_is_gone(spark, table):
    after = upsert(spark, table, [("c", day(1), 9, 9)])
    assert not after.holding("day", [day(2)]) and read_current(spark, table).count() == 4


def test_nothing_newer_publishes_nothing(spark, table):
    assert upsert(spark, table, [("a", day(9), 9, 4)]) == current_version(spark, table)
    assert upsert(spark, table, []).number == 1


def test_a_stop_before_listing_leaves_the_old_version(spark, table, monkeypatch):
    before = rows(read_current(spark, table))
    with monkeypatch.context() as m:
        m.setattr(versions, "_list", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert(spark, table, [("a", day(2), 9, 9)])
    assert rows(read_current(spark, table)) == before
    # What a stopped run began to list is no version.
    open(versions.listing_path(table, 2) + ".0", "w").close()
    assert rows(read_current(spark, table)) == before
    publish(spark.createDataFrame([("z", day(1), 1, 1)], SCHEMA), table, "day", based_on=current_version(spark, table))
    assert read_current(spark, table).count() == 5


def test_runs_at_the_same_time(spark, table):
    seen = current_version(spark, table)
    row = spark.createDataFrame([("z", day(1), 1, 1)], SCHEMA)
    publish(row, table, "day", based_on=seen)
    publish(row, table, "day", based_on=seen)
    assert read_current(spark, table).where("k = 'z'").count() == 2
    with pytest.raises(PublishedMeanwhile):
        publish(row, table, "day", based_on=seen, replaces=[day(1)])
    assert read_current(spark, table).count() == 6


def test_upsert_equals_merge_of_the_whole_table(spark, table):
    # Made-up rows: newer, older and tied versions over many dates.
    wide = spark.range(600).select(F.concat(F.lit("k"), F.col("id") % 300).alias("k"), F.expr("date_add(DATE'2025-01-01', int(id % 17))").alias("day"), F.col("id").cast("int").alias("v"), (F.hash("id") % 5).cast("int").alias("at"))
    stored, incoming = wide.where("v < 300"), wide.where("v >= 300 AND v % 3 = 0")
    publish(stored, table, "day")
    right = rows(merge_latest(stored, incoming, "k", ["at"], stored.columns))
    assert len(right) == 300
    upsert_version(spark, current_version(spark, table), incoming, "k", ["at"], "day")
    assert rows(read_current(spark, table)) == right
    before = {r[0]: r for r in rows(stored)}
    for r in rows(incoming):
        before[r[0]] = r if r[3] >= before[r[0]][3] else before[r[0]]
    assert right == sorted(before.values())
