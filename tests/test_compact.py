"""Compacting the bronze log changes files and no rows."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from tidemark.plans.bronze import BRONZE_SCHEMA, append_bronze, compact, read_committed
from tidemark.sources import versions
from tidemark.sources.versions import current_version


def log(spark, day, payloads, batch):
    ts = dt.datetime(2025, 3, day, 6, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, "storefront", "orders", "f.csv", ts, ts.date(), batch) for p in payloads], BRONZE_SCHEMA)


@pytest.fixture
def path(spark):
    # Made-up payloads, some repeated or damaged on purpose.
    folder = tempfile.mkdtemp(prefix="compact-") + "/bronze_log.parquet"
    for run in range(4):
        append_bronze(log(spark, 1, ['{"a": 1 }', '{"a": 1 }', '{"a', f'{{"b": {run}}}'], f"r{run}"), folder, f"r{run}")
    append_bronze(log(spark, 2, ["{}"], "r9"), folder, "r9")
    return folder


def contents(df):
    return Counter(tuple(r) for r in df.collect())


def files(version):
    return [f for d in version.folders for f in os.listdir(f"{version.table_dir}/{d}") if f.endswith(".parquet")]


def test_one_file_for_each_small_date(spark, path):
    before, rows = current_version(spark, path), contents(read_committed(spark, path))
    after = compact(spark, path)
    assert len(files(before)) == 5 and len(files(after)) == len(after.folders) == 2
    # The second date had one file and keeps it.
    assert set(after.folders) & set(before.folders) == {before.folders[-1]}
    assert contents(read_committed(spark, path)) == contents(before.read(spark)) == rows
    assert compact(spark, path) == after


def test_a_date_of_the_target_size_is_one_file(spark, path):
    append_bronze(log(spark, 3, ["x"] * 3000, "many"), path, "many")
    append_bronze(log(spark, 3, [f"{i:09d}" for i in range(1000)], "more"), path, "more")
    rows = contents(read_committed(spark, path))
    size = sum(os.path.getsize(f"{path}/{d}/{f}") for d in current_version(spark, path).holding("ingestion_date", ["2025-03-03"]) for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet"))
    before = current_version(spark, path)
    assert compact(spark, path, target_bytes=size) != before
    assert contents(read_committed(spark, path)) == rows
    (folder,) = current_version(spark, path).holding("ingestion_date", ["2025-03-03"])
    assert len([f for f in os.listdir(f"{path}/{folder}") if f.endswith(".parquet")]) == 1


def test_a_stop_leaves_the_old_log(spark, path, monkeypatch):
    rows = contents(read_committed(spark, path))
    with monkeypatch.context() as m:
        m.setattr(versions, "_list", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compact(spark, path)
    assert contents(read_committed(spark, path)) == rows
    assert compact(spark, tempfile.mkdtemp() + "/none") is None
