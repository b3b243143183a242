"""Typing expressions on odd text built by the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions import (
    clean_text,
    landing_batch_date,
    parse_bool,
    parse_int,
    parse_money,
    parse_timestamp,
)
from tidemark.operators.typed import normalize_text


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_trims_spaces_only(spark):
    assert _one(spark, clean_text, ["  a b  ", "\ta\t", "   ", "", None, "JOSÉ"]) == ["a b", "\ta\t", None, None, None, "JOSÉ"]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(" x ", "\ty "), ("", None)], "a string, b string")
    once = normalize_text(df)
    assert once.collect() == normalize_text(once).collect()


def test_timestamps(spark):
    got = _one(spark, parse_timestamp, [
        "2025-01-02T03:04:05", " 2025-01-02 03:04:05.123456 ", "2025-02-30T00:00:00",
        "not-a-timestamp", "31/12/2025 10:00", "2025-01-02", None,
    ])
    assert got[:2] == [dt.datetime(2025, 1, 2, 3, 4, 5), dt.datetime(2025, 1, 2, 3, 4, 5, 123456)]
    assert got[2:] == [None] * 5


def test_integers_money_and_booleans(spark):
    assert _one(spark, parse_int, ["2", " -2 ", "2.5", "two", "", "99999999999"]) == [2, -2, None, None, None, None]
    assert _one(spark, parse_money, ["129.90", "12,90", "1e3", "-1.00", "", "2.555", "NaN"]) == [
        Decimal("129.90"), None, Decimal("1000.00"), Decimal("-1.00"), None, Decimal("2.56"), None,
    ]
    assert _one(spark, parse_bool, ["true", "True", "1", "Y", "no", "0", "maybe", ""]) == [
        True, True, True, True, False, False, None, None,
    ]


def test_batch_date_of_odd_paths(spark):
    got = _one(spark, landing_batch_date, [
        "landing/batch_date=2025-03-10/orders.csv", "landing/reprocess/batch_date=2025-03-11/orders.csv",
        "landing/orders.csv", "landing/batch_date=2025-13-45/orders.csv", None,
    ])
    assert got == [dt.date(2025, 3, 10), dt.date(2025, 3, 11), None, None, None]
