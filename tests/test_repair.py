"""Missed and hidden records, with made-up versions whose results are plain to see."""

import datetime as dt

from tests.test_silver_cases import UTC, bronze, order
from tidemark.commerce import ENTITIES, ORDERS
from tidemark.operators.typed import parse_payload, type_raw
from tidemark.plans.repair import hidden_by_bad_version, missed_updates_of

MARK = int(dt.datetime(2025, 9, 10, tzinfo=UTC).timestamp()) * 1_000_000


def day(n):
    return dt.datetime(2025, 9, n)


def test_missed_updates(spark):
    log = bronze(spark, [
        order("new", "2025-09-02T00:00:00"), order("new", "2025-09-03T00:00:00"), order("new", "2025-09-04T00:00:00", quantity="0"),
        order("old", "2025-09-05T00:00:00"), order("same", "2025-09-05T00:00:00"), order("ahead", "2025-09-05T00:00:00"),
        order("due", "2025-09-10T00:00:00"), order(None, "2025-09-01T00:00:00"),
    ])
    log = log.union(log)
    state = parse_payload(bronze(spark, [order("old", "2025-09-01T00:00:00"), order("same", "2025-09-05T00:00:00"), order("ahead", "2025-09-06T00:00:00")]), ORDERS)
    states = {name: state if name == "orders" else spark.createDataFrame([], spec.state_schema()) for name, spec in ENTITIES.items()}
    found = sorted(tuple(r) for r in missed_updates_of(log, states, {"silver.orders": MARK, "silver.products": MARK}).collect())
    assert found == [("orders", "new", day(3), None), ("orders", "old", day(5), day(1))]
    assert missed_updates_of(log, states, {}).collect() == []


def test_hidden_by_bad_version(spark):
    rows = [
        order("hidden", "2025-09-01T00:00:00"), order("hidden", "2025-09-02T00:00:00"), order("hidden", "2025-09-03T00:00:00", quantity="0", customer_id=" "),
        order("fine", "2025-09-01T00:00:00", quantity="0"), order("fine", "2025-09-02T00:00:00"),
        order("never", "2025-09-01T00:00:00", quantity="0"), order(None, "2025-09-01T00:00:00"),
    ]
    table = spark.createDataFrame([tuple(r.get(c) for c in ORDERS.field_names) + ("f",) for r in rows * 2], ", ".join(f"{c} string" for c in [*ORDERS.field_names, "source_file"]))
    found = [tuple(r) for r in hidden_by_bad_version(type_raw(table, ORDERS), ORDERS).collect()]
    assert found == [("orders", "hidden", day(3), "f", ["invalid_quantity", "missing_customer_id"], day(2))]
