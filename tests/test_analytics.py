"""Reports without an exact SQL statement: brute force and accuracy bounds."""

import datetime as dt
import math
from tidemark.plans import raw
from tidemark.plans.gold import fact_orders

T0 = dt.datetime(2025, 3, 1, 23, 0, 0)


def _events(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, session_id string, event_ts timestamp, event_type string")


def test_status_transitions_across_buckets_match_brute_force(spark):
    # Made-up order versions: one busy order spanning many hours, ties in time,
    # repeated versions and an unchanged status.
    base = dt.datetime(2025, 5, 1, 22, 0)
    rows = [("O1", base + dt.timedelta(minutes=m), s) for m, s in [
        (0, "created"), (30, "paid"), (61, "paid"), (61, "Paid"), (125, "shipped"), (600, "delivered"),
        (600, "delivered"), (1500, "cancelled"),
    ]]
    rows += [("O2", base, "created"), ("O2", base + dt.timedelta(days=3), "paid"), ("O3", base, "created")]
    df = spark.createDataFrame(rows, "order_id string, updated_at timestamp, order_status string")
    got = {(r["from_status"], r["to_status"]): (r["transitions"], r["orders"]) for r in raw.status_transitions(df).collect()}
    expected = {}
    for o in {r[0] for r in rows}:
        seq = sorted({(t, s) for oid, t, s in rows if oid == o})
        for (_, a), (_, b) in zip(seq, seq[1:]):
            n, orders = expected.get((a, b), (0, set()))
            expected[(a, b)] = (n + 1, orders | {o})
    assert got == {k: (n, len(os)) for k, (n, os) in expected.items()}
