"""Customer periods, as-of sales and related products, with values worked out by hand.

All customers, orders and views are made up for the tests.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

from tidemark.commerce import CUSTOMERS
from tidemark.plans.history import customer_periods, sales_by_state_then_and_now
from tidemark.plans.related import viewed_together


def at(month, day):
    return dt.datetime(2025, month, day, tzinfo=dt.timezone.utc).replace(tzinfo=None)


def version(customer, month, day, state, email="e", **fields):
    row = dict(customer_id=customer, email=email, full_name=None, city=None, state=state, created_at="2025-01-01T00:00:00", updated_at=f"2025-{month:02}-{day:02}T00:00:00", source_file="a")
    return tuple((row | fields)[c] for c in [*CUSTOMERS.field_names, "source_file"])


def raw(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*CUSTOMERS.field_names, "source_file"]))


VERSIONS = [
    version("A", 1, 5, "SP"), version("A", 1, 9, "SP"), version("A", 3, 1, "SP"),  # resent unchanged, also in another month
    version("A", 3, 2, "RJ"), version("A", 6, 1, None), version("A", 6, 1, None), version("A", 7, 1, "SP"),
    version("A", 5, 1, "XX", email=" "),  # breaks a rule
    version("B", 2, 1, "SP", source_file="a"), version("B", 2, 1, "MG", source_file="b"),  # the greater landing path counts
    version("B", 2, 2, "mg"),
]


def test_periods_have_no_gaps_and_neighbours_differ(spark):
    found = sorted((r["customer_id"], r["valid_from"], r["valid_to"], r["state"], r["is_current"]) for r in customer_periods(raw(spark, VERSIONS)).collect())
    assert found == [
        ("A", at(1, 5), at(3, 2), "SP", False), ("A", at(3, 2), at(6, 1), "RJ", False), ("A", at(6, 1), at(7, 1), None, False), ("A", at(7, 1), None, "SP", True),
        ("B", at(2, 1), at(2, 2), "MG", False), ("B", at(2, 2), None, "mg", True),
    ]


def test_orders_take_the_state_of_their_time(spark):
    # Before the first period, at its start, within it, in a month without one, and of unknown customers.
    orders = [("A", at(1, 1)), ("A", at(3, 1)), ("A", at(3, 2)), ("A", at(5, 9)), ("A", at(6, 3)), ("A", at(9, 1)), ("C", at(3, 3)), ("B", at(3, 3))]
    table = spark.createDataFrame([(c, t, 2, Decimal("5.00"), Decimal("1.00")) for c, t in orders], "customer_id string, order_ts timestamp, quantity int, unit_price decimal(12,2), discount_amount decimal(12,2)")
    now = spark.createDataFrame([("A", "SP"), ("B", None)], "customer_id string, state string")
    found = {(r["order_month"].month, r["state_then"], r["state_now"]): (r["orders"], r["net_revenue"]) for r in sales_by_state_then_and_now(table, now, customer_periods(raw(spark, VERSIONS))).collect()}
    one = (1, Decimal("9.00"))
    assert found == {(1, "SP", "SP"): one, (3, "SP", "SP"): one, (3, "RJ", "SP"): one, (5, "RJ", "SP"): one, (6, None, "SP"): one, (9, "SP", "SP"): one, (3, None, None): one, (3, "mg", None): one}


def brute_force(sessions):
    together = {}
    for products in sessions:
        for p in products:
            together.setdefault(p, Counter()).update(products)
    return {p: sorted((-n, q) for q, n in c.items() if q != p)[:10] for p, c in together.items() if len(c) > 1}


def related(spark, sessions):
    views = [(f"s{i}", "product_view", p) for i, products in enumerate(sessions) for p in products]
    views += views[:50] + [("s0", "purchase", "bought"), ("s0", "product_view", None)]
    found = {}
    for r in sorted(viewed_together(spark.createDataFrame(views, "session_id string, event_type string, product_id string")).collect()):
        found.setdefault(r["product_id"], []).append((-r["sessions_together"], r["related_product_id"]))
        assert r["position"] == len(found[r["product_id"]])
    return found


def test_small_and_large_sessions_count_alike(spark):
    names = [f"p{i:03}" for i in range(700)]
    sessions = [{names[(i * k) % 700] for k in range(1, 6)} for i in range(300)]
    sessions += [set(names[:400]), set(names[300:]), set(names[::3]), {"alone"}]
    assert related(spark, sessions) == brute_force(sessions)


def test_a_session_of_ten_thousand_products(spark):
    names = [f"p{i:05}" for i in range(10_000)]
    found = related(spark, [set(names), {"p09998", "p09999"}])
    assert len(found) == 10_000
    assert found["p05000"] == [(-1, p) for p in names[:10]]
    assert found["p00003"] == [(-1, p) for p in names[:11] if p != "p00003"]
    assert found["p09999"] == [(-2, "p09998")] + [(-1, p) for p in names[:9]]
