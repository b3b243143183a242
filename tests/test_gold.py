"""The reporting tables on a few made-up rows, with values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tidemark.plans import gold


def at(day, hour=10):
    return dt.datetime(2025, 5, day, hour)


def day(n):
    return dt.date(2025, 5, n)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        ("O1", "C1", "P1", at(1), 2, D("10.00"), D("1.50"), "paid"),
        ("O2", "C1", "P1", at(1, 23), 1, D("10.00"), D("0.00"), "cancelled"),
        ("O3", "C2", "P2", at(1), 3, D("1.00"), D("5.00"), "shipped"),  # a discount above the price
        ("O4", "C9", None, at(2, 0), 1, D("7.00"), D("0.00"), None),  # an unknown customer, no product, no status
        ("O5", "C1", "P1", at(2), 1, D("4.00"), D("0.00"), "Cancelled"),  # only the exact word cancels
    ]
    return spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, order_ts timestamp, quantity int, unit_price decimal(12,2), discount_amount decimal(12,2), order_status string")


@pytest.fixture(scope="module")
def fact(spark, orders):
    customers = spark.createDataFrame([("C1", "Rio", "RJ"), ("C2", None, "SP"), ("C3", "Rio", "RJ")], "customer_id string, city string, state string")
    products = spark.createDataFrame([("P1", "toys", "Car"), ("P2", None, "Pen")], "product_id string, category string, product_name string")
    return gold.fact_orders(orders, customers, products)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_fact_keeps_every_order_with_its_amounts(fact):
    found = {r["order_id"]: (r["order_date"], r["gross_amount"], r["net_amount"], r["city"], r["state"], r["category"], r["product_name"]) for r in fact.collect()}
    assert found == {
        "O1": (day(1), D("20.00"), D("18.50"), "Rio", "RJ", "toys", "Car"),
        "O2": (day(1), D("10.00"), D("10.00"), "Rio", "RJ", "toys", "Car"),
        "O3": (day(1), D("3.00"), D("-2.00"), None, "SP", None, "Pen"),
        "O4": (day(2), D("7.00"), D("7.00"), None, None, None, None),
        "O5": (day(2), D("4.00"), D("4.00"), "Rio", "RJ", "toys", "Car"),
    }


def test_daily_sales_count_cancelled_orders_too(fact):
    assert rows(gold.daily_sales(fact)) == sorted([
        (day(1), "RJ", "toys", 2, 1, 3, D("30.00"), D("28.50")),
        (day(1), "SP", None, 1, 1, 3, D("3.00"), D("-2.00")),
        (day(2), None, None, 1, 1, 1, D("7.00"), D("7.00")),
        (day(2), "RJ", "toys", 1, 1, 1, D("4.00"), D("4.00")),
    ], key=str)


def test_lifetime_value_leaves_cancelled_and_unknown_status_out(fact):
    assert rows(gold.customer_lifetime_value(fact)) == [("C1", "Rio", "RJ", 2, D("22.50"), at(2)), ("C2", None, "SP", 1, D("-2.00"), at(1))]


def test_payments_are_dated_by_their_order(spark, orders):
    payments = [("T1", "O1", "pix", "captured", D("5.00")), ("T2", "O2", "pix", "captured", D("6.00")), ("T3", "O4", "pix", "captured", D("1.00")), ("T4", "O1", "card", "failed", D("2.00")), ("T5", "OX", "pix", "captured", D("9.00"))]
    table = spark.createDataFrame(payments, "transaction_id string, order_id string, payment_method string, payment_status string, amount decimal(12,2)")
    assert rows(gold.payment_metrics(table, orders)) == sorted([
        (day(1), "pix", "captured", 2, D("11.00")), (day(2), "pix", "captured", 1, D("1.00")), (day(1), "card", "failed", 1, D("2.00")), (None, "pix", "captured", 1, D("9.00")),
    ], key=str)


def test_funnel_counts_events_and_sessions(spark):
    events = spark.createDataFrame([("S1", "view", "app", at(1)), ("S1", "view", "app", at(1, 23)), ("S2", "view", "app", at(1)), ("S1", "view", None, at(1)), ("S1", "buy", "app", at(2, 0))], "session_id string, event_type string, device_type string, event_ts timestamp")
    assert rows(gold.funnel_metrics(events)) == sorted([(day(1), "view", "app", 3, 2), (day(1), "view", None, 1, 1), (day(2), "buy", "app", 1, 1)], key=str)


def test_daily_counts_and_averages(orders):
    assert rows(gold.daily_row_count(orders, "order_ts", "d", "n")) == [(day(1), 3), (day(2), 2)]
    assert [(r[0], r[1], round(r[2], 6)) for r in gold.daily_average_net(orders).collect()] == [(day(1), 3, round(26.5 / 3, 6)), (day(2), 2, 5.5)]
