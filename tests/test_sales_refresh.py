"""The refreshed sales tables equal a fresh build, and untouched dates keep their files."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_silver_cases import bronze, order
from tidemark.commerce import CUSTOMERS, ORDERS, PRODUCTS
from tidemark.plans import sales_refresh
from tidemark.plans.gold import daily_sales, fact_orders
from tidemark.plans.sales_refresh import build_sales, refresh_sales
from tidemark.plans.silver import SilverStore, build_silver
from tidemark.sources.versions import current_version


def day(n):
    return dt.date(2025, 9, n)


@pytest.fixture
def store(spark):
    """Made-up orders on five dates of two customers and two products, with sales tables."""
    store = SilverStore(tempfile.mkdtemp(prefix="refresh-"))
    at = "2025-09-06T00:00:00"
    orders = [order(f"O{n}", at, order_ts=f"2025-09-0{n}T10:00:00", customer_id=f"C{n % 2}", product_id=f"P{n % 2}") for n in range(1, 6)]
    build_silver(spark, ORDERS, bronze(spark, orders), store)
    update(spark, store, CUSTOMERS, [customer("C0", at), customer("C1", at)])
    update(spark, store, PRODUCTS, [product("P0", at), product("P1", at)])
    build_sales(spark, store, f"{store.root}/gold")
    return store


def customer(key, at, state="SP"):
    return {"customer_id": key, "email": "e", "state": state, "created_at": at, "updated_at": at}


def product(key, at, category="c", **fields):
    return {"product_id": key, "category": category, "unit_price": "1", "updated_at": at} | fields


def update(spark, store, spec, payloads):
    build_silver(spark, spec, bronze(spark, payloads, entity=spec.name), store)


def tables(spark, store):
    return {name: current_version(spark, f"{store.root}/gold/{name}") for name in ("fact_orders", "daily_sales")}


def check(spark, store, before, dates):
    """Both tables equal a fresh build, and all dates but these keep their folders."""
    fact = fact_orders(*(store.read_state(spark, s) for s in (ORDERS, CUSTOMERS, PRODUCTS)))
    rows = lambda df: sorted(map(str, df.collect()))
    for (name, now), fresh in zip(tables(spark, store).items(), (fact, daily_sales(fact)), strict=True):
        assert rows(now.read(spark)) == rows(fresh)
        assert set(before[name].folders) - set(now.folders) == set(before[name].holding("order_date", dates))


def test_only_affected_dates_are_replaced(spark, store):
    before, later = tables(spark, store), "2025-09-07T00:00:00"
    assert refresh_sales(spark, store, f"{store.root}/gold") == {"fact_orders": [], "daily_sales": []}
    # O1 moves to a new date and leaves its own empty; O2 is sent again unchanged.
    update(spark, store, ORDERS, [order("O1", later, order_ts="2025-09-09T10:00:00", customer_id="C1", product_id="P1"), order("O2", later, order_ts="2025-09-02T10:00:00", customer_id="C0", product_id="P0")])
    assert refresh_sales(spark, store, f"{store.root}/gold")["daily_sales"] == [day(1), day(9)]
    check(spark, store, before, [day(1)])
    # A customer of the even dates moves; a product changes only its price, which no fact shows.
    before = tables(spark, store)
    update(spark, store, CUSTOMERS, [customer("C0", later, "RJ"), customer("C7", later)])
    update(spark, store, PRODUCTS, [product("P1", later, unit_price="2")])
    assert refresh_sales(spark, store, f"{store.root}/gold")["fact_orders"] == [day(2), day(4)]
    check(spark, store, before, [day(2), day(4)])
    assert current_version(spark, f"{store.root}/gold/daily_sales").read(spark).where(F.col("state") == "RJ").count() == 2


def test_a_stop_between_the_tables_is_made_up_for(spark, store, monkeypatch):
    before = tables(spark, store)
    update(spark, store, PRODUCTS, [product("P0", "2025-09-08T00:00:00", "other")])
    with monkeypatch.context() as m:
        m.setattr(sales_refresh, "daily_sales", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_sales(spark, store, f"{store.root}/gold")
    assert tables(spark, store)["daily_sales"] == before["daily_sales"]
    assert refresh_sales(spark, store, f"{store.root}/gold") == {"fact_orders": [], "daily_sales": [day(2), day(4)]}
    check(spark, store, before, [day(2), day(4)])


def test_refresh_after_a_run_on_the_sample_tables(spark, sf001):
    from tidemark.plans.silver import silver_customers, silver_orders, silver_products

    found = sales_refresh.gold_refresh_changed_dates(spark, sf001)
    right = daily_sales(fact_orders(*(job(spark, sf001) for job in (silver_orders, silver_customers, silver_products))))
    assert sorted(map(str, found.collect())) == sorted(map(str, right.select(*found.columns).collect()))
