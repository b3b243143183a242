"""Refreshing the sales tables for the order dates that an incremental run changed.

The order fact and daily sales note from which versions of the current tables they were
built. A refresh compares those with the newest versions, and only where their files
differ: an order date is affected when one of its orders changed, came or went, or when the
location of a customer or the category or name of a product that it refers to did. These
dates are built anew in both tables. All others keep their files.

Each table has notes of its own. A refresh that stopped between the two is finished by the
next one, and readers see the old version of a table until the new one is published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.commerce import CUSTOMERS, ORDERS, PRODUCTS
from tidemark.plans.concurrent import run_side_by_side
from tidemark.plans.gold import daily_sales, fact_orders, order_facts
from tidemark.plans.silver import SilverStore, build_silver
from tidemark.session import new_run_folder, use_utc
from tidemark.sources.tables import read_table
from tidemark.sources.versions import Version, current_version, publish, read_version

SOURCES = (ORDERS, CUSTOMERS, PRODUCTS)
BUILT_FROM = "built_from"


def _sources(spark: SparkSession, store: SilverStore) -> dict[str, Version]:
    return {spec.name: current_version(spark, store.current(spec)) for spec in SOURCES}


def _notes(sources: Mapping[str, Version]) -> dict:
    return {BUILT_FROM: {name: version.number for name, version in sources.items()}}


def _fact(spark: SparkSession, sources: Mapping[str, Version], dates: Sequence[dt.date] | None = None) -> DataFrame:
    orders = sources["orders"]
    folders = None if dates is None else orders.holding("order_date", dates)
    return fact_orders(orders.read(spark, folders), sources["customers"].read(spark), sources["products"].read(spark))


def build_sales(spark: SparkSession, store: SilverStore, gold_root: str) -> None:
    """Publish the order fact and daily sales, whole, from the store's current tables."""
    sources = _sources(spark, store)
    fact = publish(_fact(spark, sources), f"{gold_root}/fact_orders", "order_date", notes=_notes(sources))
    publish(daily_sales(fact.read(spark)), f"{gold_root}/daily_sales", "order_date", notes=_notes(sources))


def _changes(spark: SparkSession, old: Version, new: Version, key: str, columns: Sequence[str], prepare=lambda df: df) -> DataFrame:
    """Keys whose ``columns`` differ between two versions, with the values of both as ``was`` and ``now``.

    Rows in files that both versions share are equal and not read.
    """
    side = lambda version, other, name: prepare(version.read(spark, [f for f in version.folders if f not in other.folders])).select(key, F.struct(*columns).alias(name))
    return side(old, new, "was").join(side(new, old, "now"), key, "full").where(~F.col("was").eqNullSafe(F.col("now")))


def affected_dates(spark: SparkSession, old: Mapping[str, Version], new: Mapping[str, Version]) -> list[dt.date]:
    """Order dates on which a row of the fact differs between two states of the current tables."""
    facts = [c for c in order_facts(spark.createDataFrame([], ORDERS.state_schema())).columns]
    orders = _changes(spark, old["orders"], new["orders"], "order_id", facts, order_facts)
    found = [orders.select(F.explode(F.array("was.order_date", "now.order_date")).alias("order_date"))]
    for spec, columns in ((CUSTOMERS, ("city", "state")), (PRODUCTS, ("category", "product_name"))):
        changed = _changes(spark, old[spec.name], new[spec.name], spec.key, columns)
        # A row that appears without any value gives its orders nothing they did not have.
        changed = changed.where(" OR ".join(f"NOT (was.{c} <=> now.{c})" for c in columns))
        found.append(new["orders"].read(spark).select(spec.key, "order_date").join(changed.select(spec.key), spec.key, "left_semi").select("order_date"))
    return sorted(r[0] for r in reduce(DataFrame.union, found).where("order_date IS NOT NULL").distinct().collect())


def refresh_sales(spark: SparkSession, store: SilverStore, gold_root: str) -> dict[str, list[dt.date]]:
    """Bring both sales tables up to date; the dates replaced in each."""
    sources, replaced = _sources(spark, store), {}
    for name in ("fact_orders", "daily_sales"):
        table = current_version(spark, f"{gold_root}/{name}")
        since = {spec.name: read_version(spark, store.current(spec), table.notes[BUILT_FROM][spec.name]) for spec in SOURCES}
        same = next((dates for known, dates in replaced.values() if known == since), None)
        dates = affected_dates(spark, since, sources) if same is None else same
        replaced[name] = since, dates
        if name == "fact_orders":
            rows = _fact(spark, sources, dates)
        else:
            fact = current_version(spark, f"{gold_root}/fact_orders")
            rows = daily_sales(fact.read(spark, fact.holding("order_date", dates)))
        if since != sources:
            publish(rows, table.table_dir, "order_date", based_on=table, replaces=dates, notes=_notes(sources))
    return {name: dates for name, (_, dates) in replaced.items()}


def gold_refresh_changed_dates(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Sales tables built from the stored state, then refreshed after an incremental run; all daily sales."""
    use_utc(spark)
    store = SilverStore(store_root or new_run_folder(spark, "refresh"))
    gold_root = f"{store.root}/gold"
    run_side_by_side({s.name: (lambda s=s: store.adopt(spark, s, read_table(spark, tables_dir, s.state_table))) for s in SOURCES})
    build_sales(spark, store, gold_root)
    bronze, marks = read_table(spark, tables_dir, "bronze_log"), read_table(spark, tables_dir, "load_marks")
    run_side_by_side({s.name: (lambda s=s: build_silver(spark, s, bronze, store, marks=marks)) for s in SOURCES})
    refresh_sales(spark, store, gold_root)
    return current_version(spark, f"{gold_root}/daily_sales").read(spark)
