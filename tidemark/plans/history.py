"""Customers with their history, and reports of what held at an earlier time.

The rows of a customer are compared in the order of time, but no task ever holds all of
them: order is kept within a customer's months, and a small table of one row per customer
and month carries over what crosses from one month to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.commerce import CUSTOMERS
from tidemark.operators import quality
from tidemark.operators.typed import type_raw
from tidemark.plans.gold import net_amount
from tidemark.session import use_utc
from tidemark.sources.tables import read_table

ATTRIBUTES = ("email", "full_name", "city", "state")


def with_neighbour(rows: DataFrame, key: str, at: str, value: Column, name: str, after: bool = False) -> DataFrame:
    """Adds a value of the row before (or after) each row of its key, by the time ``at``.

    The value comes as ``<name>.value``; ``name`` is NULL where there is no such row.
    Times must differ within a key.
    """
    direction = F.desc if after else F.asc
    rows = rows.withColumns({"_month": F.trunc(at, "month"), "_own": F.struct(value.alias("value"))})
    edge = F.min_by("_own", at) if after else F.max_by("_own", at)
    edges = rows.groupBy(key, "_month").agg(edge.alias("_edge"))
    edges = edges.withColumn("_beyond", F.lag("_edge").over(Window.partitionBy(key).orderBy(direction("_month")))).drop("_edge")
    near = F.lag("_own").over(Window.partitionBy(key, "_month").orderBy(direction(at)))
    return rows.withColumn("_near", near).join(edges, [key, "_month"]).withColumn(name, F.coalesce("_near", "_beyond")).drop("_month", "_own", "_near", "_beyond")


def customer_periods(raw_customers: DataFrame) -> DataFrame:
    """One row per period in which a customer's contact data and location stayed the same.

    Periods follow each other without a gap; the last one is current. Versions that break
    a quality rule are left out. Of versions with one time the greatest counts, by landing
    path and then by value.
    """
    valid = quality.accepted(quality.check(type_raw(raw_customers, CUSTOMERS), CUSTOMERS))
    rank = F.struct("source_file", *(c for c in CUSTOMERS.field_names if c not in ("customer_id", "updated_at")))
    versions = valid.groupBy("customer_id", "updated_at").agg(F.max(rank).alias("v"))
    versions = versions.select("customer_id", "updated_at", F.struct(*(f"v.{a}" for a in ATTRIBUTES)).alias("data"))
    compared = with_neighbour(versions, "customer_id", "updated_at", F.col("data"), "before")
    starts = compared.where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("data")))
    periods = with_neighbour(starts, "customer_id", "updated_at", F.col("updated_at"), "next", after=True)
    return periods.select("customer_id", "data.*", F.col("updated_at").alias("valid_from"), F.col("next.value").alias("valid_to"), F.col("next").isNull().alias("is_current"))


def as_of(facts: DataFrame, periods: DataFrame, key: str, at: str, valid_from: str, value: str, name: str) -> DataFrame:
    """Adds to each fact the value of the period that holds its time.

    Facts before the first period of their key take the first; those whose key has none
    get NULL. Facts and periods of a key are read together in the order of time, so none
    is compared with every period.
    """
    place = [F.col(at).alias("_at"), F.trunc(at, "month").alias("_month")]
    own = facts.select("*", *place, F.lit(None).cast(f"struct<v: {dict(periods.dtypes)[value]}>").alias("_period"))
    marks = periods.select(key, F.col(valid_from).alias("_at"), F.trunc(valid_from, "month").alias("_month"), F.struct(F.col(value).alias("v")).alias("_period"))
    both = own.withColumn("_fact", F.lit(1)).unionByName(marks.withColumn("_fact", F.lit(0)), allowMissingColumns=True)
    upto = Window.partitionBy(key, "_month").orderBy("_at", "_fact").rowsBetween(Window.unboundedPreceding, 0)
    months = both.groupBy(key, "_month").agg(F.max_by("_period", F.when(F.col("_fact") == 0, F.col("_at"))).alias("_last"), F.min_by("_period", F.when(F.col("_fact") == 0, F.col("_at"))).alias("_first"))
    by_month = Window.partitionBy(key).orderBy("_month")
    earlier = F.last("_last", ignorenulls=True).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("_first", ignorenulls=True).over(by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    months = months.select(key, "_month", F.coalesce(earlier, first).alias("_else"))
    found = both.withColumn("_now", F.last("_period", ignorenulls=True).over(upto)).where("_fact = 1").join(months, [key, "_month"])
    return found.select(*facts.columns, F.coalesce("_now", "_else")["v"].alias(name))


def sales_by_state_then_and_now(orders: DataFrame, customers: DataFrame, periods: DataFrame) -> DataFrame:
    """Orders and net revenue per month, by the customer's state at order time and today.

    All orders count, cancelled ones included.
    """
    facts = orders.select("customer_id", "order_ts", F.trunc("order_ts", "month").alias("order_month"), net_amount().alias("net"))
    then = as_of(facts, periods, "customer_id", "order_ts", "valid_from", "state", "state_then")
    # Added up per customer before the join, so one with very many orders brings few rows.
    per_customer = then.groupBy("customer_id", "order_month", "state_then").agg(F.count("*").alias("n"), F.sum("net").alias("net"))
    now = per_customer.join(customers.select("customer_id", F.col("state").alias("state_now")), "customer_id", "left")
    return now.groupBy("order_month", "state_then", "state_now").agg(F.sum("n").alias("orders"), F.sum("net").cast("decimal(34,2)").alias("net_revenue"))


# --- queries over a table folder ------------------------------------------------


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's periods of unchanged contact data and location, from the raw versions."""
    use_utc(spark)
    return customer_periods(read_table(spark, tables_dir, CUSTOMERS.raw_table))


def sales_then_and_now_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much past revenue moves between states when reports use today's locations."""
    use_utc(spark)
    orders, customers = (read_table(spark, tables_dir, t) for t in ("order_state", "customer_state"))
    return sales_by_state_then_and_now(orders, customers, customer_history(spark, tables_dir))
