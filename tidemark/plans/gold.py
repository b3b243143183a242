"""Reporting (gold) tables built from the current-state tables.

The order fact joins each order to its customer's current location and its
product's category; the four aggregates read the fact. Dimension joins carry
no hints: Spark broadcasts a side only when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks at run time),
and otherwise sort-merges with skew splitting, so a large customer table or
a hot customer never forces an unbounded broadcast or one giant task.

The fact holds one row per order (state tables have unique keys), so order
counts are plain counts; customer counts are exact distinct counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import utc_date
from tidemark.plans.concurrent import run_side_by_side
from tidemark.session import new_run_folder, use_utc
from tidemark.sources.tables import read_table
from tidemark.sources.versions import Version, publish

GOLD_TABLES = ("fact_orders", "daily_sales", "customer_lifetime_value", "payment_metrics", "funnel_metrics")
STATE_TABLES = ("customer_state", "product_state", "order_state", "payment_state", "event_state")


def gross_amount():
    return F.col("quantity") * F.col("unit_price")


def net_amount():
    return gross_amount() - F.col("discount_amount")


def not_cancelled():
    """Status present and not exactly ``cancelled`` (``Cancelled`` is kept)."""
    return F.col("order_status").isNotNull() & (F.col("order_status") != F.lit("cancelled"))


def order_amounts(orders: DataFrame) -> DataFrame:
    """Gross and net amount per order; exact decimals, net may be negative."""
    return orders.select(
        "order_id",
        gross_amount().cast("decimal(23,2)").alias("gross_amount"),
        net_amount().cast("decimal(24,2)").alias("net_amount"),
    )


def order_facts(orders: DataFrame) -> DataFrame:
    """One row per order with its date and amounts."""
    return orders.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_ts",
        utc_date("order_ts").alias("order_date"),
        "quantity",
        gross_amount().cast("decimal(23,2)").alias("gross_amount"),
        "discount_amount",
        net_amount().cast("decimal(24,2)").alias("net_amount"),
        "order_status",
    )


def with_location(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Order facts with the customer's current city and state."""
    return facts.join(customers.select("customer_id", "city", "state"), "customer_id", "left").select(*facts.columns, "city", "state")


def with_product(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Order facts with the product's category and name."""
    attributes = ("category", "product_name")
    return facts.join(products.select("product_id", *attributes), "product_id", "left").select(*facts.columns, *attributes)


def fact_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with amounts, the customer's location and the product's category."""
    return with_product(with_location(order_facts(orders), customers), products)


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per order date, customer state and product category; cancelled orders included."""
    return fact.groupBy("order_date", "state", "category").agg(
        F.count("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("gross_amount").cast("decimal(34,2)").alias("gross_revenue"),
        F.sum("net_amount").cast("decimal(35,2)").alias("net_revenue"),
    )


def sort_daily_sales(sales: DataFrame) -> DataFrame:
    return sales.orderBy(
        F.col("order_date").asc_nulls_first(),
        F.col("state").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    )


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer and current location, over orders not cancelled."""
    return (
        fact.where(not_cancelled())
        .groupBy("customer_id", "city", "state")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("net_amount").cast("decimal(35,2)").alias("lifetime_value"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )


def payment_order_join(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each payment with its order's date; NULL when the order is unknown."""
    order_dates = orders.select("order_id", utc_date("order_ts").alias("order_date"))
    return payments.select(
        "transaction_id", "order_id", "payment_method", "payment_status", "amount"
    ).join(order_dates, "order_id", "left").select(
        "transaction_id", "order_id", "payment_method", "payment_status", "amount", "order_date"
    )


def payment_metrics(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order date, method and status; payments are dated by their order."""
    return (
        payment_order_join(payments, orders)
        .groupBy("order_date", "payment_method", "payment_status")
        .agg(
            F.count("transaction_id").alias("transactions"),
            F.sum("amount").cast("decimal(23,2)").alias("amount"),
        )
    )


def funnel_metrics(events: DataFrame) -> DataFrame:
    """Events and distinct sessions per day, event type and device."""
    return (
        events.groupBy(utc_date("event_ts").alias("event_date"), "event_type", "device_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"))
    )


def daily_row_count(df: DataFrame, ts_column: str, date_name: str, count_name: str) -> DataFrame:
    """Rows per UTC day, in day order."""
    return (
        df.groupBy(utc_date(ts_column).alias(date_name))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(date_name)
    )


def daily_average_net(orders: DataFrame) -> DataFrame:
    """Orders and mean net amount per UTC order day, in day order."""
    return (
        orders.groupBy(utc_date("order_ts").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(net_amount()).cast("double").alias("avg_net_amount"),
        )
        .orderBy("order_date")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows, as one union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# --- publishing ---------------------------------------------------------------

# Partition column of each gold table; lifetime value is unpartitioned.
GOLD_PARTITIONS = {
    "fact_orders": "order_date",
    "daily_sales": "order_date",
    "customer_lifetime_value": None,
    "payment_metrics": "order_date",
    "funnel_metrics": "event_date",
}


def build_gold(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    events: DataFrame,
    gold_root: str,
) -> DataFrame:
    """Publish the five gold tables under ``gold_root`` and return their row counts.

    Each table is replaced wholly by publishing a new version, so no stale
    partition survives. The fact is published first and read back, so the
    tables derived from it reuse the stored fact instead of recomputing joins.
    """
    published: dict[str, Version] = {}
    published["fact_orders"] = publish(
        fact_orders(orders, customers, products), f"{gold_root}/fact_orders", GOLD_PARTITIONS["fact_orders"]
    )
    fact = published["fact_orders"].read(spark)
    derived = {
        "daily_sales": daily_sales(fact),
        "customer_lifetime_value": customer_lifetime_value(fact),
        "payment_metrics": payment_metrics(payments, orders),
        "funnel_metrics": funnel_metrics(events),
    }
    published.update(
        run_side_by_side(
            {
                name: (lambda name=name, df=df: publish(df, f"{gold_root}/{name}", GOLD_PARTITIONS[name]))
                for name, df in derived.items()
            }
        )
    )
    return row_counts({name: published[name].read(spark) for name in GOLD_TABLES})


# --- queries over a table folder ------------------------------------------------


def _state(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_orders(
        _state(spark, tables_dir, "order_state"),
        _state(spark, tables_dir, "customer_state"),
        _state(spark, tables_dir, "product_state"),
    )


def _published(spark: SparkSession, name: str, df: DataFrame, gold_root: str | None) -> DataFrame:
    """Replace one gold table and return what is read back from it."""
    return publish(df, f"{gold_root or new_run_folder(spark, 'gold')}/{name}", GOLD_PARTITIONS[name]).read(spark)


def order_amounts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net amount of each current order."""
    use_utc(spark)
    return order_amounts(_state(spark, tables_dir, "order_state"))


def fact_orders_report(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """The order fact built from the current-state tables. Replaces the gold table."""
    use_utc(spark)
    return _published(spark, "fact_orders", _fact(spark, tables_dir), gold_root)


def daily_sales_report(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Daily sales by customer state and product category. Replaces the gold table."""
    use_utc(spark)
    return _published(spark, "daily_sales", daily_sales(_fact(spark, tables_dir)), gold_root)


def daily_sales_sorted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales returned in date, state and category order, NULLs first."""
    use_utc(spark)
    return sort_daily_sales(daily_sales(_fact(spark, tables_dir)))


def customer_lifetime_value_report(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Lifetime value per customer over orders not cancelled. Replaces the gold table."""
    use_utc(spark)
    located = with_location(order_facts(_state(spark, tables_dir, "order_state")), _state(spark, tables_dir, "customer_state"))
    return _published(spark, "customer_lifetime_value", customer_lifetime_value(located), gold_root)


def payment_metrics_report(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Payment counts and amounts per order date, method and status. Replaces the gold table."""
    use_utc(spark)
    return _published(spark, "payment_metrics", payment_metrics(_state(spark, tables_dir, "payment_state"), _state(spark, tables_dir, "order_state")), gold_root)


def payment_order_join_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current payment with its order's date, NULL when the order is unknown."""
    use_utc(spark)
    return payment_order_join(_state(spark, tables_dir, "payment_state"), _state(spark, tables_dir, "order_state"))


def funnel_metrics_report(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Events and sessions per day, event type and device. Replaces the gold table."""
    use_utc(spark)
    return _published(spark, "funnel_metrics", funnel_metrics(_state(spark, tables_dir, "event_state")), gold_root)


def daily_event_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browsing events per day, in day order."""
    use_utc(spark)
    return daily_row_count(_state(spark, tables_dir, "event_state"), "event_ts", "event_date", "events")


def daily_average_net_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and mean net order value per order day, in day order."""
    use_utc(spark)
    return daily_average_net(_state(spark, tables_dir, "order_state"))


def state_row_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the five current-state tables."""
    use_utc(spark)
    return row_counts({name: _state(spark, tables_dir, name) for name in STATE_TABLES})


def gold_build_job(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Rebuild all five gold tables from the current state; one row count per table."""
    use_utc(spark)
    gold_root = gold_root or new_run_folder(spark, "gold")
    return build_gold(
        spark,
        _state(spark, tables_dir, "order_state"),
        _state(spark, tables_dir, "customer_state"),
        _state(spark, tables_dir, "product_state"),
        _state(spark, tables_dir, "payment_state"),
        _state(spark, tables_dir, "event_state"),
        gold_root,
    )
