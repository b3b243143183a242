"""Reports over the raw landing tables: typing, latest versions, rule checks
and key audits. Raw tables hold every column as text, exactly as read from
headed CSV, with the landing path in ``source_file``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.commerce import CUSTOMERS, ENTITIES, EVENTS, ORDERS, PRODUCTS, TRANSACTIONS
from tidemark.functions.parsing import clean_text, landing_batch_date, utc_date
from tidemark.operators import latest, quality
from tidemark.operators.typed import normalize_text, type_raw
from tidemark.session import use_utc
from tidemark.sources.tables import read_table
from tidemark.spec import EntitySpec


def typed(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    return type_raw(read_table(spark, tables_dir, spec.raw_table), spec)


def current_from_raw(typed_rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Latest version per key, then only rows passing every rule."""
    return quality.accepted(quality.check(latest.latest_raw(typed_rows, spec), spec))


def first_load_checked(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """Raw rows typed, reduced to one per key, with their failed rules attached."""
    return quality.check(latest.latest_raw(typed(spark, tables_dir, spec), spec), spec)


def status_transitions(orders_typed: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Count moves between consecutive order statuses, versions ordered by time then text.

    Versions are ordered per (order, time bucket), so an order with a huge
    history spreads over many tasks. Pairs inside a bucket come from ``lead``;
    the pair across a bucket boundary joins a bucket's last version to the
    next non-empty bucket's first, found on a small per-bucket table.
    """
    bucket_len = bucket_hours * 3600 * 1_000_000
    versions = (
        orders_typed.select("order_id", "updated_at", "order_status")
        .dropna()
        .distinct()
        .withColumn("_bucket", F.floor(F.unix_micros("updated_at") / bucket_len))
    )
    in_bucket = Window.partitionBy("order_id", "_bucket").orderBy("updated_at", "order_status")
    inner = versions.select(
        "order_id",
        F.col("order_status").alias("from_status"),
        F.lead("order_status").over(in_bucket).alias("to_status"),
    ).where(F.col("to_status").isNotNull())

    ends = versions.groupBy("order_id", "_bucket").agg(
        F.min(F.struct("updated_at", "order_status")).alias("_first"),
        F.max(F.struct("updated_at", "order_status")).alias("_last"),
    )
    by_order = Window.partitionBy("order_id").orderBy("_bucket")
    across = (
        ends.withColumn("_next_first", F.lead("_first").over(by_order))
        .where(F.col("_next_first").isNotNull())
        .select(
            "order_id",
            F.col("_last.order_status").alias("from_status"),
            F.col("_next_first.order_status").alias("to_status"),
        )
    )
    return inner.unionByName(across).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def file_inventory(raw: DataFrame, entity_name: str) -> DataFrame:
    """Landing files of one entity with batch date, reprocess flag and row count."""
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(entity_name).alias("entity"),
        "source_file",
        landing_batch_date("source_file").alias("batch_date"),
        F.col("source_file").contains("/reprocess/").alias("reprocessed"),
        "rows",
    )


# --- queries over a table folder ------------------------------------------------


def orders_typed(spark, tables_dir):
    """Raw order rows typed and trimmed, with landing path and order date."""
    use_utc(spark)
    return typed(spark, tables_dir, ORDERS)


def payments_typed(spark, tables_dir):
    """Raw payment rows typed and trimmed, with landing path and transaction date."""
    use_utc(spark)
    return typed(spark, tables_dir, TRANSACTIONS)


def events_typed(spark, tables_dir):
    """Raw event rows typed and trimmed, with landing path and event date."""
    use_utc(spark)
    return typed(spark, tables_dir, EVENTS)


def products_typed(spark, tables_dir):
    """Raw product rows typed and trimmed, with landing path."""
    use_utc(spark)
    return typed(spark, tables_dir, PRODUCTS)


def normalized_raw_customers(spark, tables_dir):
    """Raw customers with every text value trimmed and empty values NULL."""
    return normalize_text(read_table(spark, tables_dir, CUSTOMERS.raw_table))


def raw_orders_distinct(spark, tables_dir):
    """Raw orders with exact repeated rows removed."""
    return read_table(spark, tables_dir, ORDERS.raw_table).distinct()


def _violations(spec):
    def query(spark, tables_dir):
        use_utc(spark)
        return quality.rule_violations(typed(spark, tables_dir, spec), spec)

    query.__name__ = f"{spec.name}_rule_violations"
    query.__doc__ = f"Quarantine rows for raw {spec.name}: one per distinct typed row and failed rule."
    return query


customer_rule_violations = _violations(CUSTOMERS)
product_rule_violations = _violations(PRODUCTS)
order_rule_violations = _violations(ORDERS)
payment_rule_violations = _violations(TRANSACTIONS)
event_rule_violations = _violations(EVENTS)


def orders_accepted(spark, tables_dir):
    """Raw order rows passing every order rule, repeats kept."""
    use_utc(spark)
    return quality.accepted(quality.check(typed(spark, tables_dir, ORDERS), ORDERS))


def orders_latest(spark, tables_dir):
    """The latest version of each raw order, before validation."""
    use_utc(spark)
    return latest.latest_raw(typed(spark, tables_dir, ORDERS), ORDERS)


def events_latest(spark, tables_dir):
    """The latest version of each raw event, before validation."""
    use_utc(spark)
    return latest.latest_raw(typed(spark, tables_dir, EVENTS), EVENTS)


def _current(spec):
    def query(spark, tables_dir):
        use_utc(spark)
        return current_from_raw(typed(spark, tables_dir, spec), spec)

    query.__name__ = f"{spec.name}_current_from_raw"
    query.__doc__ = f"Current {spec.name} from the raw batches: latest version per key, valid rows only."
    return query


orders_current_from_raw = _current(ORDERS)
customers_current_from_raw = _current(CUSTOMERS)
products_current_from_raw = _current(PRODUCTS)
payments_current_from_raw = _current(TRANSACTIONS)
events_current_from_raw = _current(EVENTS)


def quality_report_raw(spark, tables_dir):
    """First-load counts per entity: validated, accepted, rejected rows and violations."""
    use_utc(spark)
    parts = [
        quality.run_counts(first_load_checked(spark, tables_dir, spec)).select(
            F.lit(spec.name).alias("entity"), "total_rows", "accepted_rows", "rejected_rows", "violations"
        )
        for spec in ENTITIES.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def quarantine_by_reason(spark, tables_dir):
    """First-load quarantine size per entity and failed rule."""
    use_utc(spark)
    parts = [
        quality.violations_by_rule(first_load_checked(spark, tables_dir, spec)).select(
            F.lit(spec.name).alias("entity"), "rejection_reason", "rows"
        )
        for spec in ENTITIES.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def _first_column(df: DataFrame) -> str:
    return df.columns[0]


def duplicate_key_audit(spark, tables_dir):
    """Surplus rows beyond one per trimmed business key, per raw table."""
    parts = []
    for spec in ENTITIES.values():
        raw = read_table(spark, tables_dir, spec.raw_table)
        summary = quality.duplicate_summary(raw, clean_text(_first_column(raw)))
        parts.append(summary.select(F.lit(spec.raw_table).alias("table_name"), "rows", "distinct_keys", "duplicates"))
    return reduce(DataFrame.unionByName, parts)


def null_key_audit(spark, tables_dir):
    """Rows whose business key is NULL, empty or only spaces, per raw table."""
    parts = []
    for spec in ENTITIES.values():
        raw = read_table(spark, tables_dir, spec.raw_table)
        missing = clean_text(_first_column(raw)).isNull()
        parts.append(raw.agg(F.count_if(missing).alias("null_keys")).select(F.lit(spec.raw_table).alias("table_name"), "null_keys"))
    return reduce(DataFrame.unionByName, parts)


def order_status_transitions(spark, tables_dir):
    """Counts of moves between consecutive raw order statuses."""
    use_utc(spark)
    return status_transitions(typed(spark, tables_dir, ORDERS))


def landing_file_inventory(spark, tables_dir):
    """Landed files per entity with batch date, reprocess flag and rows."""
    parts = [
        file_inventory(read_table(spark, tables_dir, spec.raw_table), spec.name) for spec in ENTITIES.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_row_counts(spark, tables_dir):
    """Rows one ingest run lands per entity: every raw row, repeats included."""
    parts = [
        read_table(spark, tables_dir, spec.raw_table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.name).alias("entity"), "rows"
        )
        for spec in ENTITIES.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def landing_delay(typed_rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rows per whole days between a version's UTC date and its landing batch date."""
    delay = F.datediff(landing_batch_date("source_file"), utc_date(spec.version))
    return (
        typed_rows.select(delay.alias("delay_days"))
        .where(F.col("delay_days").isNotNull())
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("entity"), F.col("delay_days").cast("int"), "rows")
    )


def landing_delay_histogram(spark, tables_dir):
    """How late versions land: rows per entity and days from version date to batch date.

    Sizes how far back an incremental run's mark should reach to catch late data.
    """
    use_utc(spark)
    parts = [landing_delay(typed(spark, tables_dir, spec), spec) for spec in ENTITIES.values()]
    return reduce(DataFrame.unionByName, parts)


def daily_sales_raw(spark, tables_dir):
    """Daily sales by state and category straight from the raw batches."""
    from tidemark.plans.gold import daily_sales, fact_orders

    use_utc(spark)
    orders = current_from_raw(typed(spark, tables_dir, ORDERS), ORDERS)
    customers = current_from_raw(typed(spark, tables_dir, CUSTOMERS), CUSTOMERS)
    products = current_from_raw(typed(spark, tables_dir, PRODUCTS), PRODUCTS)
    return daily_sales(fact_orders(orders, customers, products))
