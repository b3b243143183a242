"""Products that customers view together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import use_utc
from tidemark.sources.tables import read_table

#: Sessions that view more products than this are not paired out.
LARGE_SESSION = 200


def _pairs(views: DataFrame) -> DataFrame:
    """Ordered pairs of different products viewed in one session."""
    other = views.select("session_id", F.col("product_id").alias("related_product_id"))
    return views.join(other, "session_id").where("product_id != related_product_id").select("product_id", "related_product_id")


def viewed_together(events: DataFrame, keep: int = 10) -> DataFrame:
    """For each product the ``keep`` others that most sessions view with it; ties to the lesser id.

    A session counts once for a pair. Most sessions are small and simply paired out. A
    session of very many products (a crawler's) would give the square of them, although
    it adds one to each pair. So its pairs are only counted where they can matter: for
    pairs that a small session has too, for products of several large sessions, and for
    the session's ``keep + 1`` least ids, which come first among all others.
    """
    views = events.where("event_type = 'product_view' AND product_id IS NOT NULL").select("session_id", "product_id").distinct()
    sizes = views.groupBy("session_id").agg(F.count("*").alias("products"))
    large = views.join(sizes.where(F.col("products") > LARGE_SESSION), "session_id").drop("products")
    small = views.join(sizes.where(F.col("products") <= LARGE_SESSION), "session_id").drop("products")
    counted = _pairs(small).groupBy("product_id", "related_product_id").agg(F.count("*").alias("together"))

    least = large.withColumn("place", F.row_number().over(Window.partitionBy("session_id").orderBy("product_id"))).where(F.col("place") <= keep + 1)
    first = large.join(least.select("session_id", F.col("product_id").alias("related_product_id")), "session_id").where("product_id != related_product_id")
    often = large.join(large.groupBy("product_id").agg(F.count("*").alias("sessions")).where("sessions > 1").select("product_id"), "product_id")
    wanted = counted.select("product_id", "related_product_id").union(first.select("product_id", "related_product_id")).union(_pairs(often)).distinct()
    both = wanted.join(large, "product_id").join(large.withColumnRenamed("product_id", "related_product_id"), ["related_product_id", "session_id"])
    added = both.groupBy("product_id", "related_product_id").agg(F.count("*").alias("together"))

    total = counted.unionByName(added).groupBy("product_id", "related_product_id").agg(F.sum("together").alias("sessions_together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("sessions_together"), "related_product_id")
    return total.withColumn("position", F.row_number().over(order)).where(F.col("position") <= keep).select("product_id", "position", "related_product_id", "sessions_together")


def products_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the ten others most often viewed in the same sessions."""
    use_utc(spark)
    return viewed_together(read_table(spark, tables_dir, "event_state"))
