"""Which fields the source payloads really carry, against those that each entity declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.commerce import ENTITIES
from tidemark.functions.parsing import clean_text, typed_value
from tidemark.operators.typed import BARE_NUMBER, is_json_object
from tidemark.session import use_utc
from tidemark.sources.tables import read_table


def _last_of_each(entries: Column) -> Column:
    """Entries of a payload, of those with one name the last, as the typed fields are read."""
    names = F.transform(entries, lambda e: e["key"])
    later = lambda i: F.slice(names, i + 2, F.size(names))
    last = F.filter(entries, lambda e, i: ~F.array_contains(later(i), e["key"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)


def field_drift(bronze: DataFrame) -> DataFrame:
    """One row per entity and field that is declared or occurs in a payload.

    ``present`` counts payloads that have the field with a value other than null,
    ``unreadable`` those of them whose text does not parse as the declared kind.
    Payloads that are not JSON objects do not count. Each payload is parsed once, for
    whatever names it has.
    """
    kinds = [(spec.name, field, kind) for spec in ENTITIES.values() for field, kind in spec.columns]
    declared = bronze.sparkSession.createDataFrame(kinds, "entity string, field string, kind string")
    # Numbers keep their digits as text, as where payloads are typed.
    fields = F.map_entries(F.from_json(F.regexp_replace("payload", BARE_NUMBER, '$1"$2"'), "map<string,string>", {"mode": "PERMISSIVE"}))
    payloads = bronze.where(F.col("entity").isin(*ENTITIES) & is_json_object("payload")).select("entity", "ingestion_date", fields.alias("fields"))
    # An entry without a name stands for the payload itself.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    entries = payloads.select("entity", "ingestion_date", F.explode(F.concat(whole, _last_of_each(F.col("fields")))).alias("e"))
    found = entries.select("entity", "ingestion_date", F.col("e.key").alias("field"), F.col("e.value").alias("value")).join(F.broadcast(declared), ["entity", "field"], "left")

    readable = reduce(lambda rest, kind: F.when(F.col("kind") == kind, typed_value("value", kind).isNotNull()).otherwise(rest), sorted({k for *_, k in kinds}), F.lit(True))
    seen = F.when(F.col("value").isNotNull(), F.col("ingestion_date"))
    counted = found.groupBy("entity", "field").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("present"),
        F.count_if(clean_text("value").isNotNull() & ~readable).alias("unreadable"),
        F.min(seen).alias("first_seen"),
        F.max(seen).alias("last_seen"),
    )
    totals = counted.where("field IS NULL").select("entity", F.col("rows").alias("payloads"))
    named = declared.select("entity", "field", F.lit(True).alias("declared")).join(counted.where("field IS NOT NULL"), ["entity", "field"], "full")
    count = lambda c: F.coalesce(c, F.lit(0))
    return named.join(totals, "entity").select(
        "entity",
        "field",
        F.coalesce("declared", F.lit(False)).alias("declared"),
        "payloads",
        count("present").alias("present"),
        (F.col("payloads") - count("present")).alias("missing"),
        count("unreadable").alias("unreadable"),
        "first_seen",
        "last_seen",
    )


def payload_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that the bronze payloads carry, lack or fill with unreadable values."""
    use_utc(spark)
    return field_drift(read_table(spark, tables_dir, "bronze_log"))
