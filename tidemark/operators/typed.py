"""Typing raw landing rows and bronze JSON payloads into the silver schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parsing import clean_text, typed_value, utc_date
from tidemark.spec import EntitySpec

#: A number outside quotes, after everything that comes before it. Quoting it keeps
#: its digits as they were sent (``10.50``, ``1e3``) where the field is read as text.
BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'

BRONZE_LINEAGE = ("source_system", "source_file", "ingestion_ts", "batch_id")


def _typed_fields(spec: EntitySpec, value_of) -> list[Column]:
    """Typed business fields plus the derived partition date, in stored order."""
    cols = [typed_value(value_of(c), kind).alias(c) for c, kind in spec.columns]
    if spec.date_column:
        cols.append(utc_date(typed_value(value_of(spec.date_source), "timestamp")).alias(spec.date_column))
    return cols


def type_raw(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """One typed row per raw text row, with ``source_file``; nothing is dropped."""
    source_file = clean_text("source_file") if spec.trim_source_file else F.col("source_file")
    return raw.select(*_typed_fields(spec, F.col), source_file.alias("source_file"))


def normalize_text(raw: DataFrame) -> DataFrame:
    """Trim every text column and turn empty values into NULL, keeping case."""
    return raw.select(
        *[
            clean_text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in raw.schema.fields
        ]
    )


def payload_schema(spec: EntitySpec) -> T.StructType:
    """Every business field read as text, so quoted and unquoted values both survive."""
    return T.StructType([T.StructField(c, T.StringType()) for c in spec.field_names])


def parse_payload(bronze: DataFrame, spec: EntitySpec, keep_payload: bool = True) -> DataFrame:
    """Parse bronze payloads into typed, trimmed rows with lineage.

    Unknown fields are ignored; absent fields, and all fields of a payload
    that is not a JSON object, are NULL.
    """
    text = F.when(is_json_object("payload"), F.regexp_replace("payload", BARE_NUMBER, '$1"$2"'))
    # In a column of its own and with an option set, so that Spark parses once and not for each field.
    record = F.from_json(text, payload_schema(spec), {"mode": "PERMISSIVE"})
    lineage = [*BRONZE_LINEAGE, *(["payload"] if keep_payload else [])]
    fields = _typed_fields(spec, lambda c: F.col("_record")[c])
    return bronze.select(record.alias("_record"), *dict.fromkeys([*lineage, "payload"])).select(*fields, *lineage)


def is_json_object(payload: str | Column = "payload") -> Column:
    """True when the text is one whole JSON object (trailing text counts as malformed)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    parsed = F.from_json(p, "map<string,string>", {"allowSingleQuotes": "false"})
    # As the only element of an array, so that nothing may follow the object.
    alone = F.json_array_length(F.concat(F.lit("["), p, F.lit("]"))) == 1
    return F.coalesce(parsed.isNotNull() & alone, F.lit(False))
