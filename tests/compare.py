"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

PLANS = Path(__file__).resolve().parents[1] / "tidemark" / "plans"
TABLES = (
    "shop_customers shop_products shop_orders shop_payments shop_events bronze_log customer_state "
    "product_state order_state payment_state event_state load_marks"
).split()


def oracle_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v) -> str:
    if v is None or v is pd.NaT or v is pd.NA:
        return "NULL"
    if isinstance(v, float) and math.isnan(v):
        return "NULL"
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return 1.0 if v else 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int, float, decimal.Decimal)) or hasattr(v, "dtype"):
        try:
            return float(v)
        except (TypeError, ValueError):
            return str(v)
    return str(v)


def _sort_key(row: tuple) -> tuple:
    return tuple(f"{v:.2f}" if isinstance(v, float) else v for v in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def canonical_rows(df: pd.DataFrame, date_columns=()) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        vals = []
        for col, v in zip(df.columns, rec):
            s = _canon(v)
            if col in date_columns and isinstance(s, str) and s != "NULL":
                s = s[:10]
            vals.append(s)
        rows.append(tuple(vals))
    return sorted(rows, key=_sort_key)


def spark_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    sp = spark_pandas(spark_df)
    assert list(sp.columns) == list(duck_df.columns), (list(sp.columns), list(duck_df.columns))
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    a, b = canonical_rows(sp, date_cols), canonical_rows(duck_df, date_cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
