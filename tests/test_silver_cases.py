"""Silver transform edge cases on small bronze rows built by the tests.

All payloads, ids and times below are made up for the tests.
"""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from tidemark.commerce import ORDERS, PRODUCTS
from tidemark.plans.bronze import BRONZE_SCHEMA
from tidemark.plans.silver import SilverStore, build_silver

UTC = dt.timezone.utc
T_INGEST = dt.datetime(2025, 10, 2, 8, 0, tzinfo=UTC)


def order(order_id, updated_at, **fields):
    base = {
        "order_id": order_id, "customer_id": "CU1", "product_id": "PR1", "order_ts": "2025-09-01T10:00:00",
        "quantity": "2", "unit_price": "10.00", "discount_amount": "1.00", "order_status": "paid",
        "updated_at": updated_at,
    }
    base.update(fields)
    return {k: v for k, v in base.items() if v is not None}


def bronze(spark, payloads, entity="orders", ingest=T_INGEST, batch="b1", raw=False):
    rows = [
        (p if raw else json.dumps(p), "storefront", entity, "landing/batch_date=2025-10-02/orders.csv",
         ingest, ingest.date(), batch)
        for p in payloads
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def marks(spark, ts):
    return spark.createDataFrame([("silver.orders", ts, ts)], "mark_key string, mark_ts timestamp, written_at timestamp")


def store():
    return SilverStore(tempfile.mkdtemp(prefix="silver-"))


def reasons(spark, st, spec=ORDERS):
    return sorted((r["order_id"], r["rejection_reason"]) for r in st.read_quarantine(spark, spec).collect())


def test_quoted_numbers_and_booleans_parse(spark):
    st = store()
    payloads = [order("O1", "2025-09-02T00:00:00", quantity="2"), order("O2", "2025-09-02T00:00:00")]
    payloads[1]["quantity"] = 3
    build_silver(spark, ORDERS, bronze(spark, payloads), st)
    got = {r["order_id"]: r["quantity"] for r in st.read_state(spark, ORDERS).collect()}
    assert got == {"O1": 2, "O2": 3}
    product = {"product_id": "P1", "sku": "S", "product_name": "N", "category": "c", "unit_price": "1e3",
               "is_active": "True", "updated_at": "2025-09-02 00:00:00"}
    build_silver(spark, PRODUCTS, bronze(spark, [product], entity="products"), st)
    (row,) = st.read_state(spark, PRODUCTS).collect()
    assert row["is_active"] is True and str(row["unit_price"]) == "1000.00"


def test_null_discount_and_double_failure_are_quarantined(spark):
    st = store()
    payloads = [
        order("O1", "2025-09-02T00:00:00", discount_amount=None),
        order("O2", "2025-09-02T00:00:00", customer_id="  ", quantity="-2"),
        order("O3", "2025-09-02T00:00:00"),
    ]
    run = build_silver(spark, ORDERS, bronze(spark, payloads), st)
    assert (run.total_rows, run.accepted_rows, run.rejected_rows, run.violations) == (3, 1, 2, 3)
    assert reasons(spark, st) == [
        ("O1", "invalid_order_amount"), ("O2", "invalid_quantity"), ("O2", "missing_customer_id")
    ]


def test_malformed_payload_is_quarantined_with_raw_text(spark):
    st = store()
    cut = '{"order_id": "O9", "customer_id": "CU1", "quan'
    run = build_silver(spark, ORDERS, bronze(spark, [cut], raw=True), st)
    assert run.rejected_rows == 1 and run.accepted_rows == 0
    payloads = [r["payload"] for r in st.read_quarantine(spark, ORDERS).collect()]
    assert set(payloads) == {cut}


def test_newest_invalid_version_hides_older_valid_and_null_keys_all_count(spark):
    st = store()
    payloads = [
        order("O1", "2025-09-02T00:00:00"),
        order("O1", "2025-09-03T00:00:00", quantity="0"),
        order(None, "2025-09-02T00:00:00", customer_id="CU7"),
        order(None, "2025-09-02T00:00:00", customer_id="CU8"),
    ]
    run = build_silver(spark, ORDERS, bronze(spark, payloads), st)
    assert st.read_state(spark, ORDERS).count() == 0
    assert (run.total_rows, run.rejected_rows) == (3, 3)
    assert st.read_quarantine(spark, ORDERS).where(F.col("order_id").isNull()).count() == 2


def test_tied_versions_pick_the_same_winner_in_any_order(spark):
    a = order("O1", "2025-09-02T00:00:00", order_status="shipped")
    b = order("O1", "2025-09-02T00:00:00", order_status="delivered")
    winners = set()
    for payloads in ([a, b], [b, a]):
        st = store()
        build_silver(spark, ORDERS, bronze(spark, payloads), st)
        winners.add(st.read_state(spark, ORDERS).first()["order_status"])
    assert len(winners) == 1


def test_mark_boundaries_and_rerun(spark):
    st = store()
    mark = dt.datetime(2025, 9, 10, tzinfo=UTC)
    payloads = [
        order("O1", "2025-09-09T23:59:59"),
        order("O2", "2025-09-10T00:00:00"),
        order("O3", None),
    ]
    run = build_silver(spark, ORDERS, bronze(spark, payloads), st, marks=marks(spark, mark))
    assert (run.total_rows, run.accepted_rows, run.rejected_rows) == (2, 1, 1)
    assert [r["order_id"] for r in st.read_state(spark, ORDERS).collect()] == ["O2"]
    q1 = st.read_quarantine(spark, ORDERS).count()
    build_silver(spark, ORDERS, bronze(spark, payloads), st, marks=marks(spark, mark).unionByName(st.read_marks(spark)))
    assert st.read_quarantine(spark, ORDERS).count() == q1
    assert [r["order_id"] for r in st.read_state(spark, ORDERS).collect()] == ["O2"]


def test_key_moving_date_leaves_no_stale_partition(spark):
    st = store()
    build_silver(spark, ORDERS, bronze(spark, [order("O1", "2025-09-02T00:00:00")]), st)
    later = dt.datetime(2025, 10, 3, 8, 0, tzinfo=UTC)
    moved = order("O1", "2025-09-05T00:00:00", order_ts="2025-09-04T12:00:00")
    build_silver(spark, ORDERS, bronze(spark, [moved], ingest=later, batch="b2"), st)
    rows = st.read_state(spark, ORDERS).collect()
    assert [(r["order_id"], str(r["order_date"])) for r in rows] == [("O1", "2025-09-04")]


def test_entity_without_rows_gives_zero_counts(spark):
    st = store()
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    run = build_silver(spark, ORDERS, empty, st)
    assert (run.total_rows, run.accepted_rows, run.rejected_rows, run.violations) == (0, 0, 0, 0)
    assert st.read_state(spark, ORDERS).count() == 0
    assert st.read_marks(spark).count() == 0


def test_ingestion_lower_bound_prunes_old_bronze_partitions(spark):
    st = store()
    folder = tempfile.mkdtemp(prefix="bronze-") + "/bronze_log"
    old = bronze(spark, [order("O1", "2025-09-02T00:00:00")], ingest=dt.datetime(2025, 9, 3, tzinfo=UTC), batch="b0")
    new = bronze(spark, [order("O2", "2025-09-02T00:00:00")])
    old.unionByName(new).write.partitionBy("ingestion_date").parquet(folder)
    log = spark.read.parquet(folder)
    build_silver(spark, ORDERS, log, st, ingested_since=T_INGEST.date())
    assert [r["order_id"] for r in st.read_state(spark, ORDERS).collect()] == ["O2"]
    plan = log.where(F.col("ingestion_date") >= F.lit(T_INGEST.date()))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan


def test_quarantine_total_counts_every_entity(spark):
    st = store()
    assert st.quarantine_total(spark) == 0
    build_silver(spark, ORDERS, bronze(spark, [order("O1", "2025-09-02T00:00:00", quantity="0")]), st)
    bad_product = {"product_id": "P1", "unit_price": "0", "updated_at": "2025-09-02 00:00:00"}
    build_silver(spark, PRODUCTS, bronze(spark, [bad_product], entity="products"), st)
    assert st.quarantine_total(spark) == 2


def test_second_run_on_unpartitioned_table_keeps_old_and_new_keys(spark):
    from tidemark.commerce import CUSTOMERS

    def customer(cid, updated):
        return {"customer_id": cid, "email": f"{cid}@example.test", "created_at": "2025-01-01T00:00:00",
                "updated_at": updated}

    st = store()
    build_silver(spark, CUSTOMERS, bronze(spark, [customer("C1", "2025-09-01T00:00:00")], entity="customers"), st)
    later = dt.datetime(2025, 10, 3, 8, 0, tzinfo=UTC)
    second = bronze(spark, [customer("C2", "2025-10-01T00:00:00")], entity="customers", ingest=later, batch="b2")
    build_silver(spark, CUSTOMERS, second, st)
    assert sorted(r["customer_id"] for r in st.read_state(spark, CUSTOMERS).collect()) == ["C1", "C2"]
