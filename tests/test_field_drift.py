"""The drift report against a plain parse of every payload."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_silver_cases import bronze
from tidemark.commerce import ENTITIES
from tidemark.operators.typed import parse_payload
from tidemark.plans.bronze import entity_rows
from tidemark.plans.field_drift import field_drift
from tidemark.sources.tables import read_table


def plain_parse(log):
    """Counts by Python's own parser; unreadable ones by comparing with the typed rows."""
    found = []
    for spec in ENTITIES.values():
        payloads, seen = 0, defaultdict(list)
        for row in entity_rows(log, spec.name).select("payload", "ingestion_date").collect():
            try:
                fields = json.loads(row["payload"])
            except ValueError:
                continue
            if isinstance(fields, dict):
                payloads += 1
                for name, value in fields.items():
                    seen[name] += [row["ingestion_date"]] if value is not None else []
        typed = parse_payload(entity_rows(log, spec.name), spec)
        text = lambda c: F.trim(F.get_json_object("payload", f"$.{c}"))
        bad = typed.agg(*(F.count_if(F.col(c).isNull() & (text(c) != "")).alias(c) for c in spec.field_names)).first().asDict()
        for name in {*seen, *spec.field_names} if payloads else ():
            dates = seen[name]
            found.append((spec.name, name, name in spec.field_names, payloads, len(dates), payloads - len(dates), bad.get(name, 0), min(dates, default=None), max(dates, default=None)))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_same_as_a_plain_parse(spark, request, folder):
    log = read_table(spark, request.getfixturevalue(folder), "bronze_log")
    # Damaged payloads have no fields, though the getter reads some up to where they break.
    whole = log.where(F.try_parse_json("payload").isNotNull())
    assert sorted(map(tuple, field_drift(log).collect())) == plain_parse(whole)


def test_odd_payloads(spark):
    # Made-up payloads, some damaged on purpose.
    payloads = ['{"order_id": "A", "quantity": "two", "Quantity": 1}', '{"order_id": null, "quantity": " "}', '{"quantity": "x", "quantity": 3}', '{"order_id": "B', "[1]", "{}"]
    found = {r["field"]: (r["declared"], r["present"], r["missing"], r["unreadable"]) for r in field_drift(bronze(spark, payloads, raw=True)).collect()}
    assert {f: found[f] for f in ("order_id", "quantity", "Quantity", "order_ts")} == {"order_id": (True, 1, 3, 0), "quantity": (True, 3, 1, 1), "Quantity": (False, 1, 3, 0), "order_ts": (True, 0, 4, 0)}
    assert len(found) == 10
    assert field_drift(bronze(spark, [])).collect() == []
