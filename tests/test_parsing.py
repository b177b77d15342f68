"""Decoding and permissive parsing of log records.

All payloads here, including the broken and truncated ones, are made up for the tests.
"""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from ledgerline.config import LOG_SCHEMA
from ledgerline.functions.parsing import event_time, is_json_text
from ledgerline.operators.codec import keyed_json, parse_log
from ledgerline.plans.pipeline import checked, dead_letters

GOOD = {
    "transaction_id": "t-1", "account_id": "ACC-123456", "merchant": "Kawabata Ramen-dō 川端",
    "amount": 12.5, "currency": "EUR", "transaction_type": "PURCHASE", "region": "EU-WEST",
    "timestamp": "2026-03-02T10:00:00.123456+00:00", "is_flagged": False,
    "metadata": {"source": "app", "schema_version": "1.0"},
}


def records(spark, values, keys=None):
    keys = keys or ["ACC-123456"] * len(values)
    ts = dt.datetime(2026, 3, 2, 10, 0, 1)
    rows = [
        (None if k is None else k.encode(), None if v is None else v.encode(), "payments.events", 0, i, ts, 0)
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_good_payload_parses_and_keeps_text(spark):
    row = parse_log(records(spark, [json.dumps(GOOD)])).first()
    assert row.merchant == GOOD["merchant"]
    assert row.amount == 12.5 and row.is_flagged is False
    assert row.event_ts == dt.datetime(2026, 3, 2, 10, 0, 0, 123456)
    assert row.metadata == {"source": "app", "schema_version": "1.0"}


@pytest.mark.parametrize(
    "payload",
    [None, "", "null", "[1, 2]", '{"transaction_id": "t-1", "amount": 1.5', "not json at all"],
)
def test_unreadable_payload_gives_null_fields_and_keeps_row(spark, payload):
    rows = parse_log(records(spark, [payload])).collect()
    assert len(rows) == 1
    assert rows[0].transaction_id is None and rows[0].amount is None and rows[0].event_ts is None


def test_wrong_types_null_only_that_field(spark):
    bad = dict(GOOD, amount="150", is_flagged="true")
    row = parse_log(records(spark, [json.dumps(bad)])).first()
    assert row.amount is None and row.is_flagged is None and row.transaction_id == "t-1"


def test_names_are_case_sensitive_and_nan_survives(spark):
    text = json.dumps({k: v for k, v in GOOD.items() if k != "amount"} | {"Amount": 5.0})
    nan_text = json.dumps(GOOD).replace('"amount": 12.5', '"amount": NaN')
    rows = parse_log(records(spark, [text, nan_text])).orderBy("offset").collect()
    assert rows[0].amount is None
    assert math.isnan(rows[1].amount)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-15T23:30:00-05:00", dt.datetime(2024, 1, 16, 4, 30)),
        ("2024-01-15T10:00:00Z", dt.datetime(2024, 1, 15, 10, 0)),
        ("2024-01-15T10:00:00.5+05:30", dt.datetime(2024, 1, 15, 4, 30, 0, 500000)),
        ("2024-01-15T10:00:00", dt.datetime(2024, 1, 15, 10, 0)),
        ("2026-02-30T10:00:00Z", None),
        ("2026-13-01T10:00:00Z", None),
        ("03/04/2026 10:15:00", None),
        ("1709546100", None),
        ("", None),
        ("yesterday", None),
        ("2024-01-15", None),
        ("2024-01-15T10:00:00.1234567Z", None),
        ("2085-06-01T00:00:00Z", dt.datetime(2085, 6, 1)),
    ],
)
def test_event_time(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(event_time("t").alias("ts")).first()
    assert row.ts == expected


@pytest.mark.parametrize(
    "text,expected",
    [('{"a": 1}', True), ("[1]", True), ("null", True), ('{"amount": NaN}', True), ("", False),
     ('{"a": 1', False), ("nope", False), (None, None)],
)
def test_is_json(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_text("t").alias("j")).first().j == expected


def test_dead_letter_keeps_raw_payload_and_falls_back_to_message_key(spark):
    broken = '{"transaction_id": "t-9", "amount": 3'
    raw = records(spark, [broken, json.dumps(dict(GOOD, currency="XYZ"))], keys=["ACC-777777", "ACC-123456"])
    out = {r.key: json.loads(r.value) for r in dead_letters(checked(raw)).collect()}
    assert out["ACC-777777"]["raw_payload"] == broken
    assert out["ACC-777777"]["dq_reason"] == "MISSING_REQUIRED_FIELD"
    assert out["ACC-123456"]["dq_reason"] == "INVALID_CURRENCY"
    assert out["ACC-123456"]["offset"] == 1


def test_keyed_json_round_trip(spark):
    schema = "id string, amount double, at timestamp, flag boolean, name string"
    rows = [("a", 1.25, dt.datetime(2026, 3, 2, 10, 0, 0, 123456), True, "café 川"),
            (None, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    encoded = keyed_json(df, "id")
    back = encoded.select(F.from_json("value", schema).alias("v")).select("v.*")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert [r.key for r in encoded.orderBy("key").collect()] == [None, "a"]
