"""Quality rules and enrichment on small typed rows, including edge rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.operators.codec import with_event_time
from ledgerline.operators.enrich import enrich
from ledgerline.operators.quality import check, split

SCHEMA = (
    "transaction_id string, account_id string, merchant string, amount double, currency string, "
    "transaction_type string, region string, timestamp string, is_flagged boolean"
)


def base(**changes):
    row = dict(
        transaction_id="t1", account_id="ACC-000001", merchant="Shop", amount=150.0, currency="USD",
        transaction_type="PURCHASE", region="US-EAST", timestamp="2024-01-15T10:00:00+00:00", is_flagged=False,
    )
    row.update(changes)
    return row


def frame(spark, rows):
    cols = [c.split()[0] for c in SCHEMA.split(", ")]
    return with_event_time(spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMA))


LIMITS = [
    base(transaction_id="least", amount=0.01, currency="JPY", region="LATAM", timestamp="2026-03-07T23:59:59+00:00"),
    base(transaction_id="most", amount=1_000_000.0, currency="USD", transaction_type="DEPOSIT", timestamp="2026-03-08T01:30:00+03:00"),
    base(transaction_id="below", amount=0.009, currency="CAD"),
    base(transaction_id="lower-case", amount=20.0, currency="gbp"),
    base(transaction_id="no type of ours", amount=20.0, transaction_type="CHARGEBACK"),
    base(transaction_id="no account", amount=20.0, account_id=None),
]


@pytest.fixture(scope="module")
def limits(spark):
    return check(frame(spark, LIMITS))


def test_each_rule_at_its_limit(limits):
    assert {r.transaction_id: r.dq_reason for r in limits.collect()} == {
        "least": None,
        "most": None,
        "below": "AMOUNT_OUT_OF_RANGE",
        "lower-case": "INVALID_CURRENCY",
        "no type of ours": "INVALID_TRANSACTION_TYPE",
        "no account": "MISSING_REQUIRED_FIELD",
    }


def test_accepted_limits_are_enriched(limits):
    rows = {r.transaction_id: r for r in enrich(limits.filter("dq_status = 'VALID'")).collect()}
    assert rows["most"].amount_usd == 1_000_000.0 and rows["most"].risk_score > rows["least"].risk_score
    assert math.isclose(rows["least"].amount_usd, 0.01 * config.USD_RATES["JPY"], rel_tol=1e-12)
    assert (rows["most"].processing_date, rows["most"].processing_hour) == (dt.date(2026, 3, 7), 22)


@pytest.mark.parametrize(
    "change,status,reason",
    [
        (dict(amount=0.01), "VALID", None),
        (dict(amount=1_000_000.0), "VALID", None),
        (dict(amount=0.0), "INVALID", "AMOUNT_OUT_OF_RANGE"),
        (dict(amount=0.009), "INVALID", "AMOUNT_OUT_OF_RANGE"),
        (dict(amount=1_000_000.01), "INVALID", "AMOUNT_OUT_OF_RANGE"),
        (dict(amount=float("nan")), "INVALID", "AMOUNT_OUT_OF_RANGE"),
        (dict(currency="usd"), "INVALID", "INVALID_CURRENCY"),
        (dict(currency=" USD"), "INVALID", "INVALID_CURRENCY"),
        (dict(amount=None), "INVALID", "MISSING_REQUIRED_FIELD"),
        (dict(currency=None), "INVALID", "MISSING_REQUIRED_FIELD"),
        (dict(transaction_type=None), "INVALID", "MISSING_REQUIRED_FIELD"),
        (dict(amount=None, currency="XYZ"), "INVALID", "INVALID_CURRENCY"),
        (dict(transaction_id=None, amount=-1.0), "INVALID", "AMOUNT_OUT_OF_RANGE"),
        (dict(amount=-5.0, currency="INVALID"), "INVALID", "AMOUNT_OUT_OF_RANGE"),
        (dict(transaction_id=None), "INVALID", "MISSING_REQUIRED_FIELD"),
        (dict(account_id=None), "INVALID", "MISSING_REQUIRED_FIELD"),
        (dict(timestamp="03/04/2026 10:15:00"), "INVALID", "MISSING_REQUIRED_FIELD"),
        (dict(transaction_id=""), "VALID", None),
        (dict(merchant=None, region=None, is_flagged=None), "VALID", None),
    ],
)
def test_edge_rows(spark, change, status, reason):
    row = check(frame(spark, [base(**change)])).first()
    assert (row.dq_status, row.dq_reason) == (status, reason)


@pytest.mark.parametrize(
    "change,risk,usd",
    [
        (dict(amount=1000.0), 0.1, 1000.0),
        (dict(amount=1000.01), 0.4, 1000.01),
        (dict(amount=10000.0), 0.4, 10000.0),
        (dict(amount=10000.01), 0.7, 10000.01),
        (dict(amount=15000.0, currency="JPY"), 0.7, 15000.0 * 0.0067),
        (dict(amount=100.0, currency="GBP"), 0.1, 127.0),
        (dict(amount=100.0, currency="CAD"), 0.1, 74.0),
        (dict(amount=100.0, currency="AUD"), 0.1, 65.0),
        (dict(amount=50.0, is_flagged=True), 0.9, 50.0),
        (dict(amount=50.0, is_flagged=None), 0.1, 50.0),
    ],
)
def test_risk_tiers_and_rates(spark, change, risk, usd):
    row = enrich(frame(spark, [base(**change)])).first()
    assert row.risk_score == risk
    assert math.isclose(row.amount_usd, usd, rel_tol=1e-12)


def test_offset_is_applied_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = enrich(frame(spark, [base(timestamp="2024-01-15T23:30:00-05:00")])).first()
        bare = enrich(frame(spark, [base(timestamp="2024-01-15T23:30:00")])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.processing_date, row.processing_hour) == (dt.date(2024, 1, 16), 4)
    assert (bare.processing_date, bare.processing_hour) == (dt.date(2024, 1, 15), 23)


def test_valid_plus_invalid_is_input(spark):
    rows = [base(transaction_id=str(i), amount=a, currency=c)
            for i, (a, c) in enumerate([(1.0, None), (None, "USD"), (-1.0, None), (5.0, "usd"), (7.0, "EUR")])]
    rows += rows[:2]  # repeated rows count each time
    valid, invalid = split(frame(spark, rows))
    assert valid.count() + invalid.count() == len(rows)
    assert invalid.filter(F.col("dq_reason").isNull()).count() == 0
    assert valid.count() == 1


def test_reason_codes_are_the_documented_ones():
    assert config.REASON_CODES == (
        "AMOUNT_OUT_OF_RANGE", "INVALID_CURRENCY", "INVALID_TRANSACTION_TYPE", "MISSING_REQUIRED_FIELD"
    )


def test_custom_rule_rejects_far_future_event_times(spark):
    from ledgerline.functions.quality import Rule, transaction_rules

    future_ok = F.col("event_ts") <= F.timestamp_add("DAY", F.lit(1), F.lit(dt.datetime(2024, 1, 16)))
    rules = transaction_rules() + [Rule("future_ok", future_ok, "EVENT_TIME_IN_FUTURE", F.col("event_ts").isNotNull())]
    rows = [base(transaction_id="now"), base(transaction_id="later", timestamp="2085-01-01T00:00:00Z"),
            base(transaction_id="both", timestamp="2085-01-01T00:00:00Z", currency="XYZ")]
    out = {r.transaction_id: r.dq_reason for r in check(frame(spark, rows), rules).collect()}
    assert out == {"now": None, "later": "EVENT_TIME_IN_FUTURE", "both": "INVALID_CURRENCY"}


def test_decimal_amounts_stay_exact(spark, sf0001):
    from decimal import Decimal

    from ledgerline.operators.windows import window_stats
    from ledgerline.plans.landed import checked_landed

    rows = checked_landed(spark, sf0001).filter("dq_status = 'VALID'")
    exact = enrich(rows.withColumn("amount", F.col("amount").cast("decimal(18,5)")))
    assert str(exact.schema["amount_usd"].dataType).startswith("DecimalType")
    eur = exact.filter("currency = 'EUR'").select("amount", "amount_usd").first()
    assert eur.amount_usd == eur.amount * Decimal("1.0800")
    stats = window_stats(exact)
    total = stats.agg(F.sum("total_volume_usd")).first()[0]
    assert total == exact.agg(F.sum("amount_usd")).first()[0]
    assert isinstance(total, Decimal)
