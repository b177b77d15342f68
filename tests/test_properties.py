"""Properties of the job, checked on generated and on real rows.

Generated payloads are made up for the tests: they mix valid fields with the dirt a
producer sends (NULLs, wrong types, case variants, unreadable times, broken JSON).
"""

import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.config import LOG_SCHEMA
from ledgerline.operators.windows import window_stats
from ledgerline.plans import landed
from ledgerline.plans.pipeline import checked, enriched, log_records
from ledgerline.streaming.queries import replay
from ledgerline.session import RunFolders

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def expected_outcome(p):
    """The quality rules written out in plain Python."""
    if not isinstance(p, dict):
        p = {}
    def text(k):
        v = p.get(k)
        return v if isinstance(v, str) else None
    amount = p.get("amount")
    amount = float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
    currency, ttype, ts = text("currency"), text("transaction_type"), text("timestamp")
    time_ok = False
    if ts is not None and ISO.match(ts):
        try:
            dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
            time_ok = True
        except ValueError:
            time_ok = False
    amount_ok = amount is not None and not math.isnan(amount) and 0.01 <= amount <= 1_000_000
    currency_ok = currency in config.VALID_CURRENCIES
    type_ok = ttype in config.VALID_TRANSACTION_TYPES
    ids_ok = text("transaction_id") is not None and text("account_id") is not None
    if amount is not None and not amount_ok:
        return "AMOUNT_OUT_OF_RANGE"
    if currency is not None and not currency_ok:
        return "INVALID_CURRENCY"
    if ttype is not None and not type_ok:
        return "INVALID_TRANSACTION_TYPE"
    if not (ids_ok and amount_ok and currency_ok and type_ok and time_ok):
        return "MISSING_REQUIRED_FIELD"
    return None


amounts = st.one_of(
    st.none(), st.just(0.0), st.just(0.01), st.just(0.009), st.just(1_000_000.0), st.just(1_000_000.01),
    st.just(float("nan")), st.floats(-100, 2_000_000, allow_nan=False), st.just("150"),
)
codes = lambda good: st.one_of(st.none(), st.sampled_from(good), st.sampled_from([g.lower() for g in good]),
                               st.just(" " + good[0]), st.just("XYZ"))
times = st.one_of(
    st.none(), st.just(""), st.just("03/04/2026 10:15:00"), st.just("2026-02-30T10:00:00Z"), st.just("1709546100"),
    st.datetimes(dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 9)).map(lambda d: d.isoformat() + "Z"),
    st.datetimes(dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 9)).map(lambda d: d.isoformat(timespec="seconds") + "-05:00"),
)
payloads = st.fixed_dictionaries(
    {
        "transaction_id": st.one_of(st.none(), st.just(""), st.uuids().map(str)),
        "account_id": st.one_of(st.none(), st.just("ACC-000001"), st.just("SAV-123456")),
        "amount": amounts,
        "currency": codes(list(config.VALID_CURRENCIES)),
        "transaction_type": codes(list(config.VALID_TRANSACTION_TYPES)),
        "timestamp": times,
        "is_flagged": st.one_of(st.none(), st.booleans(), st.just("true")),
    }
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(payloads, st.just("broken")), min_size=20, max_size=60))
def test_rules_match_plain_python(spark, batch):
    texts = [json.dumps(p) if isinstance(p, dict) else '{"transaction_id": "x", "amount": 1' for p in batch]
    ts = dt.datetime(2026, 3, 2)
    rows = [(b"k", t.encode(), "payments.events", 0, i, ts, 0) for i, t in enumerate(texts)]
    got = {r.offset: r.dq_reason for r in checked(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    want = {i: expected_outcome(p) for i, p in enumerate(batch)}
    assert got == want


def test_repartitioning_changes_nothing(spark, sf0001):
    raw = log_records(spark, sf0001)
    base = window_stats(enriched(checked(raw)))
    shuffled = window_stats(enriched(checked(raw.repartition(13, "offset"))))
    def rounded(df):
        rows = df.withColumn("total_volume_usd", F.round("total_volume_usd", 6)).drop("avg_amount_usd").collect()
        return sorted(rows, key=repr)

    assert rounded(base) == rounded(shuffled)


def test_window_counts_sum_to_valid_rows(spark, sf0001):
    rows = enriched(checked(log_records(spark, sf0001)))
    total = window_stats(rows).agg(F.sum("tx_count")).first()[0]
    assert total == rows.count()


def test_published_records_replay_to_the_landed_rows(spark, sf0001):
    folders = RunFolders(spark, "publish-roundtrip")
    topic_dir = folders.output("topic")
    landed.publish_landed(spark, sf0001, path=topic_dir)
    replayed = replay(spark, topic_dir, folders.output("parsed"), folders.checkpoint("parsed"))
    cols = config.TRANSACTION_COLUMNS
    got = sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                  for r in replayed.select(*cols).collect()), key=repr)
    want = sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in landed.landed(spark, sf0001).select(*cols).collect()), key=repr)
    assert got == want
