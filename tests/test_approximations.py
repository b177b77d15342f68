"""Approximate reports stay within their stated error bounds, checked against exact counts."""

import math

from pyspark.sql import functions as F

from ledgerline.operators.flag_model import roc_auc
from ledgerline.operators.gaps import offset_gaps
from ledgerline.plans import approx, flag_model
from ledgerline.plans.pipeline import enriched_log


def test_distinct_accounts_estimate_bounds(spark, sf001):
    est = approx.approx_distinct_accounts_per_window(spark, sf001)
    rows = enriched_log(spark, sf001).withColumn("window_start", F.window("event_ts", "5 minutes").start)
    exact = rows.groupBy("window_start", "region").agg(F.count_distinct("account_id").alias("exact"))
    exact = exact.withColumnRenamed("window_start", "w").withColumnRenamed("region", "r")
    cond = (est["window_start"] == exact["w"]) & est["region"].eqNullSafe(exact["r"])
    joined = est.join(exact, cond, "full").collect()
    assert joined
    for r in joined:
        if r.exact < 10:
            assert r.accounts_estimate == r.exact
        else:
            assert abs(r.accounts_estimate - r.exact) <= 0.05 * r.exact


def _rank_ok(values, q, got):
    n = len(values)
    lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(lo <= k <= hi for k in ranks)


def test_amount_quantiles_rank_error(spark, sf001):
    result = approx.amount_quantiles_by_currency(spark, sf001).collect()
    per_group = (
        enriched_log(spark, sf001).groupBy("currency", "transaction_type")
        .agg(F.sort_array(F.collect_list("amount_usd")).alias("v")).collect()
    )
    values = {(r.currency, r.transaction_type): r.v for r in per_group}
    for r in result:
        v = values[(r.currency, r.transaction_type)]
        assert r.tx_count == len(v)
        for q, got in [(0.5, r.p50_usd), (0.9, r.p90_usd), (0.99, r.p99_usd)]:
            assert _rank_ok(v, q, got), (r, q)


def test_heavy_hitters(spark, sf001):
    rows = enriched_log(spark, sf001)
    n = rows.count()
    exact = {r.merchant: r["count"] for r in rows.groupBy("merchant").count().collect() if r.merchant is not None}
    got = {r.merchant: r.count_estimate for r in approx.approx_top_merchants(spark, sf001).collect()}
    for m, c in exact.items():
        if c >= 0.02 * n:
            assert m in got
        if c < 0.01 * n:
            assert m not in got
    for m, c in got.items():
        assert abs(c - exact[m]) <= 0.005 * n


def test_offset_gaps_across_small_blocks(spark):
    offsets = [0, 1, 2, 5, 6, 7, 8, 20, 21, 22, 23, 24, 25, 40, 41]
    rows = [(p, o) for p in (0, 1) for o in offsets] + [(2, 100), (2, 100)]
    df = spark.createDataFrame(rows, "partition int, offset bigint")
    got = sorted(tuple(r) for r in offset_gaps(df, block_size=4).collect())
    want = []
    for p in (0, 1):
        for a, b in zip(offsets, offsets[1:]):
            if b - a > 1:
                want.append((p, a + 1, b - 1, b - a - 1))
    assert got == sorted(want)


def test_flag_model_probabilities_and_ranking(spark):
    import os

    sf01 = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = flag_model.scored_transactions(spark, sf01).cache()
    try:
        bounds = scored.agg(F.min("flag_probability"), F.max("flag_probability")).first()
        assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
        flagged = scored.filter("is_flagged").count()
        auc = roc_auc(scored, "flag_probability", "is_flagged").first().auc
        if flagged >= 200:
            assert auc >= 0.65
    finally:
        scored.unpersist()


def test_lag_percentiles_rank_error(spark, sf001):
    from ledgerline.plans import topic

    result = approx.ingest_lag_percentiles(spark, sf001).collect()
    lags = topic._valid_lags(spark, sf001).groupBy("partition").agg(F.sort_array(F.collect_list("lag_s")).alias("v"))
    values = {r.partition: r.v for r in lags.collect()}
    for r in result:
        v = values[r.partition]
        assert r.records == len(v)
        for q, got in [(0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)]:
            assert _rank_ok(v, q, got), (r.partition, q)
