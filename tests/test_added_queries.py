"""Dead-letter revalidation and the enriched topic."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerline.config import LOG_SCHEMA
from ledgerline.plans.dead_letters import revalidate
from ledgerline.plans.history import at_historic_rates
from ledgerline.plans.pipeline import ENRICHED_SCHEMA, checked, dead_letters, enriched_log, log_records
from ledgerline.streaming.queries import stream_enriched_topic


def test_own_dead_letters_recheck_to_their_reason(spark, sf0001):
    rejects = dead_letters(checked(log_records(spark, sf0001)))
    as_log = rejects.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("payments.rejects").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    rows = revalidate(spark.createDataFrame(as_log.rdd, LOG_SCHEMA)).collect()
    assert rows
    assert all(r.from_raw_payload is not None for r in rows)
    assert all(r.dq_status == "INVALID" and r.dq_reason == r.previous_reason for r in rows)


def test_enriched_topic_parses_back_to_enriched_rows(spark, sf0001):
    published = stream_enriched_topic(spark, sf0001)
    back = published.select(F.from_json("value", ENRICHED_SCHEMA).alias("v")).select("v.*")
    cols = ["partition", "offset", "transaction_id", "amount_usd", "risk_score", "processing_date", "processing_hour"]

    def norm(rows):
        return sorted(tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows)

    assert norm(back.select(cols).collect()) == norm(enriched_log(spark, sf0001).select(cols).collect())
    keys = {r.key for r in published.select("key").distinct().collect()}
    assert None not in keys


def test_backfill_rerun_replaces_instead_of_appending(spark, sf0001):
    from ledgerline.plans.backfill import BackfillOutputs, backfill_from_topic
    from ledgerline.session import RunFolders
    from ledgerline.sources.tables import read_back
    from ledgerline.streaming.queries import PUBLISHED_RECORD_SCHEMA, WINDOW_SCHEMA

    root = RunFolders(spark, "backfill-rerun").root
    first = backfill_from_topic(spark, sf0001, output_root=root).count()
    outputs = BackfillOutputs(root)
    windows = read_back(spark, outputs.windows, WINDOW_SCHEMA).count()
    dead = read_back(spark, outputs.dead_letters, PUBLISHED_RECORD_SCHEMA).count()
    again = backfill_from_topic(spark, sf0001, output_root=root)
    assert again.count() == first
    assert again.count() == again.select("partition", "offset").distinct().count()
    assert read_back(spark, outputs.windows, WINDOW_SCHEMA).count() == windows
    assert read_back(spark, outputs.dead_letters, PUBLISHED_RECORD_SCHEMA).count() == dead


def test_velocity_alerts_match_a_plain_python_scan(spark, sf001):
    from collections import defaultdict

    from ledgerline.plans.reports import account_velocity_alerts

    got = {(r.account_id, r.window_start): r.tx_count for r in account_velocity_alerts(spark, sf001).collect()}
    counts = defaultdict(dict)
    rows = enriched_log(spark, sf001).select("account_id", F.window("event_ts", "5 minutes").start.alias("w"))
    for r in rows.collect():
        counts[r.account_id][r.w] = counts[r.account_id].get(r.w, 0) + 1
    want = {}
    for account, per_window in counts.items():
        ordered = sorted(per_window.items())
        for i, (w, n) in enumerate(ordered):
            history = [c for _, c in ordered[max(0, i - 12):i]]
            if history and n >= 3 and n >= 3.0 * sum(history) / len(history):
                want[(account, w)] = n
    assert got == want
    assert got, "the hot account should raise at least one alert"


def test_rates_reach_the_rows_without_dealing_them_out_by_currency(spark):
    """Made-up rows, most in one currency; they stay in the tasks they are in."""
    noon = dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc)
    currency = F.when(F.col("id") % 10 == 0, "USD").when(F.col("id") % 10 == 1, "XXX").otherwise("EUR")
    rows = spark.range(0, 1000, 1, 5).select("id", currency.alias("currency"), F.lit(noon).alias("event_ts"), F.lit(2.0).alias("amount"))
    rated = at_historic_rates(rows, [("EUR", noon, 1.5), ("EUR", None, 1.25), ("USD", None, 3.0)])
    found = rated.groupBy("currency", "rate", "amount_usd", (F.spark_partition_id() == F.floor(F.col("id") / 200)).alias("stayed")).count().collect()
    assert {tuple(r) for r in found} == {("USD", 1.0, 2.0, True, 100), ("XXX", 1.0, 2.0, True, 100), ("EUR", 1.5, 3.0, True, 800)}
