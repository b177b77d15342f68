"""Each query against an independent DuckDB SQL statement of its result over the same tables."""

import pytest

from ledgerline.plans import backfill, dead_letters, history, landed, reports, topic
from support import compare, duck

BATCH = {
    "decode_envelope": (topic.decoded_records, topic.DECODE_ENVELOPE_SQL),
    "parse_payload": (topic.parsed_records, topic.PARSE_PAYLOAD_SQL),
    "parse_event_time": (topic.event_times, topic.PARSE_EVENT_TIME_SQL),
    "dq_rule_flags": (topic.rule_flag_report, topic.DQ_RULE_FLAGS_SQL),
    "quality_report": (topic.quality_report, topic.QUALITY_REPORT_SQL),
    "window_assign": (topic.window_assignments, topic.WINDOW_ASSIGN_SQL),
    "window_stats": (topic.window_statistics, topic.WINDOW_STATS_SQL),
    "topic_inspect": (topic.topic_inspect, topic.TOPIC_INSPECT_SQL),
    "duplicate_deliveries": (topic.duplicate_deliveries, topic.DUPLICATE_DELIVERIES_SQL),
    "distinct_transactions": (topic.distinct_transactions, topic.DISTINCT_TRANSACTIONS_SQL),
    "offset_gap_check": (topic.offset_gaps, topic.OFFSET_GAP_CHECK_SQL),
    "partition_summary": (topic.partition_summary, topic.PARTITION_SUMMARY_SQL),
    "ingest_lag_stats": (topic.ingest_lag_stats, topic.INGEST_LAG_STATS_SQL),
    "late_arrival_report": (topic.late_arrival_report, topic.LATE_ARRIVAL_REPORT_SQL),
    "clock_skew_rows": (topic.clock_skew_rows, topic.CLOCK_SKEW_ROWS_SQL),
    "metadata_source_counts": (topic.metadata_source_counts, topic.METADATA_SOURCE_COUNTS_SQL),
    "key_payload_mismatch": (topic.key_payload_mismatch, topic.KEY_PAYLOAD_MISMATCH_SQL),
    "quality_by_window": (topic.quality_by_window, topic.QUALITY_BY_WINDOW_SQL),
    "rejects_by_account": (topic.rejects_by_account, topic.REJECTS_BY_ACCOUNT_SQL),
    "dq_valid": (landed.dq_valid, landed.DQ_VALID_SQL),
    "dq_invalid": (landed.dq_invalid, landed.DQ_INVALID_SQL),
    "risk_score": (landed.risk_scores, landed.RISK_SCORE_SQL),
    "fx_normalize": (landed.usd_amounts, landed.FX_NORMALIZE_SQL),
    "time_parts": (landed.time_parts, landed.TIME_PARTS_SQL),
    "enrich_landed": (landed.enrich_landed, landed.ENRICH_LANDED_SQL),
    "landed_window_stats": (landed.landed_window_stats, landed.LANDED_WINDOW_STATS_SQL),
    "dead_letter_decode": (dead_letters.dead_letter_decode, dead_letters.DEAD_LETTER_DECODE_SQL),
    "dead_letter_summary": (dead_letters.dead_letter_summary, dead_letters.DEAD_LETTER_SUMMARY_SQL),
    "dead_letter_revalidate": (dead_letters.dead_letter_revalidate, dead_letters.DEAD_LETTER_REVALIDATE_SQL),
    "daily_region_volume": (reports.daily_region_volume, reports.DAILY_REGION_VOLUME_SQL),
    "hourly_volume_profile": (reports.hourly_volume_profile, reports.HOURLY_VOLUME_PROFILE_SQL),
    "top_merchants_by_volume": (reports.top_merchants_by_volume, reports.TOP_MERCHANTS_BY_VOLUME_SQL),
    "account_activity": (reports.account_activity, reports.ACCOUNT_ACTIVITY_SQL),
    "top_accounts_by_count": (reports.top_accounts_by_count, reports.TOP_ACCOUNTS_BY_COUNT_SQL),
    "flagged_transactions": (reports.flagged_transactions, reports.FLAGGED_TRANSACTIONS_SQL),
    "risk_tier_distribution": (reports.risk_tier_distribution, reports.RISK_TIER_DISTRIBUTION_SQL),
    "currency_mix": (reports.currency_mix, reports.CURRENCY_MIX_SQL),
    "type_mix_by_region": (reports.type_mix_by_region, reports.TYPE_MIX_BY_REGION_SQL),
    "refund_ratio_by_merchant": (reports.refund_ratio_by_merchant, reports.REFUND_RATIO_BY_MERCHANT_SQL),
    "account_velocity_alerts": (reports.account_velocity_alerts, reports.ACCOUNT_VELOCITY_ALERTS_SQL),
    "trace_refunds": (history.trace_refunds, history.TRACE_REFUNDS_SQL),
    "restate_fx_rates": (history.restate_fx_rates, history.RESTATE_FX_RATES_SQL),
    "account_risk_features": (history.account_risk_features, history.ACCOUNT_RISK_FEATURES_SQL),
    "usd_threshold_impact": (topic.usd_threshold_impact, topic.USD_THRESHOLD_IMPACT_SQL),
    "inspect_any_topic": (topic.inspect_any_topic, topic.INSPECT_ANY_TOPIC_SQL),
    "backfill_from_topic": (backfill.backfill_from_topic, backfill.BACKFILL_FROM_TOPIC_SQL),
    "read_enriched_partition": (backfill.read_enriched_partition, backfill.READ_ENRICHED_PARTITION_SQL),
}


@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_query_matches_sql(spark, sf001, con001, name):
    fn, sql = BATCH[name]
    compare(fn(spark, sf001), con001, sql)


ODD = ["parse_payload", "dq_rule_flags", "quality_report", "window_stats", "dq_invalid", "dq_valid",
       "dead_letter_summary", "distinct_transactions", "duplicate_deliveries", "offset_gap_check",
       "rejects_by_account", "top_accounts_by_count", "partition_summary", "metadata_source_counts",
       "top_merchants_by_volume", "refund_ratio_by_merchant", "daily_region_volume", "dead_letter_revalidate",
       "trace_refunds", "restate_fx_rates", "usd_threshold_impact", "inspect_any_topic"]


@pytest.mark.parametrize("name", ODD)
def test_odd_rows_match_sql(spark, odd, name):
    """The small table copy with NULLs, repeated rows and repeated keys."""
    fn, sql = BATCH[name]
    compare(fn(spark, odd), duck(odd), sql)
