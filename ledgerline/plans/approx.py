"""Approximate reports: distinct accounts, amount and lag quantiles, heavy-hitter merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.operators.sketches import distinct_estimate, heavy_hitters, quantiles
from ledgerline.operators.windows import assign_window
from ledgerline.plans.pipeline import checked, enriched_log, log_records

# A merchant is reported when it holds at least this share of the transactions: between
# the share that must be reported (2%) and the share that must not (1%).
HEAVY_HITTER_SHARE = 0.015


def approx_distinct_accounts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-minute window and region: exact count and HyperLogLog distinct accounts."""
    rows = assign_window(enriched_log(spark, data_dir))
    return rows.groupBy("window_start", "region").agg(
        F.count(F.lit(1)).alias("tx_count"),
        distinct_estimate("account_id").alias("accounts_estimate"),
    )


def amount_quantiles_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and type: exact count and approximate median, p90 and p99 USD amount."""
    rows = enriched_log(spark, data_dir)
    q = quantiles("amount_usd", [0.5, 0.9, 0.99])
    per_group = rows.groupBy("currency", "transaction_type").agg(F.count(F.lit(1)).alias("tx_count"), q.alias("q"))
    return per_group.select(
        "currency",
        "transaction_type",
        "tx_count",
        F.col("q")[0].alias("p50_usd"),
        F.col("q")[1].alias("p90_usd"),
        F.col("q")[2].alias("p99_usd"),
    )


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: approximate p50, p95 and p99 of broker-time minus event-time lag."""
    rows = checked(log_records(spark, data_dir)).filter(F.col("dq_status") == F.lit(config.VALID))
    lag = ((F.unix_micros("kafka_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)).alias("lag_s")
    q = quantiles("lag_s", [0.5, 0.95, 0.99])
    per_partition = rows.select("partition", lag).groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), q.alias("q")
    )
    return per_partition.select(
        "partition",
        "records",
        F.col("q")[0].alias("p50_lag_s"),
        F.col("q")[1].alias("p95_lag_s"),
        F.col("q")[2].alias("p99_lag_s"),
    )


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants holding at least 1.5% of all transactions, with their counts."""
    return heavy_hitters(enriched_log(spark, data_dir), "merchant", HEAVY_HITTER_SHARE)
