"""Business reports over the enriched transactions of the retained topic.

All reports read the enriched rows of the transaction job (valid records, each delivery
counted) and aggregate them. Every measure is a fixed-size aggregate that Spark combines
before the shuffle, so a hot account, merchant or region does not concentrate raw rows
in one task; shares and rankings are computed over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import top_n, top_n_per_group
from ledgerline.plans.pipeline import LOG_CTES, enriched_log


# Exact type for money sums whose order must not matter: 20 integer and 18 fraction digits.
EXACT_MONEY = "decimal(38,18)"


def _flagged() -> F.Column:
    return F.count_if(F.coalesce(F.col("is_flagged"), F.lit(False)))


def daily_region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, USD volume, flagged count and distinct accounts per day, region and type."""
    rows = enriched_log(spark, data_dir)
    return rows.groupBy("processing_date", "region", "transaction_type").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount_usd").alias("volume_usd"),
        _flagged().alias("flagged_count"),
        F.count_distinct("account_id").alias("accounts"),
    )


def hourly_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and USD volume per UTC hour of day over all days, and how many days had rows."""
    rows = enriched_log(spark, data_dir)
    return rows.groupBy("processing_hour").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount_usd").alias("volume_usd"),
        (F.sum("amount_usd") / F.count(F.lit(1))).alias("avg_amount_usd"),
        F.count_distinct("processing_date").alias("days"),
    )


def top_merchants_by_volume(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the largest USD volume on each event date.

    Volumes are summed exactly (as decimals) before ranking, so two merchants with the
    same rows tie whatever order Spark adds them in, and the tie goes to the merchant name.
    """
    rows = enriched_log(spark, data_dir).filter(F.col("merchant").isNotNull())
    per_day = rows.groupBy("processing_date", "merchant").agg(
        F.sum(F.col("amount_usd").cast(EXACT_MONEY)).cast("double").alias("volume_usd"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    ranked = top_n_per_group(per_day, ["processing_date"], [F.desc("volume_usd"), F.asc("merchant")], n)
    return ranked.select("processing_date", "rank", "merchant", "volume_usd", "tx_count")


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: count, USD volume, first and last event time, merchants, flags, peak risk."""
    rows = enriched_log(spark, data_dir)
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount_usd").alias("volume_usd"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("merchant").alias("merchants"),
        _flagged().alias("flagged_count"),
        F.max("risk_score").alias("max_risk_score"),
    )


def top_accounts_by_count(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most transactions and their share of all transactions.

    The ranking is a distributed top-n over the per-account counts; only ``n`` rows reach
    the final ordering.
    """
    rows = enriched_log(spark, data_dir)
    per_account = rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("tx_count"))
    leaders = top_n(per_account, [F.desc("tx_count"), F.asc("account_id")], n)
    # The total is a scalar subquery: one aggregate whose single value reaches every task.
    all_rows = per_account.select(F.sum("tx_count")).scalar()
    return leaders.select("rank", "account_id", "tx_count", (F.col("tx_count") / all_rows).alias("share"))


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched transaction the upstream review flagged, with score and USD amount."""
    rows = enriched_log(spark, data_dir)
    return rows.filter(F.col("is_flagged")).select(
        "partition", "offset", "transaction_id", "account_id", "merchant", "event_ts", "amount_usd", "risk_score"
    )


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and USD volume per event date and risk tier, and the tier's share of the day."""
    per_tier = (
        enriched_log(spark, data_dir)
        .groupBy("processing_date", "risk_score")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_usd").alias("volume_usd"))
    )
    day_total = F.sum("tx_count").over(Window.partitionBy("processing_date"))
    return per_tier.select(
        "processing_date", "risk_score", "tx_count", "volume_usd", (F.col("tx_count") / day_total).alias("share")
    )


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: count, total in the currency itself and in US dollars, USD share."""
    per_currency = (
        enriched_log(spark, data_dir)
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("amount").alias("amount_total"),
            F.sum("amount_usd").alias("volume_usd"),
        )
    )
    all_usd = per_currency.select(F.sum("volume_usd")).scalar()
    return per_currency.select(
        "currency", "tx_count", "amount_total", "volume_usd", (F.col("volume_usd") / all_usd).alias("share_usd")
    )


def type_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each transaction type within each region, by count and by USD volume."""
    per_type = (
        enriched_log(spark, data_dir)
        .groupBy("region", "transaction_type")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_usd").alias("volume_usd"))
    )
    region = Window.partitionBy("region")
    return per_type.select(
        "region",
        "transaction_type",
        "tx_count",
        "volume_usd",
        (F.col("tx_count") / F.sum("tx_count").over(region)).alias("count_share"),
        (F.col("volume_usd") / F.sum("volume_usd").over(region)).alias("volume_share"),
    )


def refund_ratio_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: purchase and refund volume in US dollars, refund count and ratio."""
    rows = enriched_log(spark, data_dir).filter(F.col("transaction_type").isin("PURCHASE", "REFUND"))
    is_refund = F.col("transaction_type") == F.lit("REFUND")
    per_merchant = rows.groupBy("merchant").agg(
        F.coalesce(F.sum(F.when(~is_refund, F.col("amount_usd"))), F.lit(0.0)).alias("purchase_usd"),
        F.coalesce(F.sum(F.when(is_refund, F.col("amount_usd"))), F.lit(0.0)).alias("refund_usd"),
        F.count_if(is_refund).alias("refunds"),
    )
    ratio = F.when(F.col("purchase_usd") != 0, F.col("refund_usd") / F.col("purchase_usd"))
    return per_merchant.withColumn("refund_ratio", ratio)


# --- The same results stated in SQL (DuckDB) --------------------------------------------

DAILY_REGION_VOLUME_SQL = f"""WITH {LOG_CTES}
SELECT processing_date, region, transaction_type, count(*) AS tx_count, sum(amount_usd) AS volume_usd,
       count(*) FILTER (WHERE is_flagged) AS flagged_count, count(DISTINCT account_id) AS accounts
FROM enriched GROUP BY processing_date, region, transaction_type"""

HOURLY_VOLUME_PROFILE_SQL = f"""WITH {LOG_CTES}
SELECT processing_hour, count(*) AS tx_count, sum(amount_usd) AS volume_usd,
       sum(amount_usd) / count(*) AS avg_amount_usd, count(DISTINCT processing_date) AS days
FROM enriched GROUP BY processing_hour"""

TOP_MERCHANTS_BY_VOLUME_SQL = f"""WITH {LOG_CTES},
per_day AS (
  SELECT processing_date, merchant, CAST(sum(CAST(amount_usd AS DECIMAL(38, 18))) AS DOUBLE) AS volume_usd,
         count(*) AS tx_count
  FROM enriched WHERE merchant IS NOT NULL GROUP BY processing_date, merchant
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY processing_date
                                    ORDER BY volume_usd DESC, merchant) AS INTEGER) AS rank
  FROM per_day
)
SELECT processing_date, rank, merchant, volume_usd, tx_count FROM ranked WHERE rank <= 10"""

ACCOUNT_ACTIVITY_SQL = f"""WITH {LOG_CTES}
SELECT account_id, count(*) AS tx_count, sum(amount_usd) AS volume_usd, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, count(DISTINCT merchant) AS merchants,
       count(*) FILTER (WHERE is_flagged) AS flagged_count, max(risk_score) AS max_risk_score
FROM enriched GROUP BY account_id"""

TOP_ACCOUNTS_BY_COUNT_SQL = f"""WITH {LOG_CTES},
per_account AS (SELECT account_id, count(*) AS tx_count FROM enriched GROUP BY account_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY tx_count DESC, account_id) AS INTEGER) AS rank
  FROM per_account
)
SELECT rank, account_id, tx_count, tx_count / (SELECT count(*) FROM enriched) AS share
FROM ranked WHERE rank <= 20"""

FLAGGED_TRANSACTIONS_SQL = f"""WITH {LOG_CTES}
SELECT "partition", "offset", transaction_id, account_id, merchant, event_ts, amount_usd, risk_score
FROM enriched WHERE is_flagged"""

RISK_TIER_DISTRIBUTION_SQL = f"""WITH {LOG_CTES},
per_tier AS (
  SELECT processing_date, risk_score, count(*) AS tx_count, sum(amount_usd) AS volume_usd
  FROM enriched GROUP BY processing_date, risk_score
)
SELECT processing_date, risk_score, tx_count, volume_usd,
       tx_count / sum(tx_count) OVER (PARTITION BY processing_date) AS share
FROM per_tier"""

CURRENCY_MIX_SQL = f"""WITH {LOG_CTES},
per_currency AS (
  SELECT currency, count(*) AS tx_count, sum(amount) AS amount_total, sum(amount_usd) AS volume_usd
  FROM enriched GROUP BY currency
)
SELECT currency, tx_count, amount_total, volume_usd, volume_usd / sum(volume_usd) OVER () AS share_usd
FROM per_currency"""

TYPE_MIX_BY_REGION_SQL = f"""WITH {LOG_CTES},
per_type AS (
  SELECT region, transaction_type, count(*) AS tx_count, sum(amount_usd) AS volume_usd
  FROM enriched GROUP BY region, transaction_type
)
SELECT region, transaction_type, tx_count, volume_usd,
       tx_count / sum(tx_count) OVER (PARTITION BY region) AS count_share,
       volume_usd / sum(volume_usd) OVER (PARTITION BY region) AS volume_share
FROM per_type"""

REFUND_RATIO_BY_MERCHANT_SQL = f"""WITH {LOG_CTES},
per_merchant AS (
  SELECT merchant,
         coalesce(sum(amount_usd) FILTER (WHERE transaction_type = 'PURCHASE'), 0) AS purchase_usd,
         coalesce(sum(amount_usd) FILTER (WHERE transaction_type = 'REFUND'), 0) AS refund_usd,
         count(*) FILTER (WHERE transaction_type = 'REFUND') AS refunds
  FROM enriched WHERE transaction_type IN ('PURCHASE', 'REFUND') GROUP BY merchant
)
SELECT merchant, purchase_usd, refund_usd, refunds,
       CASE WHEN purchase_usd <> 0 THEN refund_usd / purchase_usd END AS refund_ratio
FROM per_merchant"""


# Velocity alerts: a window is unusual for an account when it holds at least ALERT_MIN_COUNT
# transactions and at least ALERT_RATIO times the account's average over its previous
# TRAILING_WINDOWS active windows.
TRAILING_WINDOWS = 12
ALERT_RATIO = 3.0
ALERT_MIN_COUNT = 3


def account_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    trailing: int = TRAILING_WINDOWS,
    ratio: float = ALERT_RATIO,
    min_count: int = ALERT_MIN_COUNT,
) -> DataFrame:
    """5-minute windows in which an account transacts far more than it usually does.

    Counts are first aggregated per account and window, so the trailing window runs over
    one row per active window of an account, however many records a busy account has.
    """
    per_window = (
        enriched_log(spark, data_dir)
        .groupBy("account_id", F.window("event_ts", "5 minutes").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_usd").alias("volume_usd"))
    )
    before = Window.partitionBy("account_id").orderBy("window_start").rowsBetween(-trailing, -1)
    with_history = per_window.withColumns(
        {
            "trailing_windows": F.count(F.lit(1)).over(before),
            "trailing_avg": F.avg("tx_count").over(before),
        }
    )
    alerts = with_history.filter(
        (F.col("trailing_windows") > 0)
        & (F.col("tx_count") >= F.lit(min_count))
        & (F.col("tx_count") >= F.col("trailing_avg") * F.lit(ratio))
    )
    return alerts.select(
        "account_id",
        "window_start",
        "tx_count",
        "volume_usd",
        "trailing_windows",
        "trailing_avg",
        (F.col("tx_count") / F.col("trailing_avg")).alias("ratio"),
    )

ACCOUNT_VELOCITY_ALERTS_SQL = f"""WITH {LOG_CTES},
per_window AS (
  SELECT account_id, window_start, count(*) AS tx_count, sum(amount_usd) AS volume_usd
  FROM enriched GROUP BY account_id, window_start
), history AS (
  SELECT *,
    count(*) OVER (PARTITION BY account_id ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
      AS trailing_windows,
    avg(tx_count) OVER (PARTITION BY account_id ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
      AS trailing_avg
  FROM per_window
)
SELECT account_id, window_start, tx_count, volume_usd, trailing_windows, trailing_avg, tx_count / trailing_avg AS ratio
FROM history WHERE trailing_windows > 0 AND tx_count >= 3 AND tx_count >= trailing_avg * 3.0"""
