"""Batch jobs over the typed landed transaction table.

History exported from an earlier system never passed through the topic, but it gets the
same quality rules, enrichment and window statistics as the stream, from the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions.enrichment import risk_tier, to_usd
from ledgerline.operators.codec import keyed_json, with_event_time
from ledgerline.operators.enrich import enrich, with_time_parts
from ledgerline.operators.quality import check, invalid_rows, valid_rows
from ledgerline.operators.windows import window_stats
from ledgerline.plans.pipeline import LANDED_CTES, landed
from ledgerline.session import RunFolders
from ledgerline.sources.log import write_log
from ledgerline.sources.tables import write_partitioned

COLUMNS = config.TRANSACTION_COLUMNS


def checked_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with their event time, ``dq_status`` and ``dq_reason``."""
    return check(with_event_time(landed(spark, data_dir)))


def dq_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that pass every rule, tagged VALID; each repeat kept."""
    return valid_rows(checked_landed(spark, data_dir)).select(*COLUMNS, "event_ts", "dq_status")


def dq_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that fail a rule, tagged INVALID with the first applicable reason."""
    return invalid_rows(checked_landed(spark, data_dir)).select(*COLUMNS, "event_ts", "dq_status", "dq_reason")


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed rows with their tiered risk score."""
    return valid_rows(checked_landed(spark, data_dir)).select(*COLUMNS, risk_tier().alias("risk_score"))


def usd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed rows with the amount converted to US dollars."""
    return valid_rows(checked_landed(spark, data_dir)).select(*COLUMNS, to_usd().alias("amount_usd"))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed rows with the UTC event date and hour."""
    rows = with_time_parts(valid_rows(checked_landed(spark, data_dir)))
    return rows.select(*COLUMNS, "event_ts", "processing_date", "processing_hour")


ENRICHED_LANDED_COLUMNS = [
    *COLUMNS,
    "event_ts",
    "dq_status",
    "risk_score",
    "amount_usd",
    "processing_date",
    "processing_hour",
]


def enriched_landed(checked_df: DataFrame) -> DataFrame:
    return enrich(valid_rows(checked_df)).select(*ENRICHED_LANDED_COLUMNS)


def enrich_landed(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate and enrich the landed table; rejected rows go to a quarantine table.

    The quarantine table (rows with their reason, partitioned by reason) is written to
    ``quarantine_path``, by default a fresh folder under the shared checkpoint folder.
    The enriched valid rows are returned.
    """
    checked_df = checked_landed(spark, data_dir)
    target = quarantine_path or RunFolders(spark, "landed-quarantine").output("quarantine")
    rejects = invalid_rows(checked_df).select(*COLUMNS, "event_ts", "dq_status", "dq_reason")
    write_partitioned(rejects, target, ["dq_reason"])
    return enriched_landed(checked_df)


def encode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed rows as (key, JSON value) records ready for a dead-letter topic."""
    rejects = dq_invalid(spark, data_dir)
    return keyed_json(rejects, "account_id", [*COLUMNS, "event_ts", "dq_status", "dq_reason"])


def landed_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window statistics over the valid landed rows, as the stream computes them."""
    return window_stats(enriched_landed(checked_landed(spark, data_dir)))


def publish_landed(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    kafka: dict[str, str] | None = None,
    topic: str = config.INPUT_TOPIC,
    partitions: int = 8,
) -> DataFrame:
    """Publish every landed row as a keyed JSON record, for replay into the stream.

    Records go to the topic with full acknowledgement when Kafka options are given, else
    to log-record Parquet files under ``path`` (by default a fresh folder under the shared
    checkpoint folder). Returns the published records as text key and value.
    """
    records = keyed_json(landed(spark, data_dir), "account_id", COLUMNS)
    target = path if (path or kafka) else RunFolders(spark, "publish-landed").output("topic")
    write_log(records, path=target if kafka is None else None, kafka=kafka, topic=topic, partitions=partitions)
    if kafka is not None:
        return records
    published = spark.read.parquet(target)
    return published.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


# --- The same results stated in SQL (DuckDB) --------------------------------------------

_COLS = ", ".join(f'"{c}"' for c in COLUMNS)

DQ_VALID_SQL = f"""WITH {LANDED_CTES}
SELECT {_COLS}, event_ts, dq_status FROM checked WHERE is_valid"""

DQ_INVALID_SQL = f"""WITH {LANDED_CTES}
SELECT {_COLS}, event_ts, dq_status, dq_reason FROM checked WHERE NOT is_valid"""

RISK_SCORE_SQL = f"""WITH {LANDED_CTES}
SELECT {_COLS}, risk_score FROM enriched"""

FX_NORMALIZE_SQL = f"""WITH {LANDED_CTES}
SELECT {_COLS}, amount_usd FROM enriched"""

TIME_PARTS_SQL = f"""WITH {LANDED_CTES}
SELECT {_COLS}, event_ts, processing_date, processing_hour FROM enriched"""

ENRICH_LANDED_SQL = f"""WITH {LANDED_CTES}
SELECT {_COLS}, event_ts, dq_status, risk_score, amount_usd, processing_date, processing_hour FROM enriched"""

LANDED_WINDOW_STATS_SQL = f"""WITH {LANDED_CTES}
SELECT window_start, window_end, merchant, region, transaction_type,
       count(transaction_id) AS tx_count, sum(amount_usd) AS total_volume_usd,
       sum(amount_usd) / count(transaction_id) AS avg_amount_usd, max(risk_score) AS max_risk_score,
       count(*) FILTER (WHERE is_flagged) AS flagged_count
FROM enriched GROUP BY window_start, window_end, merchant, region, transaction_type"""
