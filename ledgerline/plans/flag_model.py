"""Learn the upstream review's flag from transaction fields and compare it with the rule tiers.

Training uses enriched rows with a known flag before a cut-off date; scoring applies the
model to the rows from that date on. Rows with a NULL flag are neither trained on nor
scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.flag_model import score, train
from ledgerline.plans.pipeline import enriched_log
from ledgerline.session import shared_dir

SCORING_STARTS = dt.date(2026, 3, 6)


def scored_transactions(spark: SparkSession, data_dir: str, scoring_starts: dt.date = SCORING_STARTS) -> DataFrame:
    """Enriched rows of the scoring period with their learned flag probability."""
    shared_dir(spark)
    needed = ["partition", "offset", "amount", "amount_usd", "currency", "transaction_type", "merchant",
              "region", "account_id", "processing_date", "processing_hour", "is_flagged", "risk_score"]
    # Written once to the checkpoint folder: training and scoring then read typed rows
    # instead of parsing the topic's JSON again.
    rows = enriched_log(spark, data_dir).filter(F.col("is_flagged").isNotNull()).select(*needed).checkpoint()
    cut = F.lit(scoring_starts)
    model = train(rows.filter(F.col("processing_date") < cut))
    return score(rows.filter(F.col("processing_date") >= cut), model)


def flag_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag probability of every scored record, keyed by its log position."""
    return scored_transactions(spark, data_dir).select("partition", "offset", "flag_probability")


def flag_model_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule-based risk tier: scored rows, flagged rows and mean learned probability."""
    scored = scored_transactions(spark, data_dir)
    return scored.groupBy("risk_score").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(F.col("is_flagged")).alias("flagged"),
        F.avg("flag_probability").alias("mean_probability"),
    )
