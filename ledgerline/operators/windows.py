"""Event-time windows and the window statistics.

The same measures serve the batch report and the watermarked stream: every measure has
fixed-size state, so Spark combines partial aggregates before the shuffle and a hot
merchant or window never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config

WINDOW_STATS_COLUMNS = [
    "window_start",
    "window_end",
    "merchant",
    "region",
    "transaction_type",
    "tx_count",
    "total_volume_usd",
    "avg_amount_usd",
    "max_risk_score",
    "flagged_count",
]


def assign_window(df: DataFrame, ts_col: str = "event_ts", duration: str = config.WINDOW_DURATION) -> DataFrame:
    """Add ``window_start``/``window_end`` of the epoch-aligned tumbling window [start, end)."""
    w = F.window(ts_col, duration)
    return df.withColumns({"window_start": w.start, "window_end": w.end})


def window_measures() -> list[Column]:
    return [
        F.count("transaction_id").alias("tx_count"),
        F.sum("amount_usd").alias("total_volume_usd"),
        F.max("risk_score").alias("max_risk_score"),
        F.count_if(F.coalesce(F.col("is_flagged"), F.lit(False))).alias("flagged_count"),
    ]


def window_stats(
    enriched: DataFrame,
    ts_col: str = "event_ts",
    duration: str = config.WINDOW_DURATION,
    dimensions: Sequence[str] = config.WINDOW_DIMENSIONS,
    watermark: str | None = None,
) -> DataFrame:
    """Count, USD volume, mean, peak risk and flagged count per window and dimensions.

    NULL dimension values form their own groups. With ``watermark`` set the input is
    watermarked on ``ts_col`` first, which a stream needs for append output.
    """
    src = enriched.withWatermark(ts_col, watermark) if watermark else enriched
    grouped = src.groupBy(F.window(ts_col, duration).alias("window"), *dimensions).agg(*window_measures())
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *dimensions,
        "tx_count",
        "total_volume_usd",
        (F.col("total_volume_usd") / F.col("tx_count")).alias("avg_amount_usd"),
        "max_risk_score",
        "flagged_count",
    )
