"""Enrichment of valid transactions: risk score, US-dollar amount, UTC date and hour."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline import config
from ledgerline.functions.enrichment import risk_tier, to_usd, utc_date, utc_hour


def with_risk_score(
    df: DataFrame,
    amount_col: str = "amount",
    amount_tiers: Sequence[tuple[float, float]] = config.AMOUNT_RISK_TIERS,
) -> DataFrame:
    return df.withColumn("risk_score", risk_tier(amount_col=amount_col, amount_tiers=amount_tiers))


def with_usd_amount(df: DataFrame, rates: Mapping[str, float] = config.USD_RATES) -> DataFrame:
    return df.withColumn("amount_usd", to_usd(rates=rates))


def with_time_parts(df: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """``processing_date`` and ``processing_hour``: the UTC date and hour of the event time."""
    return df.withColumns({"processing_date": utc_date(ts_col), "processing_hour": utc_hour(ts_col)})


def enrich(df: DataFrame) -> DataFrame:
    """All enrichment columns in one projection.

    A decimal ``amount`` is converted exactly (decimal rates), so money sums stay exact;
    a double amount is converted in doubles.
    """
    exact = isinstance(df.schema["amount"].dataType, T.DecimalType)
    return df.withColumns(
        {
            "risk_score": risk_tier(),
            "amount_usd": to_usd(exact=exact),
            "processing_date": utc_date("event_ts"),
            "processing_hour": utc_hour("event_ts"),
        }
    )
