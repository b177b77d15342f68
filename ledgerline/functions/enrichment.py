"""Enrichment expressions: risk tiers, currency conversion and UTC time parts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import config

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def risk_tier(
    flag_col: str = "is_flagged",
    amount_col: str = "amount",
    flagged_score: float = config.FLAGGED_RISK,
    amount_tiers: Sequence[tuple[float, float]] = config.AMOUNT_RISK_TIERS,
    default: float = config.DEFAULT_RISK,
) -> Column:
    """First matching tier: flagged, then amount above each bound (strict), else default.

    A NULL flag counts as not flagged; the amount is the row's own, unconverted.
    """
    score = F.when(F.coalesce(F.col(flag_col), F.lit(False)), F.lit(flagged_score))
    for bound, value in sorted(amount_tiers, key=lambda t: -t[0]):
        score = score.when(F.col(amount_col) > F.lit(bound), F.lit(value))
    return score.otherwise(F.lit(default))


# Type of the rates when the amount is a decimal: exact to four places, as the rates are given.
RATE_DECIMAL = "decimal(10,4)"


def to_usd(
    amount_col: str = "amount",
    currency_col: str = "currency",
    rates: Mapping[str, float] = config.USD_RATES,
    fallback_rate: float = config.FALLBACK_RATE,
    exact: bool = False,
) -> Column:
    """Amount times its currency's fixed rate, unrounded; unknown currencies keep the fallback rate.

    With ``exact`` (for a decimal amount) the rates are decimals too, so the product and every
    sum over it stay exact; otherwise they are doubles, like the amount.
    """
    amount, currency = F.col(amount_col), F.col(currency_col)

    def rate(value: float) -> Column:
        return F.lit(str(value)).cast(RATE_DECIMAL) if exact else F.lit(float(value))

    expr = None
    for code in sorted(rates):
        cond = currency == F.lit(code)
        value = amount * rate(rates[code])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = amount * rate(fallback_rate) if exact or fallback_rate != 1.0 else amount
    return fallback if expr is None else expr.otherwise(fallback)


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of the instant in UTC, whatever the session time zone."""
    m = _micros(ts)
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """Hour of the instant in UTC, 0 to 23, whatever the session time zone."""
    return (F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
