"""Declarative data-quality rules.

A rule is a named boolean test plus, optionally, the reason code it reports. The
reason of a row is the first rule, in list order, whose input is present and whose
test fails; a row that fails only because an input is missing gets the fallback code.
The status is derived from the same flags, so a row is always exactly one of valid or
invalid: no NULL can make it fall between the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import config


@dataclass(frozen=True)
class Rule:
    """One quality rule.

    flag: name of the boolean column that says whether the row passes.
    test: expression that is true when the row passes; NULL counts as a failure.
    reason: code reported when the test fails while ``present`` is true; rules
        without a reason only ever lead to the fallback code.
    present: expression that is true when the rule's input is there to be tested.
    """

    flag: str
    test: Column
    reason: str | None = None
    present: Column | None = None


def in_range(col: str, lo: float, hi: float) -> Column:
    """Non-NULL, not NaN and within [lo, hi]."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & c.between(lo, hi)


def one_of(col: str, values: Sequence[str]) -> Column:
    """Exactly one of the values: case, spaces and NULL all fail."""
    return F.col(col).isNotNull() & F.col(col).isin(*sorted(values))


def required(*cols: str) -> Column:
    """All columns non-NULL; empty text passes."""
    test = F.lit(True)
    for c in cols:
        test = test & F.col(c).isNotNull()
    return test


def transaction_rules(
    amount_col: str = "amount",
    min_amount: float = config.MIN_AMOUNT,
    max_amount: float = config.MAX_AMOUNT,
    currencies: Sequence[str] = config.VALID_CURRENCIES,
    transaction_types: Sequence[str] = config.VALID_TRANSACTION_TYPES,
) -> list[Rule]:
    """The five rules of the transaction job, in reporting order."""
    return [
        Rule(
            "amount_ok",
            in_range(amount_col, min_amount, max_amount),
            config.AMOUNT_OUT_OF_RANGE,
            F.col(amount_col).isNotNull(),
        ),
        Rule(
            "currency_ok",
            one_of("currency", currencies),
            config.INVALID_CURRENCY,
            F.col("currency").isNotNull(),
        ),
        Rule(
            "type_ok",
            one_of("transaction_type", transaction_types),
            config.INVALID_TRANSACTION_TYPE,
            F.col("transaction_type").isNotNull(),
        ),
        Rule("ids_ok", required("transaction_id", "account_id")),
        Rule("time_ok", required("event_ts")),
    ]


def flag_column(rule: Rule) -> Column:
    """The rule's pass/fail flag, never NULL."""
    return F.coalesce(rule.test, F.lit(False))


def reason_column(
    rules: Sequence[Rule],
    flags: dict[str, Column] | None = None,
    fallback: str = config.MISSING_REQUIRED_FIELD,
) -> Column:
    """First applicable reason code, the fallback when only an input is missing, NULL when valid.

    ``flags`` maps flag names to already computed flag columns, so the tests are not
    evaluated twice.
    """
    flags = flags or {r.flag: flag_column(r) for r in rules}
    valid = F.lit(True)
    for r in rules:
        valid = valid & flags[r.flag]
    reason = None
    for r in rules:
        if r.reason is None:
            continue
        cond = ~flags[r.flag] if r.present is None else (F.coalesce(r.present, F.lit(False)) & ~flags[r.flag])
        reason = F.when(cond, F.lit(r.reason)) if reason is None else reason.when(cond, F.lit(r.reason))
    otherwise = F.when(~valid, F.lit(fallback))
    return otherwise if reason is None else reason.otherwise(otherwise)
