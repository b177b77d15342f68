"""Quality checking: evaluate the rules once, tag every row, split valid from invalid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions.quality import Rule, flag_column, reason_column, transaction_rules

FLAG_COLUMNS = ["ids_ok", "amount_ok", "currency_ok", "type_ok", "time_ok", "is_valid"]


def rule_flags(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add one never-NULL boolean column per rule and ``is_valid``, their conjunction."""
    rules = list(rules) if rules is not None else transaction_rules()
    flags = {r.flag: flag_column(r) for r in rules}
    out = df.withColumns(flags)
    valid = F.lit(True)
    for r in rules:
        valid = valid & F.col(r.flag)
    return out.withColumn("is_valid", valid)


def check(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Tag every row with ``dq_status`` and ``dq_reason`` (NULL for valid rows).

    The status is derived from the reason, so valid plus invalid always equals the input.
    """
    rules = list(rules) if rules is not None else transaction_rules()
    flagged = rule_flags(df, rules)
    reason = reason_column(rules, {r.flag: F.col(r.flag) for r in rules})
    tagged = flagged.withColumn("dq_reason", reason).withColumn(
        "dq_status",
        F.when(F.col("dq_reason").isNull(), F.lit(config.VALID)).otherwise(F.lit(config.INVALID)),
    )
    return tagged.drop(*[r.flag for r in rules], "is_valid")


def valid_rows(checked: DataFrame) -> DataFrame:
    """Rows that passed every rule, without the reason column."""
    return checked.filter(F.col("dq_status") == F.lit(config.VALID)).drop("dq_reason")


def invalid_rows(checked: DataFrame) -> DataFrame:
    """Rows that failed a rule, with their reason."""
    return checked.filter(F.col("dq_status") == F.lit(config.INVALID))


def split(df: DataFrame, rules: Sequence[Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) views of one checked DataFrame."""
    checked = check(df, rules)
    return valid_rows(checked), invalid_rows(checked)
