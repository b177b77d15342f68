"""Column expressions: the scalar building blocks the operators are made of.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation and works the same way on
batch and streaming DataFrames.
"""

from ledgerline.functions.parsing import event_time, is_json_text, utf8_text
from ledgerline.functions.quality import Rule, reason_column, transaction_rules
from ledgerline.functions.enrichment import (
    risk_tier,
    to_usd,
    utc_date,
    utc_hour,
)

__all__ = [
    "Rule",
    "event_time",
    "is_json_text",
    "reason_column",
    "risk_tier",
    "to_usd",
    "transaction_rules",
    "utc_date",
    "utc_hour",
    "utf8_text",
]
