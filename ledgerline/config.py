"""Schemas and the preset values of the transaction job.

Everything that decides a result lives here as plain data, so a team can change a rule,
a tier or a rate in one place and every batch and streaming job follows.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record envelope of the message log (the schema Spark's Kafka source returns).
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The nine transaction fields, in payload order, with their types.
TRANSACTION_FIELDS = [
    ("transaction_id", T.StringType()),
    ("account_id", T.StringType()),
    ("merchant", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("transaction_type", T.StringType()),
    ("region", T.StringType()),
    ("timestamp", T.StringType()),
    ("is_flagged", T.BooleanType()),
]
TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]

# JSON payload of one log record: the nine fields plus a carried string map.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for name, dtype in TRANSACTION_FIELDS]
    + [T.StructField("metadata", T.MapType(T.StringType(), T.StringType()))]
)

# Data-quality preset: amount bounds (inclusive, in the row's own currency) and the
# allowed currency codes and transaction types, compared case-sensitively.
MIN_AMOUNT = 0.01
MAX_AMOUNT = 1_000_000.0
VALID_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "CAD", "AUD")
VALID_TRANSACTION_TYPES = ("PURCHASE", "REFUND", "TRANSFER", "WITHDRAWAL", "DEPOSIT")

# Rejection reason codes, in the order the first failing rule is reported.
AMOUNT_OUT_OF_RANGE = "AMOUNT_OUT_OF_RANGE"
INVALID_CURRENCY = "INVALID_CURRENCY"
INVALID_TRANSACTION_TYPE = "INVALID_TRANSACTION_TYPE"
MISSING_REQUIRED_FIELD = "MISSING_REQUIRED_FIELD"
REASON_CODES = (
    AMOUNT_OUT_OF_RANGE,
    INVALID_CURRENCY,
    INVALID_TRANSACTION_TYPE,
    MISSING_REQUIRED_FIELD,
)
VALID = "VALID"
INVALID = "INVALID"

# Risk tiers, first match wins: flagged rows score 0.9, then amount > 10,000 scores 0.7,
# amount > 1,000 scores 0.4, anything else 0.1. Bounds are strict.
FLAGGED_RISK = 0.9
AMOUNT_RISK_TIERS = ((10_000.0, 0.7), (1_000.0, 0.4))
DEFAULT_RISK = 0.1

# Fixed conversion rates to US dollars; a currency not listed keeps rate 1.
USD_RATES = {"EUR": 1.08, "GBP": 1.27, "JPY": 0.0067, "CAD": 0.74, "AUD": 0.65}
FALLBACK_RATE = 1.0

# Event-time windows of the statistics job and the lateness the stream tolerates.
WINDOW_DURATION = "5 minutes"
WATERMARK_DELAY = "10 minutes"
WATERMARK_DELAY_SECONDS = 600

# Grouping dimensions of the window statistics.
WINDOW_DIMENSIONS = ("merchant", "region", "transaction_type")

# Topic names of the job's input, dead-letter output and enriched output.
INPUT_TOPIC = "payments.events"
DEAD_LETTER_TOPIC = "payments.rejects"
ENRICHED_TOPIC = "payments.enriched"
