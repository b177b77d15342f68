"""The transaction job's stages, shared by the batch reports and the streaming job.

raw log records -> parse -> check -> valid rows enriched / invalid rows as dead letters.
Each stage is a DataFrame -> DataFrame function, so the same code runs over a retained
topic in batch and over the live topic as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import config
from ledgerline.operators.codec import keyed_json, parse_log
from ledgerline.operators.enrich import enrich
from ledgerline.operators.quality import check, invalid_rows, valid_rows
from ledgerline.operators.versions import PayloadVersion, checked_versions
from ledgerline.sources.log import read_log
from ledgerline.sources.tables import read_table, table_path

# Columns of the enriched transaction table, in order.
ENRICHED_COLUMNS = [
    "partition",
    "offset",
    "kafka_key",
    "kafka_ts",
    *config.TRANSACTION_COLUMNS,
    "event_ts",
    "dq_status",
    "risk_score",
    "amount_usd",
    "processing_date",
    "processing_hour",
]

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_key", T.StringType()),
        T.StructField("kafka_ts", T.TimestampType()),
        *[T.StructField(n, t) for n, t in config.TRANSACTION_FIELDS],
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("dq_status", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("processing_date", T.DateType()),
        T.StructField("processing_hour", T.IntegerType()),
    ]
)

# Carried along in the written table, not part of the compared columns.
CARRIED_COLUMNS = ["metadata", "ingest_ts"]
ENRICHED_TABLE_SCHEMA = T.StructType(
    [f for f in ENRICHED_SCHEMA.fields if f.name not in ("processing_date", "region")]
    + [
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("processing_date", T.DateType()),
        T.StructField("region", T.StringType()),
    ]
)

# Fields of a dead-letter JSON value, in order.
DEAD_LETTER_FIELDS = [
    "kafka_key",
    "kafka_ts",
    "partition",
    "offset",
    *config.TRANSACTION_COLUMNS,
    "metadata",
    "event_ts",
    "ingest_ts",
    "dq_status",
    "dq_reason",
    "raw_payload",
]


# Typed records with their quality outcome: what the outputs stream from.
CHECKED_SCHEMA = T.StructType(
    [
        T.StructField("kafka_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        *[T.StructField(n, t) for n, t in config.TRANSACTION_FIELDS],
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("dq_reason", T.StringType()),
        T.StructField("dq_status", T.StringType()),
    ]
)


def checked_records(raw: DataFrame, versions: Sequence[PayloadVersion] = ()) -> DataFrame:
    """Log records parsed and tagged; the raw payload kept only where the record is invalid.

    With further payload ``versions``, each record is read by its own, which ``read_as`` names.
    """
    tagged = checked_versions(raw, versions) if versions else checked(raw)
    keep_payload = F.when(F.col("dq_status") == F.lit(config.INVALID), F.col("payload"))
    read_as = ["read_as"] if versions else []
    return tagged.withColumn("payload", keep_payload).select(*CHECKED_SCHEMA.fieldNames(), *read_as)


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retained transaction topic, read in batch with the log-record schema."""
    return read_log(spark, table_path(data_dir, "txn_log"))


def checked(raw: DataFrame, ingest_ts=None) -> DataFrame:
    """Parsed log records tagged with ``dq_status`` and ``dq_reason``; the raw payload kept."""
    parsed = parse_log(raw)
    stamp = ingest_ts if ingest_ts is not None else F.current_timestamp()
    return check(parsed.withColumn("ingest_ts", stamp))


def enriched(checked_df: DataFrame, carried: bool = False) -> DataFrame:
    """Valid records with risk score, US-dollar amount, UTC date and hour."""
    cols = ENRICHED_COLUMNS + (CARRIED_COLUMNS if carried else [])
    return enrich(valid_rows(checked_df)).select(*cols)


def dead_letters(checked_df: DataFrame) -> DataFrame:
    """Invalid records as keyed JSON: key is the payload account id, else the message key.

    The value keeps every parsed field, the reason, and ``raw_payload``, the original
    text, so a record whose JSON could not be read is still recoverable.
    """
    rejects = invalid_rows(checked_df).withColumnRenamed("payload", "raw_payload")
    return keyed_json(rejects, F.coalesce(F.col("account_id"), F.col("kafka_key")), DEAD_LETTER_FIELDS)


def enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows of the whole retained topic (batch): the input of the reports."""
    return enriched(checked(log_records(spark, data_dir)))


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed landed transaction table."""
    return read_table(spark, data_dir, "txn_landed")


# --- The same results stated in SQL (DuckDB) --------------------------------------------
# Independent statements of what the stages compute, written for DuckDB over the same
# Parquet tables registered as views under their names. The tests compare the Spark jobs
# with them. Times are naive UTC timestamps.

_TEXT_FIELD = "j ->> '$.{0}' AS {1}"

LOG_PARSED_CTES = (
    """
raw AS (
  SELECT "partition", "offset", decode(key) AS kafka_key, decode(value) AS payload,
         "timestamp" AT TIME ZONE 'UTC' AS kafka_ts, value
  FROM txn_log
),
obj AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
  FROM raw
),
parsed AS (
  SELECT "partition", "offset", kafka_key, kafka_ts, payload, value,
    """
    + ",\n    ".join(
        _TEXT_FIELD.format(f, f if f != "timestamp" else '"timestamp"')
        for f in ["transaction_id", "account_id", "merchant"]
    )
    + """,
    CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.amount' AS DOUBLE)
         WHEN json_type(j, '$.amount') = 'VARCHAR' AND j ->> '$.amount' = 'NaN' THEN CAST('NaN' AS DOUBLE)
    END AS amount,
    """
    + ",\n    ".join(
        _TEXT_FIELD.format(f, f if f != "timestamp" else '"timestamp"')
        for f in ["currency", "transaction_type", "region", "timestamp"]
    )
    + """,
    CASE WHEN json_type(j, '$.is_flagged') = 'BOOLEAN' THEN CAST(j ->> '$.is_flagged' AS BOOLEAN) END AS is_flagged,
    CASE WHEN json_type(j, '$.metadata') = 'OBJECT' THEN j -> '$.metadata' END AS metadata
  FROM obj
)"""
)

# Event time: ISO-8601 date-time text, offset applied, no offset read as UTC, else NULL.
EVENT_TS_SQL = """CASE WHEN regexp_full_match("timestamp",
      '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?')
    THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\\d{2}:\\d{2})$') THEN "timestamp"
                       ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""

CHECK_CTES_TEMPLATE = """
timed AS (SELECT *, {event_ts} AS event_ts FROM {source}),
flags AS (
  SELECT *,
    transaction_id IS NOT NULL AND account_id IS NOT NULL AS ids_ok,
    coalesce(amount IS NOT NULL AND NOT isnan(amount) AND amount BETWEEN 0.01 AND 1000000, false) AS amount_ok,
    coalesce(currency IN ('USD', 'EUR', 'GBP', 'JPY', 'CAD', 'AUD'), false) AS currency_ok,
    coalesce(transaction_type IN ('PURCHASE', 'REFUND', 'TRANSFER', 'WITHDRAWAL', 'DEPOSIT'), false) AS type_ok,
    event_ts IS NOT NULL AS time_ok
  FROM timed
),
checked AS (
  SELECT *,
    ids_ok AND amount_ok AND currency_ok AND type_ok AND time_ok AS is_valid,
    CASE WHEN amount IS NOT NULL AND NOT amount_ok THEN 'AMOUNT_OUT_OF_RANGE'
         WHEN currency IS NOT NULL AND NOT currency_ok THEN 'INVALID_CURRENCY'
         WHEN transaction_type IS NOT NULL AND NOT type_ok THEN 'INVALID_TRANSACTION_TYPE'
         WHEN NOT (ids_ok AND amount_ok AND currency_ok AND type_ok AND time_ok) THEN 'MISSING_REQUIRED_FIELD'
    END AS dq_reason,
    CASE WHEN ids_ok AND amount_ok AND currency_ok AND type_ok AND time_ok THEN 'VALID' ELSE 'INVALID' END AS dq_status
  FROM flags
),
enriched AS (
  SELECT *,
    CASE WHEN coalesce(is_flagged, false) THEN 0.9::DOUBLE WHEN amount > 10000 THEN 0.7::DOUBLE
         WHEN amount > 1000 THEN 0.4::DOUBLE ELSE 0.1::DOUBLE END AS risk_score,
    CASE currency WHEN 'EUR' THEN amount * 1.08::DOUBLE WHEN 'GBP' THEN amount * 1.27::DOUBLE
                  WHEN 'JPY' THEN amount * 0.0067::DOUBLE WHEN 'CAD' THEN amount * 0.74::DOUBLE
                  WHEN 'AUD' THEN amount * 0.65::DOUBLE ELSE amount END AS amount_usd,
    CAST(event_ts AS DATE) AS processing_date,
    CAST(hour(event_ts) AS INTEGER) AS processing_hour,
    make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) AS window_start,
    make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000 + 300000000) AS window_end
  FROM checked WHERE is_valid
)"""

# The whole retained topic parsed, checked and enriched: CTEs raw ... enriched.
LOG_CTES = LOG_PARSED_CTES + "," + CHECK_CTES_TEMPLATE.format(event_ts=EVENT_TS_SQL, source="parsed")

# The landed table checked and enriched: CTEs timed ... enriched.
LANDED_CTES = CHECK_CTES_TEMPLATE.format(event_ts=EVENT_TS_SQL, source="txn_landed")

ENRICHED_SELECT = ", ".join(f'"{c}"' for c in ENRICHED_COLUMNS)

# Enriched rows of the whole topic: the rows the streaming job writes.
ENRICHED_LOG_SQL = f"WITH {LOG_CTES}\nSELECT {ENRICHED_SELECT} FROM enriched"
