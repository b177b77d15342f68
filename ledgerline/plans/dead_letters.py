"""Jobs over the dead-letter topic: decode rejected records and count them per reason.

Dead letters come from several writer versions: older records carry a lower-case
``reason`` field instead of ``dq_reason``, and only some keep the raw payload. Decoding
normalises both, so reports never depend on which writer produced a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import config
from ledgerline.functions.parsing import event_time, whole_json
from ledgerline.sources.log import read_log
from ledgerline.sources.tables import table_path
from ledgerline.plans.pipeline import CHECK_CTES_TEMPLATE, EVENT_TS_SQL

# JSON value of a dead-letter record, as written by current and older writers.
DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("kafka_key", T.StringType()),
        T.StructField("kafka_ts", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *[T.StructField(n, t) for n, t in config.TRANSACTION_FIELDS],
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("event_ts", T.StringType()),
        T.StructField("ingest_ts", T.StringType()),
        T.StructField("dq_status", T.StringType()),
        T.StructField("dq_reason", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_payload", T.StringType()),
    ]
)

DECODED_COLUMNS = [
    "partition",
    "offset",
    "source_partition",
    "source_offset",
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "transaction_type",
    "region",
    "event_ts",
    "ingest_ts",
    "dq_reason",
    "has_raw_payload",
]


def reason_of(value: Column) -> Column:
    """The record's reason code: ``dq_reason``, else the older field upper-cased."""
    return F.coalesce(value.getField("dq_reason"), F.upper(value.getField("reason")))


def decode_dead_letters(raw: DataFrame) -> DataFrame:
    """Dead-letter log records -> one typed row per record, batch or stream."""
    parsed = raw.select(
        "partition",
        "offset",
        whole_json(F.col("value").cast("string"), DEAD_LETTER_SCHEMA).alias("v"),
    )
    flat = parsed.select(F.inline(F.array(F.struct("partition", "offset", "v"))))
    v = F.col("v")
    return flat.select(
        "partition",
        "offset",
        v.getField("partition").alias("source_partition"),
        v.getField("offset").alias("source_offset"),
        v.getField("transaction_id").alias("transaction_id"),
        v.getField("account_id").alias("account_id"),
        v.getField("amount").alias("amount"),
        v.getField("currency").alias("currency"),
        v.getField("transaction_type").alias("transaction_type"),
        v.getField("region").alias("region"),
        event_time(v.getField("event_ts")).alias("event_ts"),
        event_time(v.getField("ingest_ts")).alias("ingest_ts"),
        reason_of(v).alias("dq_reason"),
        F.coalesce(v.getField("raw_payload").isNotNull(), F.lit(False)).alias("has_raw_payload"),
    )


def summarize(decoded: DataFrame) -> DataFrame:
    """Records and distinct non-NULL accounts per reason (NULL reason is one group)."""
    return decoded.groupBy("dq_reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("account_id").alias("accounts"),
    )


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "dlq_log"))


def dead_letter_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter topic as a typed table of rejected records."""
    return decode_dead_letters(dead_letter_records(spark, data_dir))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records and distinct accounts per reason over the dead-letter topic."""
    return summarize(decode_dead_letters(dead_letter_records(spark, data_dir)))


# --- The same results stated in SQL (DuckDB) --------------------------------------------

_DLQ_CTES = """
d AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM dlq_log
), f AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.partition') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.partition' AS INTEGER) END
      AS source_partition,
    CASE WHEN json_type(j, '$.offset') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.offset' AS BIGINT) END
      AS source_offset,
    CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR' THEN j ->> '$.transaction_id' END AS transaction_id,
    CASE WHEN json_type(j, '$.account_id') = 'VARCHAR' THEN j ->> '$.account_id' END AS account_id,
    CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.amount' AS DOUBLE) END
      AS amount,
    CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN j ->> '$.currency' END AS currency,
    CASE WHEN json_type(j, '$.transaction_type') = 'VARCHAR' THEN j ->> '$.transaction_type' END
      AS transaction_type,
    CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN j ->> '$.region' END AS region,
    try_cast(j ->> '$.event_ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_ts,
    try_cast(j ->> '$.ingest_ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ingest_ts,
    coalesce(CASE WHEN json_type(j, '$.dq_reason') = 'VARCHAR' THEN j ->> '$.dq_reason' END,
             upper(CASE WHEN json_type(j, '$.reason') = 'VARCHAR' THEN j ->> '$.reason' END)) AS dq_reason,
    coalesce(json_type(j, '$.raw_payload') IS NOT NULL AND json_type(j, '$.raw_payload') <> 'NULL', false)
      AS has_raw_payload
  FROM d
)"""

DEAD_LETTER_DECODE_SQL = f"""WITH {_DLQ_CTES}
SELECT * FROM f"""

DEAD_LETTER_SUMMARY_SQL = f"""WITH {_DLQ_CTES}
SELECT dq_reason, count(*) AS records, count(DISTINCT account_id) AS accounts FROM f GROUP BY dq_reason"""


def revalidate(raw: DataFrame) -> DataFrame:
    """Re-check dead letters against the current rules.

    The record is rebuilt from ``raw_payload`` when the dead letter kept it (exactly what
    the topic carried), else from the fields the dead letter stored. After a rule fix this
    finds the rejects the job would now accept, for replay into the enriched table.
    """
    from ledgerline.operators.codec import with_event_time
    from ledgerline.operators.quality import check

    letters = raw.select(
        "partition",
        "offset",
        whole_json(F.col("value").cast("string"), DEAD_LETTER_SCHEMA).alias("v"),
    ).select(F.inline(F.array(F.struct("partition", "offset", "v"))))
    # Each JSON text is parsed once: the one-element inline keeps the parse of the raw
    # payload from being copied into every field that reads it.
    parsed = letters.select(
        F.inline(
            F.array(
                F.struct(
                    "partition",
                    "offset",
                    "v",
                    whole_json(F.col("v.raw_payload"), config.PAYLOAD_SCHEMA).alias("original"),
                )
            )
        )
    )
    original = F.col("original")
    has_raw = F.col("v.raw_payload").isNotNull()
    fields = {
        name: F.when(has_raw, original.getField(name)).otherwise(F.col("v").getField(name))
        for name in config.TRANSACTION_COLUMNS
    }
    rebuilt = parsed.select(
        "partition",
        "offset",
        F.col("v.partition").alias("source_partition"),
        F.col("v.offset").alias("source_offset"),
        reason_of(F.col("v")).alias("previous_reason"),
        has_raw.alias("from_raw_payload"),
        *[c.alias(n) for n, c in fields.items()],
    )
    rechecked = check(with_event_time(rebuilt))
    return rechecked.select(
        "partition", "offset", "source_partition", "source_offset", "transaction_id", "account_id",
        "previous_reason", "from_raw_payload", "dq_status", "dq_reason",
    )


def dead_letter_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dead letter re-checked against the current rules, with old and new outcome."""
    return revalidate(dead_letter_records(spark, data_dir))


def _field_sql(src: str, name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "text":
        return f"CASE WHEN json_type({src}, {path}) = 'VARCHAR' THEN {src} ->> {path} END"
    if kind == "double":
        return (
            f"CASE WHEN json_type({src}, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST({src} ->> {path} AS DOUBLE) "
            f"WHEN json_type({src}, {path}) = 'VARCHAR' AND {src} ->> {path} = 'NaN' THEN CAST('NaN' AS DOUBLE) END"
        )
    return f"CASE WHEN json_type({src}, {path}) = 'BOOLEAN' THEN CAST({src} ->> {path} AS BOOLEAN) END"


_KINDS = {"amount": "double", "is_flagged": "boolean"}

DEAD_LETTER_REVALIDATE_SQL = (
    f"""WITH {_DLQ_CTES},
raw AS (
  SELECT "partition", "offset",
    CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM dlq_log
), src AS (
  SELECT *,
    CASE WHEN json_type(j, '$.raw_payload') = 'VARCHAR' THEN j ->> '$.raw_payload' END AS raw_text
  FROM raw
), picked AS (
  SELECT "partition", "offset", raw_text IS NOT NULL AS from_raw_payload,
    CASE WHEN raw_text IS NULL THEN j
         WHEN json_valid(raw_text) AND json_type(raw_text) = 'OBJECT' THEN raw_text END AS p
  FROM src
), typed AS (
  SELECT picked."partition", picked."offset", f.source_partition, f.source_offset,
         f.dq_reason AS previous_reason, from_raw_payload,
    """
    + ",\n    ".join(
        f"{_field_sql('p', n, _KINDS.get(n, 'text'))} AS \"{n}\"" for n in config.TRANSACTION_COLUMNS
    )
    + """
  FROM picked JOIN f ON picked."partition" = f."partition" AND picked."offset" = f."offset"
),"""
    + CHECK_CTES_TEMPLATE.format(event_ts=EVENT_TS_SQL, source="typed")
    + """
SELECT "partition", "offset", source_partition, source_offset, transaction_id, account_id, previous_reason,
       from_raw_payload, dq_status, dq_reason
FROM checked"""
)
