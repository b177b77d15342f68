"""Dead letters that a rule fix accepts go back into the transaction topic, each source record once.

The job keeps a ledger, a table of every source record that it has chosen to send, with the fixed
payload. Choosing appends to the ledger; sending streams the ledger to the topic from a checkpoint.
So a run that dies in between is completed by the next one, and a run without news sends nothing.
One run at a time may use a ledger.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import config
from ledgerline.functions.parsing import whole_json
from ledgerline.operators.codec import with_event_time
from ledgerline.operators.quality import check, valid_rows
from ledgerline.plans.dead_letters import DEAD_LETTER_SCHEMA, dead_letter_records
from ledgerline.plans.pipeline import CHECK_CTES_TEMPLATE, EVENT_TS_SQL
from ledgerline.session import RunFolders
from ledgerline.sources.log import EVERY_FILE, start_log_stream
from ledgerline.sources.tables import read_back, start_table_stream
from ledgerline.streaming.job import run_until_done

SOURCE = ["source_partition", "source_offset"]
PAYLOAD_COLUMNS = config.PAYLOAD_SCHEMA.fieldNames()
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        *config.PAYLOAD_SCHEMA.fields,
    ]
)
#: As DEAD_LETTER_SCHEMA, but the raw payload tells text from other JSON values.
_LETTER_SCHEMA = T.StructType(
    [T.StructField(f.name, T.VariantType() if f.name == "raw_payload" else f.dataType) for f in DEAD_LETTER_SCHEMA.fields]
)


def tidy_codes(payloads: DataFrame) -> DataFrame:
    """The usual fix: currency and type lose outer spaces, and their letters a-z become upper case."""
    lower, upper = string.ascii_lowercase, string.ascii_uppercase
    return payloads.withColumns({c: F.translate(F.trim(c), lower, upper) for c in ("currency", "transaction_type")})


def source_payloads(letters: DataFrame) -> DataFrame:
    """One row per source record: its position and its payload, from its first dead letter.

    The payload is the raw one if the letter kept it as text, else the letter's own fields.
    Letters that don't name their source record have none.
    """
    order = F.struct("timestamp", "partition", "offset").alias("_order")
    read = letters.select(F.inline(F.array(F.struct(order, whole_json(F.col("value").cast("string"), _LETTER_SCHEMA).alias("v")))))
    raw = F.col("v.raw_payload")
    first = (
        read.select(
            "_order",
            F.col("v.partition").alias("source_partition"),
            F.col("v.offset").alias("source_offset"),
            F.when(F.schema_of_variant(raw) == "STRING", F.variant_get(raw, "$", "string")).alias("raw"),
            F.struct(*[F.col(f"v.{name}") for name in PAYLOAD_COLUMNS]).alias("own"),
        )
        .dropna(subset=SOURCE)
        .groupBy(*SOURCE)
        .agg(F.min_by(F.struct("raw", "own"), "_order").alias("letter"))
        .select(*SOURCE, "letter.*")
    )
    parsed = first.select(F.inline(F.array(F.struct(*SOURCE, "raw", "own", whole_json(F.col("raw"), config.PAYLOAD_SCHEMA).alias("parsed")))))
    return parsed.select(
        *SOURCE,
        *[F.when(F.col("raw").isNotNull(), F.col(f"parsed.{n}")).otherwise(F.col(f"own.{n}")).alias(n) for n in PAYLOAD_COLUMNS],
    )


def resubmit(
    letters: DataFrame,
    *,
    ledger: str,
    checkpoint: str,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    topic: str = config.INPUT_TOPIC,
    fix: Callable[[DataFrame], DataFrame] = tidy_codes,
) -> DataFrame:
    """Send what ``fix`` makes valid back to the topic, and return the whole ledger.

    ``letters`` are log records of the dead-letter topic. The records go to Kafka, or to log-record
    files in ``path``; there they keep the partition of their source record and take the offset
    ``-1 - source offset``, which no other record has. Files get each record once; Kafka may get
    records again that were on their way when a run died.
    """
    spark = letters.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(ledger)
    sent = read_back(spark, ledger, LEDGER_SCHEMA)
    accepted = valid_rows(check(with_event_time(fix(source_payloads(letters)))))
    accepted.join(sent.select(*SOURCE), SOURCE, "left_anti").select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(ledger)

    chosen = spark.readStream.schema(LEDGER_SCHEMA).option("maxFileAge", EVERY_FILE).parquet(ledger)
    records = chosen.select(*SOURCE, F.col("account_id").alias("key"), F.to_json(F.struct(*PAYLOAD_COLUMNS)).alias("value"))
    if kafka is not None:
        query = start_log_stream(records, checkpoint=checkpoint, kafka=kafka, topic=topic)
    else:
        landed = records.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            F.col("source_partition").alias("partition"),
            (-1 - F.col("source_offset")).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        query = start_table_stream(landed, path=path, checkpoint=checkpoint)
    run_until_done([query])
    return read_back(spark, ledger, LEDGER_SCHEMA)


def resubmit_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source records that tidier codes make valid, sent by a first run and left alone by a second."""
    folders = RunFolders(spark, "resubmit")
    for _ in range(2):
        sent = resubmit(
            dead_letter_records(spark, data_dir),
            ledger=folders.output("ledger"),
            checkpoint=folders.checkpoint("sent"),
            path=folders.output("topic"),
        )
    return sent.drop("metadata")


# --- The same result stated in SQL (DuckDB) ---------------------------------------------

_FIELDS_SQL = {
    "amount": "CASE WHEN json_type(p, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(p ->> '$.amount' AS DOUBLE) END",
    "is_flagged": "CASE WHEN json_type(p, '$.is_flagged') = 'BOOLEAN' THEN CAST(p ->> '$.is_flagged' AS BOOLEAN) END",
} | {
    name: f"translate(trim(p ->> '$.{name}', ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    for name in ("currency", "transaction_type")
}
_PAYLOAD_SQL = ", ".join(f"""{_FIELDS_SQL.get(n, f"p ->> '$.{n}'")} AS "{n}\"""" for n in config.TRANSACTION_COLUMNS)

RESUBMIT_DEAD_LETTERS_SQL = f"""WITH letters AS (
  SELECT "timestamp" AS sent_at, "partition", "offset", decode(value) AS j FROM dlq_log
  WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), source AS (
  SELECT *, try_cast(j ->> '$.partition' AS INTEGER) AS source_partition, try_cast(j ->> '$.offset' AS BIGINT) AS source_offset,
    CASE WHEN json_type(j, '$.raw_payload') = 'VARCHAR' THEN j ->> '$.raw_payload' END AS raw
  FROM letters
), first AS (
  SELECT source_partition, source_offset,
    CASE WHEN raw IS NULL THEN j WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS p
  FROM source WHERE source_partition IS NOT NULL AND source_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_partition, source_offset ORDER BY sent_at, "partition", "offset") = 1
), payloads AS (SELECT source_partition, source_offset, {_PAYLOAD_SQL} FROM first),
{CHECK_CTES_TEMPLATE.format(event_ts=EVENT_TS_SQL, source="payloads")}
SELECT source_partition, source_offset, {", ".join(f'"{n}"' for n in config.TRANSACTION_COLUMNS)} FROM enriched"""
