"""Batch jobs over the retained transaction topic: decoding, parsing, quality and windows.

Each job takes the folder that holds the project's tables and returns a DataFrame; none
triggers an action. They share the stages in :mod:`ledgerline.plans.pipeline`, so the
batch results are the rows the streaming job writes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import config
from ledgerline.functions.enrichment import risk_tier, to_usd
from ledgerline.functions.parsing import is_json_text, utf8_text, whole_json
from ledgerline.functions.quality import reason_column, transaction_rules
from ledgerline.operators.codec import decode_envelope, parse_payload, with_event_time
from ledgerline.operators.gaps import offset_gaps as find_offset_gaps
from ledgerline.operators.quality import FLAG_COLUMNS, rule_flags
from ledgerline.operators.windows import assign_window, window_stats
from ledgerline.plans.pipeline import EVENT_TS_SQL, LOG_CTES, LOG_PARSED_CTES, checked, enriched, log_records
from ledgerline.sources.log import read_log
from ledgerline.sources.tables import table_path

#: Tables that hold the retained records of each topic.
RETAINED = {config.INPUT_TOPIC: "txn_log", config.DEAD_LETTER_TOPIC: "dlq_log"}
PARSED_COLUMNS = ["partition", "offset", "kafka_key", "kafka_ts", *config.TRANSACTION_COLUMNS]


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text key, text payload and position of every log record."""
    return decode_envelope(log_records(spark, data_dir))


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log record's payload parsed into typed columns beside its envelope."""
    return parse_payload(decode_envelope(log_records(spark, data_dir))).select(*PARSED_COLUMNS)


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's event time read from its ISO-8601 text, NULL when unreadable."""
    parsed = parse_payload(decode_envelope(log_records(spark, data_dir)))
    return with_event_time(parsed).select("partition", "offset", "timestamp", "event_ts")


def rule_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five quality rules evaluated on every record, and whether it is valid."""
    parsed = with_event_time(parse_payload(decode_envelope(log_records(spark, data_dir))))
    flags = rule_flags(parsed, transaction_rules())
    return flags.select("partition", "offset", *FLAG_COLUMNS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per quality outcome and reason; USD total of the valid ones."""
    tagged = checked(log_records(spark, data_dir)).withColumn(
        "amount_usd_valid",
        F.when(F.col("dq_status") == F.lit(config.VALID), to_usd()),
    )
    return tagged.groupBy("dq_status", "dq_reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("amount_usd_valid").alias("amount_usd_total"),
    )


def window_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record's 5-minute event-time window."""
    valid = enriched(checked(log_records(spark, data_dir)))
    return assign_window(valid).select("partition", "offset", "event_ts", "window_start", "window_end")


def window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, USD volume, mean, peak risk and flagged count per 5-minute window,
    merchant, region and transaction type, over the whole retained topic."""
    return window_stats(enriched(checked(log_records(spark, data_dir))))


def inspect_log(raw: DataFrame, n: int | None = None) -> DataFrame:
    """Records of any log with text key and payload and an ``is_json`` flag.

    No schema is applied to the payload. ``n`` keeps the first n records by partition and offset;
    by default all are shown, in no set order. ``raw`` comes from ``read_log``, which takes a folder
    or a Kafka topic and a start position.
    """
    shown = raw.select(
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_ts"),
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("payload"),
    )
    if n is not None:
        shown = shown.orderBy("partition", "offset").limit(n)
    return shown.withColumn("is_json", is_json_text("payload"))


def topic_inspect(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """The records of the transaction topic as ``inspect_log`` shows them."""
    return inspect_log(log_records(spark, data_dir), n)


def inspect_any_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = config.DEAD_LETTER_TOPIC,
    start: str = "earliest",
    n: int = 0,
    kafka: Mapping[str, str] | None = None,
) -> DataFrame:
    """The records of a topic, chosen by name and start position, as ``inspect_log`` shows them.

    With Kafka options the live topic is read, else its retained table. ``latest`` shows only what
    arrives from now on: a live topic then gives a stream, which takes no ``n``, and a retained table,
    to which nothing is added, no row. ``n`` above 0 keeps the first n records.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start is 'earliest' or 'latest', not {start!r}")
    latest = start == "latest"
    if kafka is not None:
        if latest and n > 0:
            raise ValueError("a stream of the latest records takes no n")
        return inspect_log(read_log(spark, streaming=latest, kafka=kafka, topic=topic, starting_offsets=start), n or None)
    if topic not in RETAINED:
        raise ValueError(f"no retained table for topic {topic!r}; known are {sorted(RETAINED)}")
    raw = read_log(spark, table_path(data_dir, RETAINED[topic]))
    return inspect_log(raw.limit(0) if latest else raw, n or None)


def _sent_types(payload: Column) -> Column:
    """Map from each name of a JSON object to the JSON type of its value; NULL for other payloads."""

    def of_variant(_: Column, value: Column) -> Column:
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        found = F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        return found.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")

    def of_text(_: Column, value: Column) -> Column:
        found = F.when(value.isNull(), "null").when(value.startswith("{"), "object").when(value.startswith("["), "array")
        return found.when(value.isin("true", "false"), "boolean").when(value.rlike(r"^-?[0-9][0-9.eE+-]*\z"), "number").otherwise("string")

    typed = whole_json(payload, T.MapType(T.StringType(), T.VariantType()))
    # A variant can't hold an inner object that repeats a name; the look of the values decides there.
    text = whole_json(payload, T.MapType(T.StringType(), T.StringType()))
    return F.coalesce(F.transform_values(typed, of_variant), F.transform_values(text, of_text))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that producers send per schema version, and whether each is expected.

    A field of the schema that an object lacks has the type ``absent``. Only payloads that are a JSON
    object count; of a repeated name the last value does.
    """
    parsed = parse_payload(decode_envelope(log_records(spark, data_dir)))
    version = F.col("metadata").getItem("schema_version").alias("schema_version")
    packed = F.struct(version, _sent_types(F.col("payload")).alias("sent"))
    objects = parsed.select(F.inline(F.array(packed))).filter(F.col("sent").isNotNull())

    names = F.map_keys("sent")
    known = F.array(*[F.lit(name) for name in config.PAYLOAD_SCHEMA.fieldNames()])
    # The parser keeps repeated names; the last one has the place that a search from the end finds.
    last = F.filter(F.map_entries("sent"), lambda e, i: F.array_position(F.reverse(names), e["key"]) == F.size(names) - i)
    absent = F.transform(F.array_except(known, names), lambda name: F.struct(name.alias("key"), F.lit("absent").alias("value")))
    fields = objects.select("schema_version", F.inline(F.concat(last, absent)).alias("field", "json_type"))
    counts = fields.groupBy("schema_version", "field", "json_type").agg(F.count(F.lit(1)).alias("records"))
    types = {T.StringType(): "string", T.DoubleType(): "number", T.BooleanType(): "boolean"}
    expected = F.col("field").isin("merchant", "region", "is_flagged", "metadata") & F.col("json_type").isin("null", "absent")
    for f in config.PAYLOAD_SCHEMA.fields:
        expected = expected | ((F.col("field") == f.name) & (F.col("json_type") == types.get(f.dataType, "object")))
    return counts.withColumn("expected", expected)


def usd_threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose outcome would change if amount limits and risk tiers applied to US dollars.

    One row per currency, old and new outcome, with the number of records and their volume.
    """
    rows = checked(log_records(spark, data_dir)).withColumn("amount_usd", to_usd())
    rows = rows.withColumn("new_reason", reason_column(transaction_rules(amount_col="amount_usd")))
    outcomes = rows.select(
        "currency",
        F.col("dq_reason").alias("old_reason"),
        F.when(F.col("dq_reason").isNull(), risk_tier()).alias("old_risk"),
        "new_reason",
        F.when(F.col("new_reason").isNull(), risk_tier(amount_col="amount_usd")).alias("new_risk"),
        "amount_usd",
    )
    same = F.col("old_reason").eqNullSafe(F.col("new_reason")) & F.col("old_risk").eqNullSafe(F.col("new_risk"))
    return (
        outcomes.filter(~same)
        .groupBy("currency", "old_reason", "old_risk", "new_reason", "new_risk")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("amount_usd").alias("volume_usd"))
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids carried by two or more records, as producer retries cause.

    ``distinct_payloads`` = 1 means pure re-sends of the same bytes. Payloads are compared by
    their SHA-256 digest, so the shuffle carries 32 bytes per record instead of the payload.
    """
    raw = log_records(spark, data_dir)
    parsed = parse_payload(decode_envelope(raw)).select("transaction_id", "partition", "kafka_ts", "payload")
    ids = parsed.filter(F.col("transaction_id").isNotNull())
    return (
        ids.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.unhex(F.sha2(F.col("payload").cast("binary"), 256))).alias("distinct_payloads"),
            F.min("kafka_ts").alias("first_kafka_ts"),
            F.max("kafka_ts").alias("last_kafka_ts"),
            F.size(F.collect_set("partition")).cast("long").alias("partitions"),
        )
        .filter(F.col("copies") >= 2)
    )


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enriched row per transaction id: the earliest delivery by broker time, then
    partition, then offset.

    The earliest row is chosen with a ``min`` over a struct led by the ordering columns,
    an aggregate that Spark combines before the shuffle, so an id re-sent many times
    never gathers all its copies in one task.
    """
    rows = enriched(checked(log_records(spark, data_dir)))
    keep = ["account_id", "merchant", "amount_usd", "event_ts", "risk_score"]
    earliest = rows.groupBy("transaction_id").agg(
        F.min(F.struct("kafka_ts", "partition", "offset", *keep)).alias("first")
    )
    return earliest.select(
        "transaction_id",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        *[F.col(f"first.{c}").alias(c) for c in keep],
    )


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: records, offset and time range, keyless and empty records, share."""
    raw = log_records(spark, data_dir)
    per_partition = raw.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.length("value") == 0).alias("empty_values"),
    )
    # One row per log partition is left, so a window over all of them is small.
    return per_partition.withColumn("all_records", F.sum("records").over(Window.partitionBy())).select(
        "partition",
        "records",
        "min_offset",
        "max_offset",
        "first_ts",
        "last_ts",
        "null_keys",
        "null_values",
        "empty_values",
        (F.col("records") / F.col("all_records")).alias("share"),
    )


def _valid_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = checked(log_records(spark, data_dir)).filter(F.col("dq_status") == F.lit(config.VALID))
    lag = (F.unix_micros("kafka_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return rows.select("partition", "offset", "transaction_id", "event_ts", "kafka_ts", lag.alias("lag_s"))


def ingest_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: exact min, mean and max of broker time minus event time, and how
    many valid records lag more than the watermark delay."""
    lags = _valid_lags(spark, data_dir)
    return lags.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("lag_s").alias("min_lag_s"),
        F.avg("lag_s").alias("avg_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > F.lit(float(config.WATERMARK_DELAY_SECONDS))).alias("late_records"),
    )


def clock_skew_rows(spark: SparkSession, data_dir: str, skew_seconds: float = 0.0) -> DataFrame:
    """Valid records whose event time lies more than ``skew_seconds`` after their broker time."""
    lags = _valid_lags(spark, data_dir)
    ahead = -F.col("lag_s")
    return lags.filter(ahead > F.lit(float(skew_seconds))).select(
        "partition", "offset", "transaction_id", "event_ts", "kafka_ts", ahead.alias("ahead_s")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-minute window: valid records, those whose broker time came at or after the
    window end plus the watermark delay, and the largest such delay."""
    rows = assign_window(checked(log_records(spark, data_dir)).filter(F.col("dq_status") == F.lit(config.VALID)))
    delay_s = (F.unix_micros("kafka_ts") - F.unix_micros("window_end")) / F.lit(1_000_000.0)
    is_late = delay_s >= F.lit(float(config.WATERMARK_DELAY_SECONDS))
    report = rows.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_late).alias("late"),
        F.max(F.when(is_late, delay_s)).alias("max_delay_s"),
    )
    return report.filter(F.col("late") > 0)


def metadata_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and valid records per producing source and schema version."""
    rows = checked(log_records(spark, data_dir))
    return (
        rows.select(
            F.col("metadata").getItem("source").alias("source"),
            F.col("metadata").getItem("schema_version").alias("schema_version"),
            "dq_status",
        )
        .groupBy("source", "schema_version")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("dq_status") == F.lit(config.VALID)).alias("valid"),
        )
    )


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose message key differs from the payload's account id (NULL-safe, exact)."""
    parsed = parse_payload(decode_envelope(log_records(spark, data_dir)))
    return parsed.filter(~F.col("kafka_key").eqNullSafe(F.col("account_id"))).select(
        "partition", "offset", "kafka_key", "account_id", "kafka_ts"
    )


def quality_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected counts per 5-minute window of broker time."""
    rows = checked(log_records(spark, data_dir))
    reason = F.col("dq_reason")
    return (
        rows.groupBy(F.window("kafka_ts", config.WINDOW_DURATION).start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("dq_status") == F.lit(config.VALID)).alias("valid"),
            F.count_if(reason == F.lit(config.AMOUNT_OUT_OF_RANGE)).alias("amount_out_of_range"),
            F.count_if(reason == F.lit(config.INVALID_CURRENCY)).alias("invalid_currency"),
            F.count_if(reason == F.lit(config.INVALID_TRANSACTION_TYPE)).alias("invalid_transaction_type"),
            F.count_if(reason == F.lit(config.MISSING_REQUIRED_FIELD)).alias("missing_required_field"),
        )
    )


def rejects_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and reason: rejected records and their share of the account's records.

    One grouping by account counts all records and each reason at once; the reasons are
    then unfolded into rows, so the plan has a single shuffle.
    """
    rows = checked(log_records(spark, data_dir)).filter(F.col("account_id").isNotNull())
    reason = F.col("dq_reason")
    per_account = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("account_records"),
        *[F.count_if(reason == F.lit(code)).alias(code) for code in config.REASON_CODES],
    )
    unfolded = per_account.select(
        "account_id",
        "account_records",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(code).alias("dq_reason"), F.col(code).alias("rejects"))
                    for code in config.REASON_CODES
                ]
            )
        ),
    )
    return unfolded.filter(F.col("rejects") > 0).select(
        "account_id", "dq_reason", "rejects", (F.col("rejects") / F.col("account_records")).alias("share")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges inside each log partition: the data-loss signal."""
    return find_offset_gaps(log_records(spark, data_dir))


# --- The same results stated in SQL (DuckDB) --------------------------------------------

DECODE_ENVELOPE_SQL = """
SELECT decode(key) AS kafka_key, decode(value) AS payload, "partition", "offset",
       "timestamp" AT TIME ZONE 'UTC' AS kafka_ts
FROM txn_log"""

PARSE_PAYLOAD_SQL = f"""WITH {LOG_PARSED_CTES}
SELECT "partition", "offset", kafka_key, kafka_ts, transaction_id, account_id, merchant, amount, currency,
       transaction_type, region, "timestamp", is_flagged
FROM parsed"""

PARSE_EVENT_TIME_SQL = f"""WITH {LOG_PARSED_CTES}
SELECT "partition", "offset", "timestamp", {EVENT_TS_SQL} AS event_ts FROM parsed"""

DQ_RULE_FLAGS_SQL = f"""WITH {LOG_CTES}
SELECT "partition", "offset", ids_ok, amount_ok, currency_ok, type_ok, time_ok, is_valid FROM checked"""

QUALITY_REPORT_SQL = f"""WITH {LOG_CTES}
SELECT c.dq_status, c.dq_reason, count(*) AS records,
       CASE WHEN c.dq_status = 'VALID' THEN (SELECT sum(amount_usd) FROM enriched) END AS amount_usd_total
FROM checked c GROUP BY c.dq_status, c.dq_reason"""

WINDOW_ASSIGN_SQL = f"""WITH {LOG_CTES}
SELECT "partition", "offset", event_ts, window_start, window_end FROM enriched"""

WINDOW_STATS_SQL = f"""WITH {LOG_CTES}
SELECT window_start, window_end, merchant, region, transaction_type,
       count(transaction_id) AS tx_count, sum(amount_usd) AS total_volume_usd,
       sum(amount_usd) / count(transaction_id) AS avg_amount_usd, max(risk_score) AS max_risk_score,
       count(*) FILTER (WHERE is_flagged) AS flagged_count
FROM enriched GROUP BY window_start, window_end, merchant, region, transaction_type"""

TOPIC_INSPECT_SQL = """
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS kafka_ts, decode(key) AS key_text,
       decode(value) AS payload, CASE WHEN value IS NOT NULL THEN json_valid(decode(value)) END AS is_json
FROM txn_log"""

DUPLICATE_DELIVERIES_SQL = f"""WITH {LOG_PARSED_CTES}
SELECT transaction_id, count(*) AS copies, count(DISTINCT value) AS distinct_payloads,
       min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts, count(DISTINCT "partition") AS partitions
FROM parsed WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2"""

DISTINCT_TRANSACTIONS_SQL = f"""WITH {LOG_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_ts, "partition", "offset") AS rn
  FROM enriched
)
SELECT transaction_id, "partition", "offset", account_id, merchant, amount_usd, event_ts, risk_score
FROM ranked WHERE rn = 1"""

OFFSET_GAP_CHECK_SQL = """
WITH o AS (
  SELECT DISTINCT "partition", "offset" FROM txn_log
), l AS (
  SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM o
)
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1"""

PARTITION_SUMMARY_SQL = """
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AT TIME ZONE 'UTC' AS first_ts, max("timestamp") AT TIME ZONE 'UTC' AS last_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) / (SELECT count(*) FROM txn_log) AS share
FROM txn_log GROUP BY "partition\""""

_LAG = "(epoch_us(kafka_ts) - epoch_us(event_ts)) / 1000000.0"

INGEST_LAG_STATS_SQL = f"""WITH {LOG_CTES}
SELECT "partition", count(*) AS records, min({_LAG}) AS min_lag_s, avg({_LAG}) AS avg_lag_s,
       max({_LAG}) AS max_lag_s, count(*) FILTER (WHERE {_LAG} > 600) AS late_records
FROM checked WHERE is_valid GROUP BY "partition\""""

CLOCK_SKEW_ROWS_SQL = f"""WITH {LOG_CTES}
SELECT "partition", "offset", transaction_id, event_ts, kafka_ts, -({_LAG}) AS ahead_s
FROM checked WHERE is_valid AND -({_LAG}) > 0"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {LOG_CTES},
d AS (SELECT window_start, window_end, (epoch_us(kafka_ts) - epoch_us(window_end)) / 1000000.0 AS delay_s
      FROM enriched)
SELECT window_start, window_end, count(*) AS records, count(*) FILTER (WHERE delay_s >= 600) AS late,
       max(delay_s) FILTER (WHERE delay_s >= 600) AS max_delay_s
FROM d GROUP BY window_start, window_end HAVING count(*) FILTER (WHERE delay_s >= 600) > 0"""

_META = """CASE json_type(metadata, '$.{0}') WHEN 'VARCHAR' THEN metadata ->> '$.{0}' WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(metadata, '$.{0}') AS VARCHAR) END"""

METADATA_SOURCE_COUNTS_SQL = f"""WITH {LOG_CTES}
SELECT {_META.format('source')} AS source, {_META.format('schema_version')} AS schema_version,
       count(*) AS records, count(*) FILTER (WHERE is_valid) AS valid
FROM checked GROUP BY ALL"""

KEY_PAYLOAD_MISMATCH_SQL = f"""WITH {LOG_PARSED_CTES}
SELECT "partition", "offset", kafka_key, account_id, kafka_ts FROM parsed
WHERE kafka_key IS DISTINCT FROM account_id"""

QUALITY_BY_WINDOW_SQL = f"""WITH {LOG_CTES}
SELECT make_timestamp(epoch_us(kafka_ts) - epoch_us(kafka_ts) % 300000000) AS window_start,
       count(*) AS records, count(*) FILTER (WHERE is_valid) AS valid,
       count(*) FILTER (WHERE dq_reason = 'AMOUNT_OUT_OF_RANGE') AS amount_out_of_range,
       count(*) FILTER (WHERE dq_reason = 'INVALID_CURRENCY') AS invalid_currency,
       count(*) FILTER (WHERE dq_reason = 'INVALID_TRANSACTION_TYPE') AS invalid_transaction_type,
       count(*) FILTER (WHERE dq_reason = 'MISSING_REQUIRED_FIELD') AS missing_required_field
FROM checked GROUP BY 1"""

REJECTS_BY_ACCOUNT_SQL = f"""WITH {LOG_CTES},
acc AS (SELECT account_id, count(*) AS n FROM checked WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT c.account_id, c.dq_reason, count(*) AS rejects, count(*) / any_value(acc.n) AS share
FROM checked c JOIN acc USING (account_id)
WHERE c.dq_reason IS NOT NULL GROUP BY c.account_id, c.dq_reason"""

INSPECT_ANY_TOPIC_SQL = TOPIC_INSPECT_SQL.replace("txn_log", "dlq_log")

_USD = """CASE currency WHEN 'EUR' THEN amount * 1.08::DOUBLE WHEN 'GBP' THEN amount * 1.27::DOUBLE
  WHEN 'JPY' THEN amount * 0.0067::DOUBLE WHEN 'CAD' THEN amount * 0.74::DOUBLE
  WHEN 'AUD' THEN amount * 0.65::DOUBLE ELSE amount END"""
_RISK = """CASE WHEN coalesce(is_flagged, false) THEN 0.9::DOUBLE WHEN {0} > 10000 THEN 0.7::DOUBLE
  WHEN {0} > 1000 THEN 0.4::DOUBLE ELSE 0.1::DOUBLE END"""

USD_THRESHOLD_IMPACT_SQL = f"""WITH {LOG_CTES},
usd AS (SELECT *, {_USD} AS usd FROM checked),
fits AS (SELECT *, coalesce(NOT isnan(usd) AND usd BETWEEN 0.01 AND 1000000, false) AS usd_ok FROM usd),
judged AS (
  SELECT *, CASE WHEN usd IS NOT NULL AND NOT usd_ok THEN 'AMOUNT_OUT_OF_RANGE'
                 WHEN currency IS NOT NULL AND NOT currency_ok THEN 'INVALID_CURRENCY'
                 WHEN transaction_type IS NOT NULL AND NOT type_ok THEN 'INVALID_TRANSACTION_TYPE'
                 WHEN NOT (ids_ok AND usd_ok AND currency_ok AND type_ok AND time_ok) THEN 'MISSING_REQUIRED_FIELD'
            END AS new_reason
  FROM fits
), outcomes AS (
  SELECT currency, dq_reason AS old_reason, CASE WHEN dq_reason IS NULL THEN {_RISK.format('amount')} END AS old_risk,
         new_reason, CASE WHEN new_reason IS NULL THEN {_RISK.format('usd')} END AS new_risk, usd
  FROM judged
)
SELECT currency, old_reason, old_risk, new_reason, new_risk, count(*) AS records, sum(usd) AS volume_usd
FROM outcomes WHERE old_reason IS DISTINCT FROM new_reason OR old_risk IS DISTINCT FROM new_risk
GROUP BY ALL"""
