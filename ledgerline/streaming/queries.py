"""Streaming jobs over the transaction and dead-letter topics.

Each function reads a topic as a stream (here from log-record files, which is how a
retained topic is replayed), runs until the source is drained (``availableNow``), and
returns what its sink holds, read back with an explicit schema. Outputs and checkpoints
go to fresh folders under the shared checkpoint folder unless a root is given; running
again with the same root resumes from the checkpoints.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline import config
from ledgerline.operators.codec import parse_log
from ledgerline.operators.windows import WINDOW_STATS_COLUMNS, window_stats
from ledgerline.plans.dead_letters import DEAD_LETTER_SUMMARY_SQL, decode_dead_letters
from ledgerline.plans.pipeline import (
    CHECKED_SCHEMA,
    ENRICHED_COLUMNS,
    ENRICHED_LOG_SQL,
    ENRICHED_TABLE_SCHEMA,
    EVENT_TS_SQL,
    LOG_CTES,
    LOG_PARSED_CTES,
    checked,
    enriched,
)
from ledgerline.plans.topic import WINDOW_STATS_SQL
from ledgerline.session import RunFolders
from ledgerline.sources.log import default_parallelism, read_log
from ledgerline.sources.tables import read_back, start_table_stream, table_path
from ledgerline.streaming.job import (
    JobPaths,
    closed_windows,
    run_until_done,
    start_dead_letters,
    start_enriched_table,
    start_job,
    start_window_table,
)

DRAIN = {"availableNow": True}

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_end", T.TimestampType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("total_volume_usd", T.DoubleType()),
        T.StructField("avg_amount_usd", T.DoubleType()),
        T.StructField("max_risk_score", T.DoubleType()),
        T.StructField("flagged_count", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
    ]
)

# Records published as files in place of a topic: key, value and topic name.
PUBLISHED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
    ]
)


def topic_stream(spark: SparkSession, data_dir: str, name: str = "txn_log", **options) -> DataFrame:
    """A retained topic's log-record files read as a stream."""
    # The given topics are single files, so their rows are spread over the cluster.
    options = {"min_partitions": default_parallelism(spark)} | options
    return read_log(spark, table_path(data_dir, name), streaming=True, **options)


# --- the job and its outputs ------------------------------------------------------------


def read_enriched_table(spark: SparkSession, paths: JobPaths) -> DataFrame:
    return read_back(spark, paths.enriched, ENRICHED_TABLE_SCHEMA).select(*ENRICHED_COLUMNS)


def read_checked_versions(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Every record of a job that reads several payload versions, valid or not, with the version it was read as."""
    schema = T.StructType([*CHECKED_SCHEMA.fields, T.StructField("read_as", T.StringType())])
    return read_back(spark, paths.checked, schema)


def read_window_table(spark: SparkSession, paths: JobPaths) -> DataFrame:
    return read_back(spark, paths.windows, WINDOW_SCHEMA).select(*WINDOW_STATS_COLUMNS)


def read_dead_letters(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Dead letters written by the job: position, key and reason read from the JSON value."""
    return _rejected(read_back(spark, paths.dead_letters, PUBLISHED_RECORD_SCHEMA))


def _rejected(records: DataFrame) -> DataFrame:
    value = F.from_json(
        F.col("value").cast("string"),
        "partition INT, offset BIGINT, dq_reason STRING",
    )
    return records.select(
        value.getField("partition").alias("partition"),
        value.getField("offset").alias("offset"),
        F.col("key").cast("string").alias("key"),
        value.getField("dq_reason").alias("dq_reason"),
    )


def stream_enriched_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic into the partitioned enriched table; returns the table."""
    paths = JobPaths.under(root) if root else JobPaths.fresh(spark, "enriched-table")
    run_until_done([start_enriched_table(checked(topic_stream(spark, data_dir)), paths, DRAIN)])
    return read_enriched_table(spark, paths)


def stream_window_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream closed 5-minute windows into the window table; returns the table."""
    paths = JobPaths.under(root) if root else JobPaths.fresh(spark, "window-table")
    run_until_done([start_window_table(checked(topic_stream(spark, data_dir)), paths, DRAIN)])
    return read_window_table(spark, paths)


def stream_dead_letters(
    spark: SparkSession, data_dir: str, root: str | None = None, kafka: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream invalid records to the dead-letter output; returns position, key and reason."""
    paths = JobPaths.under(root) if root else JobPaths.fresh(spark, "dead-letters")
    run_until_done([start_dead_letters(checked(topic_stream(spark, data_dir)), paths, DRAIN, kafka)])
    if kafka is not None:
        published = read_log(spark, kafka=kafka, topic=config.DEAD_LETTER_TOPIC)
        return _rejected(published)
    return read_dead_letters(spark, paths)


# --- window statistics in other shapes --------------------------------------------------


def _windows_to_table(spark: SparkSession, stats: DataFrame, job: str) -> DataFrame:
    """Append closed windows to a plain Parquet table (exactly-once files) and read it back.

    Unlike the job's window table, this one is not split into a folder per window start:
    a folder per five minutes costs a file per window, which only pays off when readers
    prune by window.
    """
    folders = RunFolders(spark, job)
    out = folders.output("windows")
    run_until_done(
        [start_table_stream(stats, path=out, checkpoint=folders.checkpoint("windows"), trigger=DRAIN)]
    )
    return read_back(spark, out, WINDOW_SCHEMA).select(*WINDOW_STATS_COLUMNS)


def stream_window_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermarked window statistics in append mode: each closed window emitted once."""
    return _windows_to_table(spark, closed_windows(checked(topic_stream(spark, data_dir))), "window-append")


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window statistics with one-hour windows, appended once closed."""
    return _windows_to_table(spark, closed_windows(checked(topic_stream(spark, data_dir)), "1 hour"), "hourly-rollup")


def _start_batches(
    df: DataFrame,
    out: str,
    checkpoint: str,
    output_mode: str,
    trigger: Mapping[str, object] = DRAIN,
) -> StreamingQuery:
    """Write every micro-batch's output to ``out/batch_id=<id>``, replacing that folder.

    Replaying a batch after a failure rewrites the same folder, so the table holds each
    batch's output exactly once; it serves update and complete output modes, which the
    file sink does not support.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**dict(trigger))
        .start()
    )


def _read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return read_back(spark, out, full)


def latest_per_key(emitted: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The most recently emitted row of every key, by batch id."""
    latest = emitted.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def latest_snapshot(emitted: DataFrame) -> DataFrame:
    """The rows of the last batch of a complete-mode output."""
    last = emitted.select(F.max("batch_id")).scalar()
    return emitted.filter(F.col("batch_id") == last).drop("batch_id")


def stream_window_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window statistics in update mode: open windows show current values; returns the last
    emitted row of every group."""
    stats = window_stats(
        enriched(checked(topic_stream(spark, data_dir))), watermark=config.WATERMARK_DELAY
    )
    folders = RunFolders(spark, "window-update")
    out = folders.output("updates")
    run_until_done([_start_batches(stats, out, folders.checkpoint("updates"), "update")])
    schema = T.StructType(
        [T.StructField("window_start", T.TimestampType())] + [f for f in WINDOW_SCHEMA.fields if f.name != "window_start"]
    )
    keys = ["window_start", "merchant", "region", "transaction_type"]
    values = [c for c in WINDOW_STATS_COLUMNS if c not in keys]
    return latest_per_key(_read_batches(spark, out, schema), keys, values).select(*WINDOW_STATS_COLUMNS)


def stream_account_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and 5-minute window: count, USD volume and distinct merchants, appended
    once the window closes.

    Distinct merchants come from two chained streaming aggregations: per account,
    window and merchant first, then per account and window. Both keep fixed-size state.
    """
    rows = enriched(checked(topic_stream(spark, data_dir))).withWatermark("event_ts", config.WATERMARK_DELAY)
    per_merchant = rows.groupBy(
        F.window("event_ts", config.WINDOW_DURATION).alias("window"), "account_id", "merchant"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("usd"))
    per_account = per_merchant.groupBy("window", "account_id").agg(
        F.sum("n").alias("tx_count"), F.sum("usd").alias("volume_usd"), F.count("merchant").alias("merchants")
    )
    out_rows = per_account.select(
        "account_id",
        F.col("window.end").alias("window_end"),
        "tx_count",
        "volume_usd",
        "merchants",
        F.col("window.start").alias("window_start"),
    )
    folders = RunFolders(spark, "account-windows")
    out = folders.output("account_windows")
    run_until_done(
        [start_table_stream(out_rows, path=out, checkpoint=folders.checkpoint("account_windows"), trigger=DRAIN)]
    )
    schema = T.StructType(
        [
            T.StructField("account_id", T.StringType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("tx_count", T.LongType()),
            T.StructField("volume_usd", T.DoubleType()),
            T.StructField("merchants", T.LongType()),
            T.StructField("window_start", T.TimestampType()),
        ]
    )
    return read_back(spark, out, schema).select(
        "account_id", "window_start", "window_end", "tx_count", "volume_usd", "merchants"
    )


# --- running counts ---------------------------------------------------------------------


def _complete_counts(spark: SparkSession, counts: DataFrame, job: str, schema: T.StructType) -> DataFrame:
    folders = RunFolders(spark, job)
    out = folders.output("counts")
    run_until_done([_start_batches(counts, out, folders.checkpoint("counts"), "complete")])
    return latest_snapshot(_read_batches(spark, out, schema))


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record counts per quality outcome and reason; returns the latest result."""
    return running_quality_counts(spark, table_path(data_dir, "txn_log"))


def running_quality_counts(spark: SparkSession, source: str, **read_options) -> DataFrame:
    """Running quality counts over the log-record files at ``source``, however they are
    split into micro-batches; returns the latest complete result."""
    raw = read_log(spark, source, streaming=True, **read_options)
    counts = checked(raw).groupBy("dq_status", "dq_reason").agg(F.count(F.lit(1)).alias("records"))
    schema = T.StructType(
        [
            T.StructField("dq_status", T.StringType()),
            T.StructField("dq_reason", T.StringType()),
            T.StructField("records", T.LongType()),
        ]
    )
    return _complete_counts(spark, counts, "quality-counts", schema)


def stream_dead_letter_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of dead letters and distinct accounts per reason."""
    return dead_letter_monitor(spark, table_path(data_dir, "dlq_log"))


def dead_letter_monitor(spark: SparkSession, source: str, **read_options) -> DataFrame:
    """Running dead-letter counts over the log-record files at ``source``.

    Streaming aggregations cannot count distinct values directly, so one query counts the
    records of every reason and account, writing only the counts that changed, and the latest
    ones are summed per reason when read. The state grows with the number of accounts that were
    ever rejected; an exact distinct count needs that.
    """
    decoded = decode_dead_letters(read_log(spark, source, streaming=True, **read_options))
    keys = ["dq_reason", "account_id"]
    counts = decoded.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
    folders = RunFolders(spark, "dead-letter-monitor")
    out = folders.output("counts")
    run_until_done([_start_batches(counts, out, folders.checkpoint("counts"), "update")])
    schema = T.StructType([*[T.StructField(k, T.StringType()) for k in keys], T.StructField("records", T.LongType())])
    latest = latest_per_key(_read_batches(spark, out, schema), keys, ["records"])
    return latest.groupBy("dq_reason").agg(F.sum("records").alias("records"), F.count("account_id").alias("accounts"))


# --- replay, restart, late data ---------------------------------------------------------

REPLAY_COLUMNS = ["partition", "offset", "kafka_key", "kafka_ts", *config.TRANSACTION_COLUMNS, "event_ts"]
REPLAY_SCHEMA = T.StructType(
    [f for f in ENRICHED_TABLE_SCHEMA.fields if f.name in REPLAY_COLUMNS]
)


def replay(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Parse the log-record files at ``source`` with a stream; files already read (as the
    checkpoint records) are skipped, files that arrived since are added."""
    parsed = parse_log(read_log(spark, source, streaming=True)).select(*REPLAY_COLUMNS)
    run_until_done([start_table_stream(parsed, path=out, checkpoint=checkpoint, trigger=DRAIN)])
    return read_back(spark, out, REPLAY_SCHEMA).select(*REPLAY_COLUMNS)


def stream_source_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retained topic's files replayed through the streaming parse."""
    folders = RunFolders(spark, "source-replay")
    return replay(spark, table_path(data_dir, "txn_log"), folders.output("parsed"), folders.checkpoint("parsed"))


def windows_with_late_drops(
    spark: SparkSession, source: str, max_files_per_trigger: int = 1, job: str = "late-data"
) -> DataFrame:
    """Window statistics over log-record files read a few files per micro-batch.

    Records whose window the watermark has already closed are left out of the statistics;
    ``dropped_late_records`` is their number: the valid records of all windows that the last
    watermark closed, less those in the statistics.
    """
    raw = read_log(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    folders = RunFolders(spark, job)
    out = folders.output("windows")
    query = start_table_stream(closed_windows(checked(raw)), path=out, checkpoint=folders.checkpoint("windows"),
                               trigger=DRAIN)
    run_until_done([query])
    rows = read_back(spark, out, WINDOW_SCHEMA).select(*WINDOW_STATS_COLUMNS)
    progress = query.lastProgress
    watermark = (progress.get("eventTime") or {}).get("watermark") if progress else None
    closed = F.col("window_end") <= F.lit(watermark).cast("timestamp")
    due = window_stats(enriched(checked(read_log(spark, source)))).where(closed).agg(F.sum("tx_count")).first()[0]
    counted = rows.agg(F.sum("tx_count")).first()[0]
    return rows.withColumn("dropped_late_records", F.lit((due or 0) - (counted or 0)).cast("long"))


def console_preview(spark: SparkSession, data_dir: str, num_rows: int = 3) -> DataFrame:
    """Print the first rows of every micro-batch of enriched rows, untruncated, and keep
    the printed rows in a small table that is returned."""
    from ledgerline.streaming.job import enriched_stream

    folders = RunFolders(spark, "console-preview")
    out = folders.output("preview")

    def show(batch: DataFrame, batch_id: int) -> None:
        # Printed from the table, for a second run of the limit might pick other rows.
        kept = f"{out}/batch_id={batch_id}"
        batch.limit(num_rows).write.mode("overwrite").parquet(kept)
        batch.sparkSession.read.schema(batch.schema).parquet(kept).show(num_rows, truncate=False)

    q = (
        enriched_stream(checked(topic_stream(spark, data_dir)))
        .writeStream.foreachBatch(show)
        .option("checkpointLocation", folders.checkpoint("preview"))
        .trigger(**DRAIN)
        .start()
    )
    run_until_done([q])
    schema = T.StructType(ENRICHED_TABLE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return read_back(spark, out, schema).select("batch_id", *ENRICHED_COLUMNS)




def stream_enriched_topic(spark: SparkSession, data_dir: str, kafka: Mapping[str, str] | None = None) -> DataFrame:
    """Stream enriched rows to the enriched topic as keyed JSON (key: account id).

    Downstream consumers that read topics rather than tables get every valid, enriched
    record with its log position. Returns the published records as text key and value.
    """
    from ledgerline.operators.codec import keyed_json
    from ledgerline.sources.log import start_log_stream

    folders = RunFolders(spark, "enriched-topic")
    out = folders.output("topic")
    rows = enriched(checked(topic_stream(spark, data_dir)))
    records = keyed_json(rows, "account_id", ENRICHED_COLUMNS)
    run_until_done(
        [start_log_stream(records, checkpoint=folders.checkpoint("topic"), path=None if kafka else out,
                          kafka=kafka, topic=config.ENRICHED_TOPIC, trigger=DRAIN)]
    )
    if kafka is not None:
        published = read_log(spark, kafka=kafka, topic=config.ENRICHED_TOPIC)
    else:
        published = read_back(spark, out, PUBLISHED_RECORD_SCHEMA)
    return published.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


# --- The same results stated in SQL (DuckDB) --------------------------------------------
# A single drained micro-batch moves the watermark to the largest valid event time minus
# the delay; the closing empty batch then emits every window that ends at or before it.

STREAM_TRANSACTIONS_JOB_SQL = ENRICHED_LOG_SQL
STREAM_ENRICHED_TABLE_SQL = ENRICHED_LOG_SQL

STREAM_SOURCE_REPLAY_SQL = f"""WITH {LOG_PARSED_CTES}
SELECT "partition", "offset", kafka_key, kafka_ts, transaction_id, account_id, merchant, amount, currency,
       transaction_type, region, "timestamp", is_flagged, {EVENT_TS_SQL} AS event_ts
FROM parsed"""

STREAM_WINDOW_APPEND_SQL = f"""SELECT * FROM ({WINDOW_STATS_SQL})
WHERE window_end <= (WITH {LOG_CTES} SELECT max(event_ts) FROM enriched) - INTERVAL 10 MINUTE"""
STREAM_WINDOW_TABLE_SQL = STREAM_WINDOW_APPEND_SQL
STREAM_WINDOW_UPDATE_SQL = WINDOW_STATS_SQL

STREAM_HOURLY_ROLLUP_SQL = f"""WITH {LOG_CTES},
h AS (
  SELECT *, make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 3600000000) AS hour_start FROM enriched
)
SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, merchant, region,
       transaction_type, count(transaction_id) AS tx_count, sum(amount_usd) AS total_volume_usd,
       sum(amount_usd) / count(transaction_id) AS avg_amount_usd, max(risk_score) AS max_risk_score,
       count(*) FILTER (WHERE is_flagged) AS flagged_count
FROM h GROUP BY hour_start, merchant, region, transaction_type
HAVING hour_start + INTERVAL 1 HOUR <= (SELECT max(event_ts) FROM enriched) - INTERVAL 10 MINUTE"""

STREAM_ACCOUNT_WINDOWS_SQL = f"""WITH {LOG_CTES}
SELECT account_id, window_start, window_end, count(*) AS tx_count, sum(amount_usd) AS volume_usd,
       count(DISTINCT merchant) AS merchants
FROM enriched GROUP BY account_id, window_start, window_end
HAVING window_end <= (SELECT max(event_ts) FROM enriched) - INTERVAL 10 MINUTE"""

STREAM_QUALITY_COUNTS_SQL = f"""WITH {LOG_CTES}
SELECT dq_status, dq_reason, count(*) AS records FROM checked GROUP BY dq_status, dq_reason"""

STREAM_DEAD_LETTERS_SQL = f"""WITH {LOG_CTES}
SELECT "partition", "offset", coalesce(account_id, kafka_key) AS key, dq_reason FROM checked WHERE NOT is_valid"""

STREAM_DEAD_LETTER_MONITOR_SQL = DEAD_LETTER_SUMMARY_SQL
