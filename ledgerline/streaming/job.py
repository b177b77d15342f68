"""The streaming transaction job.

The topic is read and its JSON parsed and checked by one query, which appends every
record, tagged with its quality outcome, to a typed *checked* table (exactly-once files).
Four queries stream from that table, each with its own checkpoint so it restarts
independently:

* the enriched table, Parquet partitioned by event date and region (exactly-once files);
* the window table, closed 5-minute windows partitioned by window start (append mode
  under a 10-minute watermark, so each window is written once);
* the dead letters, keyed JSON records with reason and raw payload;
* a console preview of the enriched rows.

A producer that gets no answer sends a record again. With a ``repeat_horizon`` one more query
drops such repeats from the valid records, and all outputs but the dead letters follow its table.

Parsing JSON is the costly step, and this way it happens once per record instead of once
per output; the outputs read typed, column-pruned Parquet. The raw payload is kept only
for invalid records, which the dead letters carry.

``trigger`` decides how long it runs: ``{"availableNow": True}`` processes what the source
holds and stops (backfills, tests, scheduled runs); ``{"processingTime": "30 seconds"}``
runs until stopped, and the job ends when any of its queries ends.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import config
from ledgerline.operators.repeats import first_deliveries
from ledgerline.operators.versions import PayloadVersion
from ledgerline.operators.windows import window_stats
from ledgerline.plans.pipeline import (
    CHECKED_SCHEMA,
    ENRICHED_TABLE_SCHEMA,
    checked_records,
    dead_letters,
    enriched,
)
from ledgerline.session import RunFolders
from ledgerline.sources.log import start_log_stream
from ledgerline.sources.tables import start_console_preview, start_table_stream

ENRICHED_PARTITIONS = ["processing_date", "region"]
WINDOW_PARTITIONS = ["window_start"]

@dataclass(frozen=True)
class JobPaths:
    """Output and checkpoint folders of the job's queries."""

    enriched: str
    windows: str
    dead_letters: str
    checkpoints: str
    checked: str

    @classmethod
    def under(cls, root: str) -> JobPaths:
        root = root.rstrip("/")
        return cls(
            f"{root}/enriched",
            f"{root}/aggregations",
            f"{root}/dead_letters",
            f"{root}/checkpoints",
            f"{root}/checked",
        )

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> JobPaths:
        return cls.under(RunFolders(spark, job).root)

    @property
    def unique(self) -> str:
        """The checked table's valid records without repeats."""
        return f"{self.checked}_unique"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


def start_checked_table(
    raw: DataFrame, paths: JobPaths, trigger: Mapping[str, object], versions: Sequence[PayloadVersion] = ()
) -> StreamingQuery:
    """Parse and check the topic once, appending to the checked table."""
    return start_table_stream(
        checked_records(raw, versions), path=paths.checked, checkpoint=paths.checkpoint("checked"), trigger=trigger
    )


def start_unique_table(
    checked_df: DataFrame, paths: JobPaths, horizon: dt.timedelta, trigger: Mapping[str, object]
) -> StreamingQuery:
    """Append the valid records that repeat no transaction id of the last ``horizon``."""
    valid = checked_df.where(F.col("dq_status") == config.VALID)
    unique = first_deliveries(valid, "transaction_id", "kafka_ts", ["partition", "offset"], horizon)
    return start_table_stream(unique, path=paths.unique, checkpoint=paths.checkpoint("unique"), trigger=trigger)


def read_checked_stream(
    spark: SparkSession, paths: JobPaths, max_files_per_trigger: int | None = None, unique: bool = False
) -> DataFrame:
    """The checked table, or its unique records, as a stream; only files its writer has committed are seen."""
    reader = spark.readStream.schema(CHECKED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(paths.unique if unique else paths.checked)


def enriched_stream(checked_df: DataFrame) -> DataFrame:
    """Enriched rows in table column order (partition columns last)."""
    rows = enriched(checked_df, carried=True)
    return rows.select(*[f.name for f in ENRICHED_TABLE_SCHEMA.fields])


def start_enriched_table(
    checked_df: DataFrame, paths: JobPaths, trigger: Mapping[str, object], cluster: bool = False
) -> StreamingQuery:
    return start_table_stream(
        enriched_stream(checked_df),
        path=paths.enriched,
        checkpoint=paths.checkpoint("enriched"),
        partition_cols=ENRICHED_PARTITIONS,
        trigger=trigger,
        cluster=cluster,
    )


def closed_windows(checked_df: DataFrame, duration: str = config.WINDOW_DURATION) -> DataFrame:
    """Watermarked window statistics of the valid rows; window start last, as partitioned."""
    stats = window_stats(enriched(checked_df), duration=duration, watermark=config.WATERMARK_DELAY)
    return stats.select(*[c for c in stats.columns if c != "window_start"], "window_start")


def start_window_table(checked_df: DataFrame, paths: JobPaths, trigger: Mapping[str, object]) -> StreamingQuery:
    # One writer per window folder: the rows are already aggregated, so this shuffle is small.
    return start_table_stream(
        closed_windows(checked_df).repartition("window_start"),
        path=paths.windows,
        checkpoint=paths.checkpoint("aggregations"),
        partition_cols=WINDOW_PARTITIONS,
        trigger=trigger,
    )


def start_dead_letters(
    checked_df: DataFrame,
    paths: JobPaths,
    trigger: Mapping[str, object],
    kafka: Mapping[str, str] | None = None,
    topic: str = config.DEAD_LETTER_TOPIC,
) -> StreamingQuery:
    return start_log_stream(
        dead_letters(checked_df),
        checkpoint=paths.checkpoint("dead_letters"),
        path=None if kafka is not None else paths.dead_letters,
        kafka=kafka,
        topic=topic,
        trigger=trigger,
    )


def start_preview(checked_df: DataFrame, paths: JobPaths, num_rows: int = 3, trigger=None) -> StreamingQuery:
    return start_console_preview(
        enriched_stream(checked_df), checkpoint=paths.checkpoint("console"), num_rows=num_rows, trigger=trigger
    )


def start_outputs(
    spark: SparkSession,
    paths: JobPaths,
    *,
    trigger: Mapping[str, object],
    preview_trigger: Mapping[str, object] | None = None,
    kafka: Mapping[str, str] | None = None,
    dead_letter_topic: str = config.DEAD_LETTER_TOPIC,
    preview_rows: int = 3,
    unique: bool = False,
) -> list[StreamingQuery]:
    """Start the four outputs, each streaming from the checked table, or from its unique records."""
    preview = dict(preview_trigger or trigger)

    def valid() -> DataFrame:
        return read_checked_stream(spark, paths, unique=unique)

    return [
        start_enriched_table(valid(), paths, trigger),
        start_window_table(valid(), paths, trigger),
        start_dead_letters(read_checked_stream(spark, paths), paths, trigger, kafka, dead_letter_topic),
        start_preview(valid(), paths, preview_rows, preview),
    ]


def start_job(
    raw: DataFrame,
    paths: JobPaths,
    *,
    trigger: Mapping[str, object] | None = None,
    preview_trigger: Mapping[str, object] | None = None,
    kafka: Mapping[str, str] | None = None,
    dead_letter_topic: str = config.DEAD_LETTER_TOPIC,
    preview_rows: int = 3,
    repeat_horizon: dt.timedelta | None = None,
    versions: Sequence[PayloadVersion] = (),
) -> list[StreamingQuery]:
    """Start the whole job over the streaming DataFrame ``raw`` and return its queries.

    With a continuous trigger all queries run at once. With ``availableNow`` the
    checked table is drained first, so the outputs then see every record. With a
    ``repeat_horizon`` a transaction id counts once within that time. Payload ``versions``
    besides the base one are read by their own places and rules into the same outputs.
    """
    trigger = dict(trigger or {"processingTime": "30 seconds"})
    continuous = "processingTime" in trigger
    preview = dict(preview_trigger or ({"processingTime": "10 seconds"} if continuous else trigger))
    spark = raw.sparkSession
    first = [start_checked_table(raw, paths, trigger, versions)]
    if not continuous:
        run_until_done(first)
    if repeat_horizon is not None:
        first.append(start_unique_table(read_checked_stream(spark, paths), paths, repeat_horizon, trigger))
        if not continuous:
            run_until_done(first[1:])
    outputs = start_outputs(
        spark, paths, trigger=trigger, preview_trigger=preview, kafka=kafka,
        dead_letter_topic=dead_letter_topic, preview_rows=preview_rows, unique=repeat_horizon is not None,
    )
    return [*first, *outputs]


def _failure(queries: list[StreamingQuery]) -> RuntimeError | None:
    """The first failure among the queries, if any."""
    for q in queries:
        if not q.isActive and q.exception() is not None:
            return RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
    return None


def _stop(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def run_until_done(queries: list[StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Wait for bounded queries to finish; at the first failure stop the rest and raise it."""
    try:
        while any(q.isActive for q in queries) and _failure(queries) is None:
            time.sleep(poll_seconds)
    finally:
        _stop(queries)
    if (failed := _failure(queries)) is not None:
        raise failed


def run_forever(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Block until one of the job's own queries ends, then stop the others and raise its failure.

    Other streams of the session don't matter.
    """
    try:
        while all(q.isActive for q in queries):
            time.sleep(poll_seconds)
        failed = _failure(queries)
    finally:
        _stop(queries)
    if failed is not None:
        raise failed
