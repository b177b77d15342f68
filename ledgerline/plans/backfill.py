"""Batch reprocessing of the retained topic into the job's outputs.

A backfill after a fix reads the whole retained topic once as a bounded table and writes
the same outputs the streaming job writes: the enriched table, the dead letters and the
window table. Rerunning it replaces what the same records gave before instead of appending.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.operators.windows import assign_window, window_stats
from ledgerline.plans.pipeline import (
    ENRICHED_COLUMNS,
    ENRICHED_LOG_SQL,
    ENRICHED_TABLE_SCHEMA,
    checked,
    checked_records,
    dead_letters,
    enriched,
    log_records,
)
from ledgerline.session import RunFolders
from ledgerline.sources.log import write_log
from ledgerline.sources.tables import read_back, write_partitioned

ENRICHED_PARTITIONS = ["processing_date", "region"]
WINDOW_PARTITIONS = ["window_start"]


class BackfillOutputs:
    """Folder layout of the job's outputs under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.enriched = f"{self.root}/enriched"
        self.windows = f"{self.root}/aggregations"
        self.dead_letters = f"{self.root}/dead_letters"


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _replace_partitions(table: DataFrame, path: str, columns: list[str], touched: DataFrame) -> None:
    """Write ``table`` over the partitions in ``touched``, also over those that it leaves empty."""
    write_partitioned(table, path, columns)
    same = [touched[c].eqNullSafe(table[c]) for c in columns]
    for row in touched.join(table, same, "left_anti").collect():
        # Spark leaves a partition without new rows as it was, so an empty file takes its place.
        values = [F.lit(row[c]).cast(table.schema[c].dataType) for c in columns]
        names = touched.sparkSession.range(1).select(*[F.coalesce(v.cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")) for v in values]).first()
        folder = "/".join(f"{c}={_escaped(name)}" for c, name in zip(columns, names))
        table.limit(0).drop(*columns).write.mode("overwrite").parquet(f"{path}/{folder}")


def _escaped(value: str) -> str:
    """A partition value as Spark spells it in a folder name."""
    return "".join(f"%{ord(c):02X}" if c in '"#%\'*/:=?\\{[]^' or ord(c) < 32 or ord(c) == 127 else c for c in value)


def backfill(spark: SparkSession, raw: DataFrame, outputs: BackfillOutputs, partitions: int = 8) -> None:
    """Parse and check ``raw`` once and bring all three outputs up to date with it.

    What earlier runs wrote from the same log positions is replaced, whether the record is valid now
    or not; everything else stays, also in the same partitions. So a day can be backfilled alone and
    a run can be repeated. Folders that a streaming job writes are refused before anything is
    written: their readers follow the stream's own list of files and would not see the change.
    """
    for path in (outputs.enriched, outputs.windows, outputs.dead_letters):
        if _exists(spark, f"{path}/_spark_metadata"):
            raise ValueError(f"{path} belongs to a streaming job; backfill into another folder")
    staging = RunFolders(spark, "backfill-staging")

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(staging.output(name))
        return spark.read.schema(df.schema).parquet(staging.output(name))

    records = staged(checked_records(raw), "checked")
    seen = records.select("partition", "offset")
    order = [f.name for f in ENRICHED_TABLE_SCHEMA.fields]
    rows = enriched(records, carried=True).select(*order)
    letters = dead_letters(records)
    days, changed = rows.select(*ENRICHED_PARTITIONS), rows
    if _exists(spark, outputs.enriched):
        before = read_back(spark, outputs.enriched, ENRICHED_TABLE_SCHEMA).select(*order)
        stale = before.join(seen, ["partition", "offset"], "left_semi").select(*order)
        days, changed = days.union(stale.select(*ENRICHED_PARTITIONS)), staged(rows.unionByName(stale), "changed")
        days = staged(days.distinct(), "days")
        here = [before[c].eqNullSafe(days[c]) for c in ENRICHED_PARTITIONS]
        others = before.join(seen, ["partition", "offset"], "left_anti").select(*order)
        rows = staged(rows.unionByName(others.join(days, here, "left_semi")), "enriched")
    if _exists(spark, outputs.dead_letters):
        old = spark.read.schema(config.LOG_SCHEMA).parquet(outputs.dead_letters).select("key", "value")
        place = F.from_json(F.col("value").cast("string"), "partition INT, offset BIGINT")
        old = old.withColumns({"partition": place["partition"], "offset": place["offset"]})
        kept = old.join(seen, ["partition", "offset"], "left_anti").select(*[F.col(c).cast(letters.schema[c].dataType) for c in ("key", "value")])
        letters = staged(letters.select("key", "value").unionByName(kept), "dead_letters")
    # The windows of all changed rows lie in the changed days, whose rows are all at hand.
    windows = assign_window(changed).select("window_start").distinct()
    stats = staged(window_stats(rows).join(windows, "window_start", "left_semi"), "windows")
    writes = [
        lambda: _replace_partitions(rows, outputs.enriched, ENRICHED_PARTITIONS, days.distinct()),
        lambda: write_log(letters, path=outputs.dead_letters, topic=config.DEAD_LETTER_TOPIC,
                          partitions=partitions, mode="overwrite"),
        lambda: _replace_partitions(stats, outputs.windows, WINDOW_PARTITIONS, windows),
    ]
    # The three outputs only read staged tables, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    staging.remove()


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The enriched table with its explicit schema, in the compared column order."""
    return read_back(spark, path, ENRICHED_TABLE_SCHEMA).select(*ENRICHED_COLUMNS)


def backfill_from_topic(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Reprocess the whole retained topic; returns the enriched table as written."""
    outputs = BackfillOutputs(output_root or RunFolders(spark, "backfill").root)
    backfill(spark, log_records(spark, data_dir), outputs)
    return read_enriched(spark, outputs.enriched)


def read_partition(spark: SparkSession, path: str, date: dt.date, region: str | None) -> DataFrame:
    """Rows of one event date and region (None: rows whose region is NULL).

    The filters are on partition columns, so only the matching folders are listed and read.
    """
    table = read_back(spark, path, ENRICHED_TABLE_SCHEMA)
    region_match = F.col("region").isNull() if region is None else F.col("region") == F.lit(region)
    return table.filter((F.col("processing_date") == F.lit(date)) & region_match).select(*ENRICHED_COLUMNS)


def read_enriched_partition(
    spark: SparkSession,
    data_dir: str,
    date: dt.date = dt.date(2026, 3, 4),
    region: str | None = "EU-WEST",
    output_root: str | None = None,
) -> DataFrame:
    """Write the enriched table from the whole topic, then read back one date and region."""
    outputs = BackfillOutputs(output_root or RunFolders(spark, "enriched-partition").root)
    rows = enriched(checked(log_records(spark, data_dir)), carried=True)
    table_order = [f.name for f in ENRICHED_TABLE_SCHEMA.fields]
    write_partitioned(rows.select(*table_order), outputs.enriched, ENRICHED_PARTITIONS)
    return read_partition(spark, outputs.enriched, date, region)


# --- The same results stated in SQL (DuckDB) --------------------------------------------

BACKFILL_FROM_TOPIC_SQL = ENRICHED_LOG_SQL

READ_ENRICHED_PARTITION_SQL = f"""SELECT * FROM ({ENRICHED_LOG_SQL})
WHERE processing_date = DATE '2026-03-04' AND region = 'EU-WEST'"""
