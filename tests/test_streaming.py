"""Streaming behaviour: late data under the watermark, restarts, batch equivalence."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from ledgerline.config import LOG_SCHEMA
from ledgerline.plans.pipeline import checked
from ledgerline.session import RunFolders
from ledgerline.sources.log import read_log
from ledgerline.streaming.job import JobPaths, closed_windows
from ledgerline.streaming.queries import (
    WINDOW_SCHEMA,
    read_enriched_table,
)
from ledgerline.sources.tables import read_back, start_table_stream



# Made-up payment events for the tests.
def payload(i, minute, second=0):
    return json.dumps(
        {
            "transaction_id": f"t-{i}", "account_id": "ACC-000001", "merchant": "Shop", "amount": 10.0,
            "currency": "USD", "transaction_type": "PURCHASE", "region": "US-EAST",
            "timestamp": f"2024-01-15T10:{minute:02d}:{second:02d}Z", "is_flagged": False,
        }
    )


def parquet_files(folder):
    return {n for n in os.listdir(folder) if n.endswith(".parquet")} if os.path.isdir(folder) else set()


def land(spark, folder, rows, stamp):
    """Write one file of log records and pin its modification time, so files are read in order."""
    before = parquet_files(folder)
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    for name in parquet_files(folder) - before:
        os.utime(os.path.join(folder, name), (stamp, stamp))


def log_rows(events, first_offset):
    ts = dt.datetime(2024, 1, 15, 11, 0)
    return [
        (b"ACC-000001", payload(first_offset + k, m).encode(), "payments.events", 0, first_offset + k, ts, 0)
        for k, m in enumerate(events)
    ]


def test_late_rows_follow_the_watermark(spark):
    folders = RunFolders(spark, "late-sequence")
    landing = folders.input("log")
    out = folders.output("windows")
    files = [[1, 5], [15], [2], [3, 6], [31]]
    offset = 0
    base = time.time() - 1000
    for i, minutes in enumerate(files):
        land(spark, landing, log_rows(minutes, offset), base + i * 10)
        offset += len(minutes)
        raw = read_log(spark, landing, streaming=True, max_files_per_trigger=1)
        q = start_table_stream(closed_windows(checked(raw)), path=out, checkpoint=folders.checkpoint("w"),
                               partition_cols=["window_start"], trigger={"availableNow": True})
        q.awaitTermination()
    counts = {
        r.window_start.strftime("%H:%M"): r.tx_count
        for r in read_back(spark, out, WINDOW_SCHEMA).collect()
    }
    assert counts == {"10:00": 1, "10:05": 2, "10:15": 1}


def test_running_counts_do_not_depend_on_batches(spark, sf0001):
    from ledgerline.plans.dead_letters import dead_letter_summary
    from ledgerline.plans.topic import quality_report
    from ledgerline.streaming.queries import dead_letter_monitor, running_quality_counts

    folders = RunFolders(spark, "running-counts")
    for table in ("txn_log", "dlq_log"):
        raw = spark.read.schema(LOG_SCHEMA).parquet(f"{sf0001}/{table}.parquet")
        landing = folders.input(table)
        for k in range(4):
            raw.filter(F.pmod("offset", F.lit(4)) == k).coalesce(1).write.mode("append").parquet(landing)

    quality = running_quality_counts(spark, folders.input("txn_log"), max_files_per_trigger=1)
    want = quality_report(spark, sf0001).select("dq_status", "dq_reason", "records")
    assert sorted(quality.collect(), key=repr) == sorted(want.collect(), key=repr)

    monitor = dead_letter_monitor(spark, folders.input("dlq_log"), max_files_per_trigger=1)
    assert sorted(monitor.collect(), key=repr) == sorted(dead_letter_summary(spark, sf0001).collect(), key=repr)


def test_clustered_enriched_table_writes_one_file_per_folder(spark, sf0001):
    from ledgerline.streaming.job import start_enriched_table

    paths = JobPaths.under(RunFolders(spark, "clustered").root)
    raw = read_log(spark, f"{sf0001}/txn_log.parquet", streaming=True)
    q = start_enriched_table(checked(raw), paths, {"availableNow": True}, cluster=True)
    q.awaitTermination()
    files = {}
    for root, _, names in os.walk(paths.enriched):
        if "_spark_metadata" in root:
            continue
        n = len([x for x in names if x.endswith(".parquet")])
        if n:
            files[root] = n
    assert files and set(files.values()) == {1}
    table = read_enriched_table(spark, paths)
    assert table.count() == table.select("partition", "offset").distinct().count()
