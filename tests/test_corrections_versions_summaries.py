"""Late records correct published windows, payload versions stand side by side, and stored summaries answer for periods."""

import datetime as dt
import json
import math

from ledgerline import config
from ledgerline.session import RunFolders
from ledgerline.sources.log import read_log
from ledgerline.sources.tables import read_back
from ledgerline.streaming.corrections import PUBLISHED_SCHEMA, read_corrected_windows, start_corrected_windows
from ledgerline.streaming.job import run_until_done

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log_record(offset, arrives, happened, merchant, amount=5.0):
    """A made-up log record; times are minutes after the start."""
    payload = {
        "transaction_id": f"t{offset}", "account_id": "ACC-1", "merchant": merchant, "amount": amount, "currency": "USD",
        "transaction_type": "PURCHASE", "timestamp": (START + dt.timedelta(minutes=happened)).isoformat(),
    }
    return (b"k", json.dumps(payload).encode(), "t", 0, offset, START + dt.timedelta(minutes=arrives), 0)


def test_windows_are_published_once_and_corrected_only_by_late_records(spark):
    parts = [
        [log_record(0, 1, 1, "A"), log_record(1, 2, 2, None), log_record(2, 3, 500_000, "future")],
        # The first window closes at minute 15. One record of A comes right then, in the same part.
        [log_record(3, 14, 2, "A", 7.0), log_record(4, 15, 3, "A", 11.0), log_record(5, 16, 16, "B")],
        [log_record(6, 17, 4, None, 1.0), log_record(7, 18, 4, "only late"), log_record(8, 19, 17, "B")],
        [log_record(9, 20, 4, "A", 2.0)],
    ]
    folders = RunFolders(spark, "corrections-test")
    landing, root = folders.input("log"), folders.output("windows")
    for part in parts:
        spark.createDataFrame(part, config.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_until_done([start_corrected_windows(read_log(spark, landing, streaming=True), root)])
    found = {
        r.merchant: (r.tx_count, r.total_volume_usd, r.first_tx_count, r.first_volume_usd)
        for r in read_corrected_windows(spark, root).collect()
    }
    assert found == {
        "A": (4, 25.0, 2, 12.0), None: (2, 6.0, 1, 5.0), "only late": (1, 5.0, 0, 0.0), "B": (2, 10.0, 2, 10.0), "future": (1, 5.0, 1, 5.0),
    }
    published = read_back(spark, f"{root}/published", PUBLISHED_SCHEMA)
    rows = sorted((r.batch, str(r.merchant), r.corrected, r.tx_count) for r in published.collect())
    assert rows == [
        (1, "A", False, 2), (1, "A", True, 3), (1, "None", False, 1), (2, "None", True, 2), (2, "only late", True, 1), (3, "A", True, 4),
    ]


def test_a_repeated_micro_batch_changes_nothing(spark):
    folders = RunFolders(spark, "repeated-batch-test")
    landing, root = folders.input("log"), folders.output("windows")
    records = [log_record(0, 1, 1, "A"), log_record(1, 30, 2, "A"), log_record(2, 31, 30, "B")]
    spark.createDataFrame(records, config.LOG_SCHEMA).coalesce(1).write.parquet(landing)
    run_until_done([start_corrected_windows(read_log(spark, landing, streaming=True), root)])
    before = sorted(map(tuple, read_corrected_windows(spark, root).collect()), key=repr)
    # What a failure before the commit leaves behind: the same rows of the same micro-batch once more.
    for table in ("published", "open"):
        again = spark.read.parquet(f"{root}/{table}")
        again = spark.createDataFrame(again.collect(), again.schema)
        folder = {"published": ["window_date"], "open": []}[table]
        target = f"{root}/{table}" + ("" if folder else "/batch=0")
        again.drop(*([] if folder else ["batch"])).write.mode("append").partitionBy(*folder).parquet(target)
    assert sorted(map(tuple, read_corrected_windows(spark, root).collect()), key=repr) == before
