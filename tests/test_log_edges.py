"""Log files that arrive late, backfills in parts, strict parsing, and jobs that end."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.operators.codec import decode_envelope, parse_payload
from ledgerline.plans.backfill import BackfillOutputs, backfill, read_enriched
from ledgerline.plans.dead_letters import decode_dead_letters
from ledgerline.plans.topic import inspect_log, payload_schema_drift
from ledgerline.sources.log import read_log
from ledgerline.sources.tables import start_console_preview
from ledgerline.streaming.job import run_forever, run_until_done
from ledgerline.streaming.queries import replay, windows_with_late_drops


def record(offset, time_text, amount=10.0, **changes):
    """A made-up log record for these tests."""
    payload = {"transaction_id": f"t{offset}", "account_id": "ACC-000001", "merchant": "Corner Shop", "amount": amount,
               "currency": "USD", "transaction_type": "PURCHASE", "region": "APAC", "timestamp": time_text} | changes
    at = dt.datetime(2026, 3, 2, 12) + dt.timedelta(seconds=offset)
    return (b"ACC-000001", json.dumps(payload).encode(), config.INPUT_TOPIC, 0, offset, at, 0)


def log(spark, *records):
    return spark.createDataFrame(list(records), config.LOG_SCHEMA)


def land(spark, folder, name, *records, age_days=0):
    log(spark, *records).coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")
    then = time.time() - age_days * 86400
    os.utime(f"{folder}/{name}.parquet", (then, then))


def test_old_files_are_read_once(spark, tmp_path):
    folder, out, checkpoint = (f"{tmp_path}/{x}" for x in ("in", "out", "checkpoint"))
    land(spark, folder, "new", record(1, "2026-03-02T10:00:00Z"))
    assert replay(spark, folder, out, checkpoint).count() == 1
    land(spark, folder, "old", record(2, "2026-03-02T10:00:00Z"), age_days=10)
    assert sorted(r.offset for r in replay(spark, folder, out, checkpoint).collect()) == [1, 2]


def dead(spark, outputs):
    value = F.from_json(F.col("value").cast("string"), "offset BIGINT")
    return sorted(r[0] for r in spark.read.parquet(outputs.dead_letters).select(value["offset"]).collect())


def test_backfill_in_parts_and_again(spark, tmp_path):
    outputs = BackfillOutputs(str(tmp_path / "root"))
    first = [record(1, "2026-03-02T10:00:00Z"), record(2, "2026-03-02T10:01:00Z", amount=-1.0)]
    second = [record(3, "2026-03-03T10:00:00Z"), record(4, "2026-03-02T10:02:00Z"), record(5, "2026-03-03T10:00:00Z", currency="XYZ")]
    backfill(spark, log(spark, *first), outputs)
    for _ in range(2):
        backfill(spark, log(spark, *second), outputs)
        assert sorted(r.offset for r in read_enriched(spark, outputs.enriched).collect()) == [1, 3, 4]
        assert dead(spark, outputs) == [2, 5]
        assert spark.read.parquet(outputs.windows).agg(F.sum("tx_count")).first()[0] == 3
    # The record of the later day is rejected now: its partition and its window empty.
    backfill(spark, log(spark, record(3, "2026-03-03T10:00:00Z", amount=0.0)), outputs)
    assert sorted(r.offset for r in read_enriched(spark, outputs.enriched).collect()) == [1, 4]
    assert dead(spark, outputs) == [2, 3, 5]
    assert spark.read.parquet(outputs.windows).agg(F.sum("tx_count")).first()[0] == 2


def test_backfill_refuses_a_stream_s_folder(spark, tmp_path):
    (tmp_path / "enriched" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="streaming job"):
        backfill(spark, log(spark, record(1, "2026-03-02T10:00:00Z")), BackfillOutputs(str(tmp_path)))
    assert os.listdir(tmp_path) == ["enriched"]


@pytest.mark.parametrize(
    "payload,transaction_id,is_json",
    [
        ('{"transaction_id": "a"}', "a", True),
        ('{"transaction_id": 12}', "12", True),
        ('{"transaction_id": true}', "true", True),
        ('{"transaction_id": null}', None, True),
        ('{"transaction_id": {"x":"a"}}', '{"x":"a"}', True),
        ('{"transaction_id": {"x":1,"x":2}}', '{"x":1,"x":2}', True),
        ('{"transaction_id": ["a"]}', '["a"]', True),
        ('{"transaction_id": "a"},null] zz', None, False),
        ('{"transaction_id": "a"},{"_end":"0"}] zz', None, False),
        ("1,null] x", None, False),
        ('{"transaction_id": "a"} and more', None, False),
        ('{"transaction_id": "a"}{"transaction_id": "b"}', None, False),
        ("{'transaction_id': 'a'}", None, False),
        ('{"a": 1, "a": 2}', None, True),
        ("123 abc", None, False),
    ],
)
def test_only_complete_json_and_text_fields_keep_other_values_as_text(spark, payload, transaction_id, is_json):
    raw = log(spark, (None, payload.encode(), "any", 0, 0, dt.datetime(2026, 3, 2), 0))
    assert parse_payload(decode_envelope(raw)).first().transaction_id == transaction_id
    assert inspect_log(raw).first().is_json == is_json


def test_dead_letters_followed_by_other_text_have_no_reason(spark):
    value = '{"dq_reason": "INVALID_CURRENCY", "partition": 1, "offset": 2}'
    rows = [(None, (value + end).encode(), "any", 0, i, dt.datetime(2026, 3, 2), 0) for i, end in enumerate(["", " trailing", ",null] x"])]
    found = decode_dead_letters(log(spark, *rows)).orderBy("offset").collect()
    assert [r.dq_reason for r in found] == ["INVALID_CURRENCY", None, None]


def test_late_records_of_one_group_are_all_counted(spark, tmp_path):
    folder = f"{tmp_path}/in"
    land(spark, folder, "1", record(1, "2026-03-02T10:00:00Z"), age_days=4)
    land(spark, folder, "2", record(2, "2026-03-02T12:00:00Z"), age_days=3)
    land(spark, folder, "2b", record(8, "2026-03-02T12:00:01Z"), age_days=2)  # the watermark counts from the batch after
    land(spark, folder, "3", *[record(i, "2026-03-02T10:01:00Z") for i in range(3, 8)], age_days=1)
    rows = windows_with_late_drops(spark, folder).collect()
    assert [(r.tx_count, r.dropped_late_records) for r in rows] == [(1, 5)]


def rate(spark, fail=False):
    def write(batch, _):
        if fail:
            raise ValueError("made to fail")

    return spark.readStream.format("rate").load().writeStream.foreachBatch(write)


def test_a_job_ends_with_its_own_queries(spark):
    rate(spark).trigger(availableNow=True).start().awaitTermination()  # another stream that has ended
    steady, failing = rate(spark).start(), rate(spark, fail=True).trigger(processingTime="3 seconds").start()
    with pytest.raises(RuntimeError, match="made to fail"):
        run_forever(spark, [steady, failing])
    assert not steady.isActive


def test_preview_prints_only_the_first_rows(spark, tmp_path, capsys):
    land(spark, f"{tmp_path}/in", "1", *[record(i, "2026-03-02T10:00:00Z") for i in range(9)])
    rows = read_log(spark, f"{tmp_path}/in", streaming=True).select("offset", F.lit("shown").alias("note"))
    run_until_done([start_console_preview(rows, checkpoint=f"{tmp_path}/c", num_rows=2, trigger={"availableNow": True})])
    assert capsys.readouterr().out.count("shown") == 2


def test_fields_and_types_that_producers_send(spark, tmp_path):
    payloads = [
        '{"transaction_id": "a", "amount": NaN, "Amount": 1, "metadata": {"schema_version": "2"}}',
        '{"transaction_id": 5, "transaction_id": "b", "amount": 3.5, "merchant": null, "metadata": {"schema_version": "2"}}',
        '{"region": [1], "extra": {"x": 1, "x": 2}, "is_flagged": true}', "{}", "[1]", "not json", None,
    ]  # made up for the test
    at = dt.datetime(2026, 3, 2)
    rows = [(None, p and p.encode(), config.INPUT_TOPIC, 0, i, at, 0) for i, p in enumerate(payloads)]
    log(spark, *rows).write.parquet(f"{tmp_path}/txn_log.parquet")
    found = {(r.schema_version, r.field, r.json_type): (r.records, r.expected) for r in payload_schema_drift(spark, str(tmp_path)).collect()}
    assert found["2", "transaction_id", "string"] == (2, True) and ("2", "transaction_id", "number") not in found
    assert found["2", "amount", "number"] == (2, True) and found["2", "Amount", "number"] == (1, False)
    assert found["2", "merchant", "null"] == (1, True) and found["2", "merchant", "absent"] == (1, True)
    assert found[None, "region", "array"] == (1, False) and found[None, "extra", "object"] == (1, False)
    assert found[None, "transaction_id", "absent"] == (2, False) and found[None, "is_flagged", "boolean"] == (1, True)
    for version in ("2", None):
        for field in config.PAYLOAD_SCHEMA.fieldNames():
            assert sum(n for (v, f, _), (n, _) in found.items() if (v, f) == (version, field)) == 2
