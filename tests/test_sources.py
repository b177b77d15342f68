"""Log sources and sinks: Kafka option building and log-record files."""

import pytest

from ledgerline.config import LOG_SCHEMA
from ledgerline.session import RunFolders
from ledgerline.sources.log import as_log_records, kafka_sink_options, kafka_source_options, read_log


def test_kafka_source_options():
    opts = kafka_source_options(
        {"kafka.bootstrap.servers": "broker:9092", "kafka.group.id": "shared"},
        topic="payments.events", starting_offsets="latest", max_offsets_per_trigger=1000, min_partitions=16,
    )
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "payments.events",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "16",
    }


def test_kafka_options_are_checked():
    with pytest.raises(ValueError):
        kafka_source_options({"bootstrap.servers": "b:1"}, topic="t")
    with pytest.raises(ValueError):
        kafka_sink_options({}, topic="t")
    assert kafka_sink_options({"kafka.bootstrap.servers": "b:1"}, topic="t")["kafka.acks"] == "all"


def test_log_record_files_round_trip(spark):
    records = spark.createDataFrame([("k1", '{"a": 1}'), (None, '{"a": 2}'), ("k1", '{"a": 3}')], "key string, value string")
    staged = as_log_records(records, "payments.events", partitions=4)
    assert staged.schema == LOG_SCHEMA or [f.name for f in staged.schema] == LOG_SCHEMA.fieldNames()
    folder = RunFolders(spark, "log-files").output("topic")
    staged.write.parquet(folder)
    back = read_log(spark, folder).collect()
    assert sorted(r.value.decode() for r in back) == ['{"a": 1}', '{"a": 2}', '{"a": 3}']
    by_key = {}
    for r in back:
        by_key.setdefault(r.key, set()).add(r.partition)
    assert len(by_key[b"k1"]) == 1
    offsets = [(r.partition, r.offset) for r in back]
    assert len(set(offsets)) == len(offsets)
