"""What jobs write beside their result, and results that are summed up from other rows."""

import pytest
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.plans import flag_model, landed
from ledgerline.plans.pipeline import enriched_log
from ledgerline.plans.topic import inspect_log
from ledgerline.sources.log import kafka_sink_options, kafka_source_options, read_log
from ledgerline.streaming.queries import console_preview
from support import assert_same_rows


def test_encoded_rejects_parse_back_to_the_rejected_rows(spark, sf0001):
    rejects = landed.dq_invalid(spark, sf0001)
    encoded = landed.encode_rejects(spark, sf0001)
    back = encoded.select("key", F.from_json("value", rejects.schema).alias("v")).select("key", "v.*")
    assert_same_rows(back.select(*rejects.columns).collect(), rejects.collect())
    assert back.where("account_id IS NOT NULL AND NOT key <=> account_id").isEmpty()


def test_quarantine_table_holds_the_rejected_rows(spark, sf0001, tmp_path):
    landed.enrich_landed(spark, sf0001, quarantine_path=f"{tmp_path}/quarantine")
    rejects = landed.dq_invalid(spark, sf0001)
    written = spark.read.parquet(f"{tmp_path}/quarantine").select(*rejects.columns)
    assert_same_rows(written.collect(), rejects.collect())
    assert written.count() > 0


def test_risk_tiers_sum_up_the_scored_rows(spark, sf0001):
    tiers = {}
    for r in flag_model.scored_transactions(spark, sf0001).collect():
        tiers.setdefault(r.risk_score, []).append((r.is_flagged, r.flag_probability))
    found = {r.risk_score: r for r in flag_model.flag_model_risk_tiers(spark, sf0001).collect()}
    assert found.keys() == tiers.keys() and tiers
    for tier, rows in tiers.items():
        assert (found[tier].tx_count, found[tier].flagged) == (len(rows), sum(flag for flag, _ in rows))
        assert found[tier].mean_probability == pytest.approx(sum(p for _, p in rows) / len(rows))


def test_preview_returns_the_printed_rows(spark, sf0001, capsys):
    rows = console_preview(spark, sf0001, num_rows=4).collect()
    printed = capsys.readouterr().out
    known = {(r.partition, r.offset): r.amount_usd for r in enriched_log(spark, sf0001).collect()}
    assert len(rows) == 4
    assert all(known[r.partition, r.offset] == r.amount_usd and r.transaction_id in printed for r in rows)


def test_dead_letter_topic_can_be_inspected(spark, sf0001):
    raw = read_log(spark, f"{sf0001}/dlq_log.parquet")
    first = inspect_log(raw, 5).collect()
    want = sorted((r.partition, r.offset) for r in raw.select("partition", "offset").collect())[:5]
    assert sorted((r.partition, r.offset) for r in first) == want
    assert inspect_log(raw).count() == raw.count()


def test_kafka_options_name_the_topic_and_start():
    broker = {"kafka.bootstrap.servers": "broker:9092", "kafka.group.id": "shared"}
    source = kafka_source_options(broker, topic=config.DEAD_LETTER_TOPIC, starting_offsets="latest")
    assert source == {"kafka.bootstrap.servers": "broker:9092", "subscribe": config.DEAD_LETTER_TOPIC,
                      "startingOffsets": "latest", "failOnDataLoss": "true"}
    assert kafka_sink_options(broker, topic="t")["kafka.acks"] == "all"
    with pytest.raises(ValueError, match="prefix"):
        kafka_source_options({"bootstrap.servers": "broker:9092"}, topic="t")
