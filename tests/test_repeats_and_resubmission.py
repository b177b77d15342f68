"""Repeated deliveries count once in a stream, and fixed dead letters go back once."""

import datetime as dt
import json
import random

import pytest

from ledgerline import config
from ledgerline.session import RunFolders
from ledgerline.streaming.resubmit import RESUBMIT_DEAD_LETTERS_SQL, resubmit, resubmit_dead_letters
from support import compare, duck

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def record(offset, minutes, transaction_id, currency="USD", partition=0):
    """A made-up log record, so many minutes after the start."""
    at = START + dt.timedelta(minutes=minutes)
    payload = {
        "transaction_id": transaction_id, "account_id": "ACC-1", "merchant": "Shop", "amount": 5.0,
        "currency": currency, "transaction_type": "PURCHASE", "region": None, "timestamp": at.isoformat(),
    }
    return (b"k", json.dumps(payload).encode(), "t", partition, offset, at, 0)


@pytest.mark.parametrize("place", ["sf0001", "odd"])
def test_resubmitted_dead_letters_equal_sql(spark, request, place):
    folder = request.getfixturevalue(place)
    compare(resubmit_dead_letters(spark, folder), duck(folder), RESUBMIT_DEAD_LETTERS_SQL)


def test_a_letter_counts_by_its_first_payload_and_only_with_a_source(spark):
    """Made-up dead letters: a raw payload that is no text, repeated letters, and no source position."""
    good = json.loads(record(0, 0, "x", " usd ")[1])
    values = [
        {"partition": 1, "offset": 1, "raw_payload": {"currency": "XYZ"}, **good},
        {"partition": 1, "offset": 2, "raw_payload": "not JSON", **good},
        {"partition": 1, "offset": 2, **good},
        {"partition": 1, "offset": 3, "raw_payload": json.dumps(good), "amount": -1},
        {"partition": 1, **good},
        {"partition": 1, "offset": 4, **good, "currency": "u sd"},
    ]
    rows = [(None, json.dumps(v).encode(), "d", 0, i, START, 0) for i, v in enumerate(values)]
    folders = RunFolders(spark, "resubmit-test")
    letters = spark.createDataFrame(rows, config.LOG_SCHEMA)
    places = dict(ledger=folders.output("ledger"), checkpoint=folders.checkpoint("sent"), path=folders.output("topic"))
    found = resubmit(letters, **places).collect()
    assert sorted((r.source_offset, r.currency, r.amount) for r in found) == [(1, "USD", 5.0), (3, "USD", 5.0)]
