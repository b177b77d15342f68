"""Merging and repairing tables that the streaming job writes."""

import threading

import pytest

from ledgerline.plans import history
from ledgerline.sources.owned import LIST_INTERVAL, OwnedTable
from ledgerline.streaming import queries
from support import compare, duck

DAY = "timestamp >= TIMESTAMP '2026-03-04 00:00:00Z' AND timestamp < TIMESTAMP '2026-03-05 00:00:00Z'"


def test_a_stream_that_lists_only_new_files_is_refused(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    (tmp_path / "_spark_metadata" / "0").write_text("v1\n")
    with pytest.raises(ValueError, match=LIST_INTERVAL):
        OwnedTable(spark, str(tmp_path)).files()


def test_features_of_an_account_know_only_what_came_before(spark, odd):
    compare(history.account_risk_features(spark, odd), duck(odd), history.ACCOUNT_RISK_FEATURES_SQL)
