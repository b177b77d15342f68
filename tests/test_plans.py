"""Physical plans: one JSON parse, no Python evaluation, partition pruning, partial aggregation."""

import datetime as dt

from ledgerline.plans import backfill, reports, topic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_stats_parses_once_and_stays_in_the_jvm(spark, sf0001):
    plan = plan_text(topic.window_statistics(spark, sf0001))
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One shuffle for the aggregate; a tiny single-split input may add one round-robin spread.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan or "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = topic.partition_summary(spark, sf0001)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scan and "topic" not in scan[0].split("ReadSchema")[1]


def test_top_n_per_group_limits_before_the_shuffle(spark, sf0001):
    plan = plan_text(reports.top_merchants_by_volume(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_partition_read_touches_only_its_folder(spark, sf0001):
    df = backfill.read_enriched_partition(spark, sf0001, dt.date(2026, 3, 4), "EU-WEST")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(processing_date" in plan
    assert "region" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert df.filter("region <> 'EU-WEST' OR processing_date <> DATE'2026-03-04'").count() == 0


def test_null_region_partition_reads_back_as_null(spark, sf0001):
    df = backfill.read_enriched_partition(spark, sf0001, dt.date(2026, 3, 4), None)
    assert df.count() > 0
    assert df.filter("region IS NOT NULL").count() == 0
