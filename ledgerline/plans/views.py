"""The job's stages as temporary views, for analysts who work in Spark SQL.

``register_views(spark, data_dir)`` names the parsed, checked and enriched topic records,
the decoded dead letters and the checked landed table, so ad-hoc questions are plain SQL
over the same stages the jobs use:

    register_views(spark, "/data/payments")
    spark.sql("SELECT region, count(*) FROM txn_enriched GROUP BY region")
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline.operators.codec import parse_log
from ledgerline.plans.dead_letters import dead_letter_decode
from ledgerline.plans.landed import checked_landed
from ledgerline.plans.pipeline import checked, enriched, log_records

VIEW_NAMES = ("txn_parsed", "txn_checked", "txn_enriched", "dead_letters_decoded", "landed_checked")


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Create (or replace) the temporary views; returns their names."""
    raw = log_records(spark, data_dir)
    checked_rows = checked(raw)
    frames = {
        "txn_parsed": parse_log(raw),
        "txn_checked": checked_rows,
        "txn_enriched": enriched(checked_rows),
        "dead_letters_decoded": dead_letter_decode(spark, data_dir),
        "landed_checked": checked_landed(spark, data_dir),
    }
    names = []
    for name in VIEW_NAMES:
        frames[name].createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
