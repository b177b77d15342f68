"""The command line runs the job and the backfill."""

from ledgerline.__main__ import main
from ledgerline.plans.backfill import BackfillOutputs, read_enriched
from ledgerline.plans.pipeline import enriched_log
from ledgerline.session import RunFolders
from ledgerline.streaming.job import JobPaths
from ledgerline.streaming.queries import read_enriched_table


def test_stream_once_and_backfill(spark, sf0001):
    expected = enriched_log(spark, sf0001).count()
    root = RunFolders(spark, "cli").root
    main(["stream", "--source", f"{sf0001}/txn_log.parquet", "--root", f"{root}/job", "--trigger", "once"], spark)
    assert read_enriched_table(spark, JobPaths.under(f"{root}/job")).count() == expected
    main(["backfill", "--source", f"{sf0001}/txn_log.parquet", "--root", f"{root}/backfill"], spark)
    assert read_enriched(spark, BackfillOutputs(f"{root}/backfill").enriched).count() == expected
