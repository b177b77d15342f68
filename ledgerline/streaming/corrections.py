"""Window statistics that late records correct after they were published.

The stream's clock is the broker time of its records. When it reaches the end of a window plus the
tolerated delay, the window closes and each of its groups is published once. A valid record that
comes later still counts: its group is published again with corrected values.

Every micro-batch is first reduced to one row for each group, so a busy merchant costs no more
than a quiet one afterwards. These rows merge by sums and maxima, and so do those kept between
micro-batches: groups of open windows live in a small table that each micro-batch writes anew, and
those of closed windows in the published table itself, which is read only for the days of windows
that late records touch. Nothing is held in memory between micro-batches, however late a record may come.

Both tables only grow. A micro-batch that a failure makes Spark repeat appends the same rows under the same
number, and readers take one row of each group and number; so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import config
from ledgerline.functions.enrichment import utc_date
from ledgerline.operators.windows import WINDOW_STATS_COLUMNS, assign_window, window_stats
from ledgerline.plans.pipeline import checked, enriched
from ledgerline.sources.tables import read_back

GROUP = ["window_start", "window_end", *config.WINDOW_DIMENSIONS]
#: What is known of a group, and how two such rows merge. The ``first`` ones leave late records out.
MEASURES = {
    "tx_count": F.sum,
    "total_volume_usd": F.sum,
    "max_risk_score": F.max,
    "flagged_count": F.sum,
    "first_tx_count": F.sum,
    "first_volume_usd": F.sum,
}
CORRECTED_COLUMNS = [*WINDOW_STATS_COLUMNS, "first_tx_count", "first_volume_usd"]
_GROUP_DDL = "window_start timestamp, window_end timestamp, merchant string, region string, transaction_type string, "
_MEASURE_DDL = (
    "tx_count long, total_volume_usd double, max_risk_score double, flagged_count long, first_tx_count long, first_volume_usd double, "
)
#: The broker time reached, in microseconds, stands in a row of its own, which has no group.
OPEN_SCHEMA = _GROUP_DDL + _MEASURE_DDL + "clock long, batch long"
PUBLISHED_SCHEMA = _GROUP_DDL + _MEASURE_DDL + "corrected boolean, batch long, window_date date"


def closed_at(clock: Column) -> Column:
    """Whether a window has closed when the broker time reaches ``clock``, in microseconds; not before any record."""
    delay = config.WATERMARK_DELAY_SECONDS * 1_000_000
    return F.coalesce(F.unix_micros("window_end") + delay <= clock, F.lit(False))


def of_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``rows`` of the given groups, NULL values included."""
    same = reduce(Column.__and__, [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in GROUP])
    return rows.alias("r").join(groups.alias("g"), same, "left_semi")


def merged(*parts: DataFrame) -> DataFrame:
    """One row for each group of ``parts``."""
    rows = reduce(DataFrame.unionByName, [part.select(*GROUP, *MEASURES) for part in parts])
    return rows.groupBy(*GROUP).agg(*[merge(name).alias(name) for name, merge in MEASURES.items()])


def group_rows(records: DataFrame) -> DataFrame:
    """The groups of enriched records, those of late records apart and marked ``late``."""
    rows = assign_window(records).withColumn("late", closed_at(F.unix_micros("kafka_ts")))
    stats = window_stats(rows, dimensions=[*config.WINDOW_DIMENSIONS, "late"])
    return stats.withColumns(
        {
            "first_tx_count": F.when(F.col("late"), 0).otherwise(F.col("tx_count")).cast("long"),
            "first_volume_usd": F.when(F.col("late"), 0.0).otherwise(F.col("total_volume_usd")),
        }
    )


def latest(published: DataFrame) -> DataFrame:
    """The row that holds for each published group: that of its last micro-batch, after any correction."""
    order = F.struct("batch", "corrected")
    last = published.groupBy(*GROUP).agg(F.max_by(F.struct(*MEASURES), order).alias("last"))
    return last.select(*GROUP, "last.*")


def start_corrected_windows(
    raw: DataFrame, root: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Publish window statistics of the log records ``raw`` under ``root`` and keep them right.

    The published table holds a row for each group when its window closes, and one more, marked
    ``corrected``, for each micro-batch whose late records change it. A group that only late records
    have is published by its first correction. Started again with the same ``root``, the stream goes on.
    """

    def publish(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        clock, before, waiting = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0], None, []
        if number:
            kept = read_back(spark, f"{root}/open/batch={number - 1}", OPEN_SCHEMA)
            before = kept.agg(F.max("clock")).first()[0]
            waiting = [kept.where("clock IS NULL").dropDuplicates(GROUP)]
            clock = max((at for at in (before, clock) if at is not None), default=None)
        closed, was_closed = (closed_at(F.lit(at).cast("long")) for at in (clock, before))
        now = group_rows(enriched(checked(batch))).persist()
        try:
            in_time = ~F.col("late") & ~was_closed
            changes = now.where(~in_time)
            live = merged(now.where(in_time), *waiting)
            first = live.where(closed)
            groups = changes.select(*GROUP).distinct()
            published = [of_groups(first, groups)]
            day = utc_date("window_start")
            days = changes.agg(F.min(day), F.max(day)).first()
            if number and days[0]:
                past = read_back(spark, f"{root}/published", PUBLISHED_SCHEMA)
                past = past.where(F.col("window_date").between(*days) & (F.col("batch") < number))
                published.append(latest(of_groups(past, groups)))
            corrected = merged(changes, *published).withColumn("corrected", F.lit(True))
            rows = first.withColumn("corrected", F.lit(False)).unionByName(corrected)
            rows = rows.withColumns({"batch": F.lit(number).cast("long"), "window_date": day})
            rows.hint("rebalance", "window_date").write.mode("append").partitionBy("window_date").parquet(f"{root}/published")
            time = spark.range(1).select(F.lit(clock).cast("long").alias("clock"))
            still_open = live.where(~closed).unionByName(time, allowMissingColumns=True)
            still_open.write.mode("append").parquet(f"{root}/open/batch={number}")
        finally:
            now.unpersist()

    return (
        raw.writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**dict(trigger or {"availableNow": True}))
        .start()
    )


def read_corrected_windows(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of every group, those of windows still open included."""
    kept = read_back(spark, f"{root}/open", OPEN_SCHEMA)
    last = kept.select(F.max("batch")).scalar()
    still_open = kept.where((F.col("batch") == last) & F.col("clock").isNull()).dropDuplicates(GROUP)
    rows = latest(read_back(spark, f"{root}/published", PUBLISHED_SCHEMA)).unionByName(still_open.select(*GROUP, *MEASURES))
    return rows.withColumn("avg_amount_usd", F.col("total_volume_usd") / F.col("tx_count")).select(*CORRECTED_COLUMNS)
