"""Missing-offset detection that never gathers a whole log partition in one task.

Offsets are cut into fixed-size blocks. Gaps inside a block come from a window over that
block's rows, so a task sorts at most one block of offsets however large its log
partition is. Gaps across block borders come from a second window over one summary row
per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block: the most rows one window task has to sort.
BLOCK_SIZE = 1 << 20


def offset_gaps(records: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row per maximal run of absent offsets between a partition's first and last offset.

    Columns: partition, gap_start, gap_end (first and last absent offset), missing.
    """
    pos = records.select("partition", "offset").withColumn(
        "block", F.floor(F.col("offset") / F.lit(block_size))
    )
    inside = Window.partitionBy("partition", "block").orderBy("offset")
    within = (
        pos.withColumn("prev", F.lag("offset").over(inside))
        .filter(F.col("offset") - F.col("prev") > 1)
        .select("partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    blocks = pos.groupBy("partition", "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    across_w = Window.partitionBy("partition").orderBy("block")
    across = (
        blocks.withColumn("prev_hi", F.lag("hi").over(across_w))
        .filter(F.col("lo") - F.col("prev_hi") > 1)
        .select("partition", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    gaps = within.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
