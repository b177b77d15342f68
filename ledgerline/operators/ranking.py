"""Top-n selection that stays distributed.

``top_n_per_group`` filters a ``row_number`` window, a shape Spark's optimizer turns into
a per-partition group limit before the shuffle, so each task forwards at most ``n`` rows
per group. ``top_n`` uses ``orderBy().limit()``, which Spark runs as a per-partition
top-n followed by a merge of those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Rows ranked 1..n within each group (ties broken by ``order``), with a ``rank`` column."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` over the whole DataFrame, with a ``rank`` column."""
    leaders = df.orderBy(*order).limit(n)
    # The window sees at most n rows: the limit above has already cut the input.
    return leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
