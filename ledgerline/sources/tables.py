"""Parquet tables: the project's input tables, partitioned outputs and read-back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.owned import whole_list


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One of the Parquet tables in ``data_dir`` (``<name>.parquet``)."""
    from ledgerline.sources.log import spread

    reader = spark.read.schema(schema) if schema is not None else spark.read
    return spread(spark, reader.parquet(table_path(data_dir, name)))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    *,
    replace_partitions: bool = True,
) -> None:
    """Write Parquet partitioned by ``partition_cols``.

    Rows are rebalanced by the partition values first: each task writes few files per
    folder, and adaptive execution splits a folder that holds a large share of the rows
    over several tasks instead of one. With ``replace_partitions`` only the folders
    present in ``df`` are replaced (dynamic partition overwrite), which makes a backfill
    rerunnable without duplicates.
    """
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def start_table_stream(
    df: DataFrame,
    *,
    path: str,
    checkpoint: str,
    partition_cols: Sequence[str] = (),
    name: str | None = None,
    trigger: Mapping[str, object] | None = None,
    output_mode: str = "append",
    cluster: bool = False,
) -> StreamingQuery:
    """Append a stream to a Parquet table; the checkpoint plus the sink's metadata log make
    the files exactly-once across restarts.

    With ``cluster`` each micro-batch is shuffled by the partition values first, so every
    folder gets one file per batch instead of one per task; that costs a shuffle of the
    batch and puts a folder's rows in one task, so it suits moderate batch sizes.
    """
    if cluster and partition_cols:
        df = df.repartition(*partition_cols)
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**dict(trigger or {"availableNow": True}))
    )
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if name:
        writer = writer.queryName(name)
    with whole_list(df.sparkSession):
        return writer.start()


def read_back(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a written table with an explicit schema.

    The schema keeps an all-NULL partition column typed and lets a table that has
    received no rows yet read as empty instead of failing inference.
    """
    return spark.read.schema(schema).parquet(path)


def start_console_preview(
    df: DataFrame,
    *,
    checkpoint: str,
    num_rows: int = 3,
    name: str | None = None,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Print the first rows of each micro-batch, untruncated, for a person watching.

    Only those rows reach the driver.
    """
    writer = (
        df.writeStream.foreachBatch(lambda batch, _: batch.limit(num_rows).show(num_rows, truncate=False))
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger or {"processingTime": "10 seconds"}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()
