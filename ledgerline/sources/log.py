"""Message-log sources and sinks.

A log is read either from a Kafka topic (when Kafka options are given; this needs the
``spark-sql-kafka-0-10`` package on the cluster) or from Parquet files that carry the
log-record schema, which is how a retained topic is landed, replayed and tested. Both
paths give the same DataFrame, batch or streaming, so every job downstream is unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import config
from ledgerline.session import spark_context
from ledgerline.sources.owned import whole_list


#: The file stream skips files that are older than the newest one by more than this; so none are.
EVERY_FILE = "36500d"


def read_log(
    spark: SparkSession,
    path: str | None = None,
    *,
    streaming: bool = False,
    kafka: Mapping[str, str] | None = None,
    topic: str | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read log records as a batch or a stream.

    ``kafka`` holds ``kafka.*`` options such as ``kafka.bootstrap.servers``; without it
    ``path`` names Parquet files with :data:`ledgerline.config.LOG_SCHEMA`, read with that
    explicit schema (never inferred). Missing offsets fail the query unless
    ``fail_on_data_loss`` is False, and no consumer group id is set, so every query tracks
    its own offsets in its checkpoint.

    ``min_partitions`` is the least number of tasks a batch or micro-batch is read with. Kafka
    splits offset ranges to reach it. A stream over files spreads every micro-batch over so
    many tasks if it is given and never otherwise; a batch read (default: the cluster's default
    parallelism) spreads its rows only where the files give fewer tasks.

    A stream over files reads every file once, however old it is when it arrives.
    """
    target = min_partitions or default_parallelism(spark)
    if kafka is not None:
        reader = spark.readStream if streaming else spark.read
        options = kafka_source_options(
            kafka,
            topic=topic or config.INPUT_TOPIC,
            starting_offsets=starting_offsets,
            fail_on_data_loss=fail_on_data_loss,
            max_offsets_per_trigger=max_offsets_per_trigger if streaming else None,
            min_partitions=target,
        )
        return reader.format("kafka").options(**options).load()
    if path is None:
        raise ValueError("either a path or Kafka options are required")
    if streaming:
        reader = spark.readStream.schema(config.LOG_SCHEMA).option("maxFileAge", EVERY_FILE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        folder, name = _stream_location(spark, path)
        if name is not None:
            reader = reader.option("pathGlobFilter", name)
        stream = reader.parquet(folder)
        return stream.repartition(min_partitions) if min_partitions else stream
    return spread(spark, spark.read.schema(config.LOG_SCHEMA).parquet(path), target)


def spread(spark: SparkSession, df: DataFrame, target: int | None = None) -> DataFrame:
    """Give a batch scan at least ``target`` tasks (default: the default parallelism).

    A topic landed as a few large row groups scans as a few tasks, which would leave the
    CPU-heavy JSON parse on a few cores. Only then are the rows spread round-robin; a large
    input already has more splits than cores and is left as it is.
    """
    target = target or default_parallelism(spark)
    if not target:
        return df
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if splits < target else df


def default_parallelism(spark: SparkSession) -> int | None:
    """The cluster's default parallelism, or None where the session does not expose it."""
    context = spark_context(spark)
    return context.defaultParallelism if context is not None else None


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder that a file stream over ``path`` watches, and a name filter for a single file."""
    context = spark_context(spark)
    if context is None:
        folder, _, name = path.rstrip("/").rpartition("/")
        return (folder, name) if name.endswith(".parquet") else (path, None)
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        return place.getParent().toString(), place.getName()
    return path, None


def kafka_source_options(
    kafka: Mapping[str, str],
    *,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    Connection settings must carry the ``kafka.`` prefix. No consumer group id is set:
    every query tracks its own offsets in its checkpoint, so queries never steal each
    other's partitions.
    """
    bad = [k for k in kafka if not k.startswith("kafka.")]
    if bad:
        raise ValueError(f"Kafka client settings need the 'kafka.' prefix: {bad}")
    if "kafka.bootstrap.servers" not in kafka:
        raise ValueError("kafka.bootstrap.servers is required")
    options = dict(kafka)
    options.pop("kafka.group.id", None)
    options.update(
        subscribe=topic,
        startingOffsets=starting_offsets,
        failOnDataLoss=str(fail_on_data_loss).lower(),
    )
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def kafka_sink_options(kafka: Mapping[str, str], *, topic: str) -> dict[str, str]:
    """Options of Spark's Kafka sink: full acknowledgement from all in-sync replicas."""
    if "kafka.bootstrap.servers" not in kafka:
        raise ValueError("kafka.bootstrap.servers is required")
    return {**kafka, "kafka.acks": "all", "topic": topic}


def as_log_records(
    records: DataFrame,
    topic: str,
    partitions: int,
    key_col: str = "key",
    value_col: str = "value",
) -> DataFrame:
    """Give ``(key, value)`` text records the log-record schema, for landing as files.

    The partition is a hash of the key (of the value when the key is NULL), as a
    producer's partitioner would choose it, so one key always lands in one partition.
    Offsets are unique within a partition but neither contiguous nor ordered; a broker
    assigns the real ones. Nothing is shuffled: every task stamps its own rows.
    """
    part = F.pmod(F.xxhash64(F.coalesce(F.col(key_col), F.col(value_col))), F.lit(partitions)).cast("int")
    return records.select(
        F.col(key_col).cast("binary").alias("key"),
        F.col(value_col).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_log(
    records: DataFrame,
    *,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    topic: str,
    partitions: int = 8,
    mode: str = "append",
) -> None:
    """Publish ``(key, value)`` records in batch: to a topic with full acknowledgement,
    or, without Kafka options, as Parquet files of the log-record schema."""
    if kafka is not None:
        (
            records.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka")
            .options(**kafka_sink_options(kafka, topic=topic))
            .save()
        )
        return
    if path is None:
        raise ValueError("either a path or Kafka options are required")
    as_log_records(records, topic, partitions).write.mode(mode).parquet(path)


def start_log_stream(
    records: DataFrame,
    *,
    checkpoint: str,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    topic: str,
    name: str | None = None,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Stream ``(key, value)`` records to a topic, or to log-record Parquet files.

    The Kafka sink is at-least-once; the file sink is exactly-once for readers that use
    its metadata log. Each query owns its checkpoint folder.
    """
    trigger = dict(trigger or {"availableNow": True})
    if kafka is not None:
        writer = (
            records.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .writeStream.format("kafka")
            .options(**kafka_sink_options(kafka, topic=topic))
        )
    else:
        if path is None:
            raise ValueError("either a path or Kafka options are required")
        staged = records.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
        )
        writer = staged.writeStream.format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    with whole_list(records.sparkSession):
        return writer.start()
