"""Command line: run the streaming transaction job or a backfill.

    python -m ledgerline stream --source /landing/txn_log --root /shared/payments-job
    python -m ledgerline stream --bootstrap broker:9092 --topic payments.events --root /shared/payments-job \\
        --trigger "30 seconds"
    python -m ledgerline backfill --source /retained/txn_log --root /shared/payments-backfill

``stream`` runs until any of its queries stops (``--trigger`` a processing-time interval) or
until the source is drained (``--trigger once``). The session comes from ``spark-submit``
or, run directly, from the environment's Spark defaults.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerline import config


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    stream = sub.add_parser("stream", help="run the streaming transaction job")
    stream.add_argument("--root", required=True, help="folder for the outputs and checkpoints")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder of log-record Parquet files")
    source.add_argument("--bootstrap", help="Kafka bootstrap servers")
    stream.add_argument("--topic", default=config.INPUT_TOPIC)
    stream.add_argument("--dead-letter-topic", default=config.DEAD_LETTER_TOPIC)
    stream.add_argument("--starting-offsets", default="latest")
    stream.add_argument("--max-offsets-per-trigger", type=int, default=None)
    stream.add_argument("--trigger", default="30 seconds", help="processing-time interval, or 'once'")
    stream.add_argument("--preview-rows", type=int, default=3)

    backfill = sub.add_parser("backfill", help="reprocess a retained topic in batch")
    retained = backfill.add_mutually_exclusive_group(required=True)
    retained.add_argument("--source", help="log-record Parquet files of the retained topic")
    retained.add_argument("--bootstrap", help="Kafka bootstrap servers")
    backfill.add_argument("--topic", default=config.INPUT_TOPIC)
    backfill.add_argument("--root", required=True, help="folder of the outputs to write or replace")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ledgerline-{args.command}").getOrCreate()
    if args.command == "backfill":
        from ledgerline.plans.backfill import BackfillOutputs, backfill
        from ledgerline.sources.log import read_log

        kafka = {"kafka.bootstrap.servers": args.bootstrap} if args.bootstrap else None
        backfill(spark, read_log(spark, args.source, kafka=kafka, topic=args.topic), BackfillOutputs(args.root))
        return

    from ledgerline.sources.log import read_log
    from ledgerline.streaming.job import JobPaths, run_forever, run_until_done, start_job

    kafka = {"kafka.bootstrap.servers": args.bootstrap} if args.bootstrap else None
    raw = read_log(
        spark,
        args.source,
        streaming=True,
        kafka=kafka,
        topic=args.topic,
        starting_offsets=args.starting_offsets,
        max_offsets_per_trigger=args.max_offsets_per_trigger,
    )
    drain = args.trigger == "once"
    trigger = {"availableNow": True} if drain else {"processingTime": args.trigger}
    queries = start_job(
        raw,
        JobPaths.under(args.root),
        trigger=trigger,
        kafka=kafka,
        dead_letter_topic=args.dead_letter_topic,
        preview_rows=args.preview_rows,
    )
    if drain:
        run_until_done(queries)
    else:
        run_forever(spark, queries)


if __name__ == "__main__":
    main()
