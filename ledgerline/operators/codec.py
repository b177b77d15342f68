"""Envelope decoding, payload parsing and keyed-JSON encoding.

All steps are projections: they never shuffle and they work unchanged on a batch
DataFrame and on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import config
from ledgerline.functions.parsing import event_time, utf8_text, whole_json

ENVELOPE_COLUMNS = ["kafka_key", "payload", "partition", "offset", "kafka_ts"]

# Output format for instants inside JSON: UTC, microsecond precision.
JSON_TIME_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def decode_envelope(raw: DataFrame) -> DataFrame:
    """Log record -> text key, text payload and position columns.

    Key and value are decoded as UTF-8 text without trimming or case changes; the
    topic and timestamp type are dropped and the broker time becomes ``kafka_ts``.
    """
    return raw.select(
        utf8_text("key").alias("kafka_key"),
        utf8_text("value").alias("payload"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_ts"),
    )


def parse_payload(
    decoded: DataFrame,
    schema: T.StructType = config.PAYLOAD_SCHEMA,
    payload_col: str = "payload",
    keep_payload: bool = True,
) -> DataFrame:
    """Parse the JSON payload with a fixed schema into typed columns beside the envelope.

    Parsing is permissive: a field that is absent, null or of the wrong JSON type is NULL
    while the other fields survive. A text field keeps a number, boolean, object or array as its JSON
    text. A payload that is NULL, empty, truncated, not an object or
    followed by anything else gives NULL in every field. No row is dropped.

    The parsed struct is flattened through a one-element ``inline``, which makes the
    parse happen once per record: otherwise the optimizer would copy the JSON parse into
    every later predicate and projection that reads a field.
    """
    others = [c for c in decoded.columns if c != payload_col or keep_payload]
    packed = F.struct(*[F.col(c) for c in others], whole_json(F.col(payload_col), schema).alias("_parsed"))
    flat = decoded.select(F.inline(F.array(packed)))
    return flat.select(*others, *[F.col(f"_parsed.{f.name}").alias(f.name) for f in schema.fields])


def with_event_time(df: DataFrame, text_col: str = "timestamp", out_col: str = "event_ts") -> DataFrame:
    """Add the UTC event time read from ISO-8601 text; NULL when unreadable.

    Like the payload, the time is materialised through a one-element ``inline``: the quality
    filter and the later projections then read the column instead of each re-running the
    pattern match and the parse.
    """
    kept = [c for c in df.columns if c != out_col]
    packed = F.struct(*[F.col(f"`{c}`") for c in kept], event_time(text_col).alias(out_col))
    return df.select(F.inline(F.array(packed)))


def parse_log(raw: DataFrame, schema: T.StructType = config.PAYLOAD_SCHEMA) -> DataFrame:
    """Decode, parse and time-stamp log records: the input of the quality checks."""
    return with_event_time(parse_payload(decode_envelope(raw), schema))


def keyed_json(
    df: DataFrame,
    key: Column | str,
    value_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Encode rows as ``(key, value)`` text records: the key column and a JSON object.

    NULL fields are left out of the object; instants are written as ISO-8601 UTC text
    with microseconds; text is kept exactly, non-ASCII included.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    cols = list(value_columns) if value_columns is not None else df.columns
    return df.select(
        key_col.cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_TIME_OPTIONS).alias("value"),
    )
