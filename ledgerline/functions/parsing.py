"""Decoding and parsing expressions for log records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 date-time: date, 'T', time with an optional fraction of up to six digits, and
# an optional offset ('Z' or +hh:mm / -hh:mm).
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
OFFSET_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def utf8_text(col: str | Column) -> Column:
    """Binary to text without altering any byte; NULL stays NULL."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def event_time(text: str | Column) -> Column:
    """The UTC instant named by ISO-8601 date-time text, or NULL.

    The offset in the text is applied; text without an offset is read as UTC, so the
    result never depends on the session or host time zone. Anything that is not an
    ISO-8601 date-time (slashes, epoch digits, impossible dates, words, empty text)
    gives NULL instead of failing the query.
    """
    t = F.col(text) if isinstance(text, str) else text
    with_offset = F.when(t.rlike(OFFSET_SUFFIX_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(with_offset))


def whole_json(text: Column, element: T.DataType) -> Column:
    """The value of a text that is one complete JSON text of the type ``element``, else NULL.

    Spark's parser stops after the first value. Here the text is the first of two elements of an
    array, and the second one holds the text's own hash. So anything that follows the value breaks the
    array, or changes its length or its end. ``element`` is text, a map from text, or a struct; a
    struct gets one more field, ``_end``.
    """
    own = F.hex(F.xxhash64(text))
    if isinstance(element, T.StringType):
        last, end = F.concat(F.lit('"'), own, F.lit('"')), lambda value: value
    else:
        last, end = F.concat(F.lit('{"_end":"'), own, F.lit('"}')), lambda value: value["_end"]
    if isinstance(element, T.StructType):
        element = T.StructType([*element.fields, T.StructField("_end", T.StringType())])
    elif isinstance(element, T.MapType) and isinstance(element.valueType, T.VariantType):
        end = lambda value: F.variant_get(value["_end"], "$", "string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), last, F.lit("]")), T.ArrayType(element), {"allowSingleQuotes": "false"})
    # Through a lambda, the text is parsed once although the result is used several times.
    return F.transform(F.array(parsed), lambda found: F.when((F.size(found) == 2) & (end(found[1]) == own), found[0]))[0]


def is_json_text(text: str | Column) -> Column:
    """True for complete JSON text of any kind (object, array or literal), false for empty,
    truncated or other text, NULL for NULL input. Non-finite number tokens count as numbers."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.isNotNull(), whole_json(t, T.StringType()).isNotNull() | (F.trim(t) == "null"))
