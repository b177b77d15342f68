"""Exact duplicates: texts that are equal when white space is left out.

Rows meet under a 128-bit hash of the normalised text, and the bytes themselves are compared inside
each hash, so texts whose hashes collide stay apart. The grouping combines copies in every task
before the shuffle; a text with thousands of copies sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the one with the most characters stays, then the smallest id. A null text counts
    as empty, and all empty texts are equal. Rows that share an id and a text share their result; a
    null id stays only where its group has no other. An empty table gives an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.length(whole).alias("chars"), F.translate(whole, WHITE_SPACE, "").alias("body"))
    rows = rows.select("doc_id", "chars", "body", hashed(F.col("body")).alias("hash"))
    first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))
    groups = rows.groupBy("hash", "body").agg(first.alias("first"), F.count("*").alias("group_size"))
    # The shorter keys replace the body on the way back to the rows; both sides carry the digest anyway.
    groups = groups.select("hash", F.sha2("body", 256).alias("text_sha256"), F.col("first.id").alias("keep_id"), "group_size")
    members = rows.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
    found = members.join(groups, ["hash", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
