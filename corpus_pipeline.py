"""Preparation of a document corpus for training: each stage reads what the one before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact import duplicate_groups
from ledgerline.llm.language import UNDETERMINED, fit_language_model, language_of
from ledgerline.llm.near import near_duplicate_classes
from ledgerline.llm.packing import default_tokenizer, pack_documents
from ledgerline.llm.private import sanitised
from ledgerline.session import RunFolders


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go."""
    model = fit_language_model(docs)
    if not model.families:  # no row names its language, so nothing could be learned
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang"] != UNDETERMINED)


def _kept(docs: DataFrame, decide: Callable[..., DataFrame]) -> DataFrame:
    """Rows that ``decide`` keeps, told by their place, so that ids may be null or repeat."""
    place = "_place" + "_" * max(map(len, docs.columns))
    rows = docs.withColumn(place, F.monotonically_increasing_id())
    kept = decide(rows.select(place, "text"), doc_id=place).where("kept").select(F.col("doc_id").alias(place))
    return rows.join(kept, place, "left_semi").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _kept(docs, duplicate_groups)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return _kept(docs, near_duplicate_classes)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced."""
    return sanitised(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again as the next input."""
    folders = RunFolders(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(folders.output(str(place)))
        docs = spark.read.parquet(folders.output(str(place)))
    return docs
