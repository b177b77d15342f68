"""Quality rules that look at lines first: bad lines go, and a document that loses too much goes too."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks between the entries of menus and link bars.
SEPARATORS = {"|", ">", "»", "•", "·", "/", "::"}
#: Phrases of page furniture; a short line is removed if they make up more than a third of its words.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "log in", "privacy policy", "read more", "share this", "sign up", "subscribe", "terms of use",
)
FURNITURE = re.compile(rf"\b(?:{'|'.join(BOILERPLATE)})\b")
SYMBOLS = re.compile(r"[#*$%&|<>]")
RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lost_words long, base_failed boolean, kept boolean, cleaned string"
)


def line_fault(line: str, words: list[str]) -> str | None:
    """The first rule that a line with words breaks, or None for a line that stays."""
    n = len(words)
    if 3 * sum(w in SEPARATORS for w in words) >= n:
        return "navigation"
    if n <= 12 and 3 * sum(len(phrase.split()) for phrase in FURNITURE.findall(line.lower())) > n:
        return "boilerplate"
    if 3 * sum(w[-1] in "#*$%&" for w in words) >= n:
        return "symbols"
    if n >= 3 and 2 * sum(w.endswith("!!") for w in words) >= n:
        return "shouting"
    if n >= 10 and 4 * len(set(words)) < n:
        return "repetition"
    if n <= 2 and not line.rstrip().endswith((".", "!", "?", ":", ";", '"', "…", "。")):
        return "no sentence"
    return None


def repeated_words(words: list, window: int = 5) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    runs = list(zip(*(words[i:] for i in range(window))))
    found = Counter(runs)
    if len(found) == len(runs):
        return 0
    covered, upto = 0, 0
    for i, run in enumerate(runs):
        if found[run] > 1:
            covered += i + window - max(i, upto)
            upto = i + window
    return covered


def judge(text: str, most_lost: float = 0.5) -> tuple:
    """Counts of the whole text, the verdict, and the text without its bad lines."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # on ASCII white space alone
    seen: set[str] = set()
    good, lost, doubles = [], 0, 0
    for line in text.split("\n"):
        own = [w.decode("utf-8", "surrogatepass") for w in line.encode("utf-8", "surrogatepass").split()]
        if own:
            doubles += line in seen
            seen.add(line)
            if line_fault(line, own):
                lost += len(own)
                continue
        good.append(line)
    chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    kept = not failed and lost <= most_lost * len(words)
    return len(words), chars, len(SYMBOLS.findall(text)), doubles, repeats, lost, failed, kept, "\n".join(good)


def quality_of(text: Column) -> Column:
    """Struct of counts, verdict and cleaned text for each whole text.

    A null text counts as empty; it has no word, fails and isn't kept.
    """

    @F.pandas_udf(RESULT)
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RESULT.split(", ")]
        for batch in batches:
            yield pd.DataFrame([judge(x) for x in batch], columns=names)

    return quality(F.coalesce(text, F.lit("")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", quality_of(F.col("text")).alias("q"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words")
    return found.select("doc_id", *[F.col(f"q.{name}").alias(name) for name in names])
