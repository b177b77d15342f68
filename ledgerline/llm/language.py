"""Language identification in two steps: the language family first, then the language within it.

Both steps use one-versus-one linear support vector machines over counts of hashed byte trigrams.
Closely related languages thus meet only in a model trained on just those two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Languages of each family; a language that stands nowhere here is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"
BUCKETS = 4096
_BLOCK = 1 << 20


def trigram_shares(text: str) -> np.ndarray:
    """Share of each hashed byte trigram in the whole lower-case text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data) - 2, _BLOCK):
        block = data[start : start + _BLOCK + 2].astype(np.uint32)
        code = (block[:-2] << 16 | block[1:-1] << 8 | block[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> 20, minlength=BUCKETS)
    return counts / max(1.0, counts.sum())


@dataclass(frozen=True)
class Duel:
    """A linear model that separates ``first`` (positive margin) from ``second``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class LanguageModel:
    """``families`` maps each family to its learned languages; ``duels`` holds the models of the
    family step under the key ``""`` and those of each family under its name."""

    families: dict[str, tuple[str, ...]]
    duels: dict[str, list[Duel]]

    def _winner(self, step: str, classes: tuple[str, ...], shares: np.ndarray) -> tuple[str, float]:
        chance = {(c, d): 1.0 for c in classes for d in classes if c != d}
        for duel in self.duels.get(step, []):
            first = 1 / (1 + np.exp(-np.clip(shares @ duel.weights + duel.intercept, -30, 30)))
            chance[duel.first, duel.second], chance[duel.second, duel.first] = first, 1 - first
        wins = {c: sum(chance[c, d] for d in classes if d != c) for c in classes}
        best = max(sorted(wins), key=wins.get)
        return best, float(min((chance[best, d] for d in classes if d != best), default=1.0))

    def predict(self, text: str) -> tuple[str, float]:
        if not self.families:
            return UNDETERMINED, 0.0
        shares = trigram_shares(text)
        family, sure = self._winner("", tuple(sorted(self.families)), shares)
        language, surer = self._winner(family, self.families[family], shares)
        return language, sure * surer


def _family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def separate(first: np.ndarray, second: np.ndarray, ridge: float = 1e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine with squared hinge loss.

    Both sides weigh the same whatever their sizes. The features are scaled by their spread, then
    accelerated gradient steps minimise the loss. Where a side has no rows, neither is favoured.
    """
    if not len(first) or not len(second):
        return np.zeros(first.shape[1]), 0.0
    n, size = len(first) + len(second), first.shape[1]
    sign = np.r_[np.ones(len(first)), -np.ones(len(second))]
    weight = np.r_[np.full(len(first), 0.5 / len(first)), np.full(len(second), 0.5 / len(second))]
    # One matrix, the largest thing that a task holds, filled with some scaled features at a time.
    x, centre, spread = np.ones((n, size + 1)), np.empty(size, first.dtype), np.empty(size, first.dtype)
    for start in range(0, size, 256):
        some = slice(start, min(start + 256, size))
        part = np.vstack([first[:, some], second[:, some]])
        centre[some], spread[some] = part.mean(0), part.std(0) + 1e-4
        x[:, some] = (part - centre[some]) / spread[some] / np.sqrt(size)
    rate = 1 / (2 * weight @ np.einsum("ij,ij->i", x, x) + ridge)
    fit = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead + rate * (2 * (weight * sign * slack) @ x - ridge * ahead)
        fit, ahead = new, new + step / (step + 3) * (new - fit)
    weights = fit[:-1] / spread / np.sqrt(len(spread))
    return weights, float(fit[-1] - centre @ weights)


def _train(rows: DataFrame, steps: dict[str, tuple[str, tuple[str, ...]]]) -> dict[str, list[Duel]]:
    """Every one-versus-one model of every step, each trained in a task of its own on the sample."""
    duels = [(step, label, a, b) for step, (label, classes) in steps.items() for a, b in combinations(classes, 2)]
    if not duels:
        return {}
    sides = [F.when(F.col(label).isin(a, b), F.struct(F.lit(i).alias("duel"), (F.col(label) == a).alias("first"))) for i, (_, label, a, b) in enumerate(duels)]
    data = rows.select(F.explode(F.array_compact(F.array(*sides))).alias("side"), "shares").select("side.*", "shares")

    def train(group: pd.DataFrame) -> pd.DataFrame:
        x, first = np.stack(group["shares"]), group["first"].to_numpy(bool)
        weights, intercept = separate(x[first], x[~first])
        return pd.DataFrame({"duel": [group["duel"].iloc[0]], "weights": [weights], "intercept": [intercept]})

    found: dict[str, list[Duel]] = {step: [] for step in steps}
    for r in data.groupBy("duel").applyInPandas(train, "duel int, weights array<double>, intercept double").collect():
        step, _, a, b = duels[r["duel"]]
        found[step].append(Duel(a, b, np.array(r["weights"]), r["intercept"]))
    return found


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 500) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a text with a letter and a language.

    About ``per_language`` distinct texts of each language are used, chosen by a hash, so neither the
    size of the table nor copies add to the cost of training. Without any usable row the model answers ``und``.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    found = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n")).collect()}
    families: dict[str, tuple[str, ...]] = {}
    for language in sorted(found):
        families[_family_of(language)] = (*families.get(_family_of(language), ()), language)
    if len(found) < 2:
        return LanguageModel(families, {})
    share = F.create_map(*[F.lit(x) for language, n in found.items() for x in (language, min(1.0, per_language / n))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    @F.pandas_udf("array<float>")
    def shares(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([trigram_shares(x).astype(np.float32) for x in batch])

    of = F.create_map(*[F.lit(x) for family, members in families.items() for language in members for x in (language, family)])
    sample = usable.where(chosen).withColumn("content", F.xxhash64("text")).dropDuplicates(["lang", "content"]).select("lang", of[F.col("lang")].alias("family"), shares("text").alias("shares"))
    steps = {"": ("family", tuple(sorted(families)))} | {family: ("lang", members) for family, members in families.items()}
    return LanguageModel(families, _train(sample, steps))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter gets ``und`` and 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(x) if x else (UNDETERMINED, 0.0) for x in batch], columns=["lang", "score"])

    return predict(F.when(text.rlike(r"\p{L}"), text).otherwise(F.lit("")))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the rows that are kept from training: a fixed share by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    model = fit_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
