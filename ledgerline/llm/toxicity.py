"""Toxic passages as segments of maximal score.

Every word scores by how much more often its stem stands in toxic documents than in clean ones:
log-odds under a Dirichlet prior that follows the whole corpus. A linear scan finds all maximal
segments, and the law of extreme values turns the best one into a chance that a clean text of the
same length would hold it. That evidence is scaled to a probability on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.language import held_out

#: A word is known by its first letters: the long stem where that was seen, else the short one. Words
#: that are shorter than a stem carry an end mark, so a word and its derivations score apart.
SHORT, LONG = 6, 8
#: What each word costs a segment, so that only clusters of telling words score.
DRIFT = 1.0
_WORD = re.compile(r"[^\W\d_]+")


class _Weights(dict):
    """Score of each word, worked out once from its stems."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> float:
        marked = f"{word}."
        found = self.stems.get(marked[:LONG], self.stems.get(marked[:SHORT], 0.0)) - DRIFT
        if len(self) < 500_000:
            self[word] = found
        return found


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in order of place.

    Ruzzo and Tompa's scan: each candidate is joined with the latest earlier one that starts lower
    and ends lower, until none is left. Every candidate remembers the latest earlier one that starts
    lower, so the ones between are passed over and the scan takes linear time.
    """
    total, found, lower = 0.0, [], []  # (start, end, sum before start, sum at end), place of the lower start
    for i, score in enumerate(scores):
        low, total = total, total + score
        if score <= 0:
            continue
        start, left, j = i, low, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = lower[j]
            if j < 0 or found[j][3] >= total:
                break
            start, left, before = found[j][0], found[j][2], lower[j]
            del found[j:], lower[j:]
            j = before
        found.append((start, i + 1, left, total))
        lower.append(j)
    return [(start, end, high - low) for start, end, low, high in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the stems, the scale of the extreme-value law, and the scaling to a probability."""

    stems: dict[str, float]
    scale: float = 1.0
    offset: float = -3.0
    slope: float = 0.0

    def excess(self, words: int, score: float) -> float:
        """How far a segment's score lies above the best one that chance gives a clean text so long."""
        return max(0.0, score - float(np.log1p(self.scale * words)))

    def probability(self, excess: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * excess, -30, 30))))


def _segments(text: str, weights: _Weights) -> tuple[int, list[tuple[int, int, float, float]]]:
    """Number of words, and the maximal segments as (start, end, score, new evidence).

    Every occurrence of a word scores. As new evidence the nth occurrence inside segments counts 1/n,
    and the best run of a segment stands for it, so that a repeated word doesn't decide alone.
    """
    words = _WORD.findall(text.lower())
    scores = list(map(weights.__getitem__, words))
    if not scores or max(scores) <= 0:
        return len(words), []
    seen: Counter[str] = Counter()
    found = []
    for start, end, score in maximal_segments(scores):
        run = best = 0.0
        for word, x in zip(words[start:end], scores[start:end]):
            if x > 0:
                seen[word] += 1
                x = (x + DRIFT) / seen[word] - DRIFT
            run = max(0.0, run + x)
            best = max(best, run)
        found.append((start, end, score, best))
    return len(words), found


def _scores(text: Column, stems: dict[str, float]) -> Column:
    @F.pandas_udf("words long, segments array<double>, fresh array<double>")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = _Weights(stems)
        for batch in batches:
            found = [_segments(x, weights) for x in batch]
            yield pd.DataFrame([(n, [s[2] for s in segments], [s[3] for s in segments]) for n, segments in found], columns=["words", "segments", "fresh"])

    return scores(text)


def _scaling(excess: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve, with a small ridge so that separable labels stay finite."""
    x = np.column_stack([np.ones_like(excess), excess])
    fit, ridge = np.array([np.log((toxic.mean() + 1e-3) / (1.001 - toxic.mean())), 0.0]), np.diag([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (toxic - p) - ridge @ fit)
        fit = fit + np.clip(step, -2, 2)
    return float(fit[0]), float(max(0.0, fit[1]))


def stem_odds(rows: DataFrame, prior_rows: float, least_rows: int, most_stems: int) -> dict[str, float]:
    """Log-odds of each stem between the toxic and the clean rows of ``rows`` (text, toxic).

    A stem counts once a text. The prior of a short stem is the corpus, that of a long stem is its
    short one. The ``most_stems`` most frequent stems found in ``least_rows`` texts or more are kept.
    """
    words = F.transform(F.array_distinct(F.split("text", r"[^\p{L}]+")), lambda w: F.concat(w, F.lit(".")))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(F.substring(w, 1, SHORT), F.substring(w, 1, LONG)))))
    counts = rows.select("toxic", F.explode(stems).alias("stem")).groupBy("stem")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where(F.col("n") >= least_rows)
    found = {r["stem"]: (r["toxic"], r["n"]) for r in counts.orderBy(F.desc("n"), "stem").limit(most_stems).collect()}
    size = rows.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not size["toxic"] or size["toxic"] == size["n"]:
        return {}
    overall = size["toxic"] / size["n"]

    def share(stem: str) -> float:
        prior = share(stem[:SHORT]) if len(stem) > SHORT and stem[:SHORT] in found else overall
        toxic, n = found[stem]
        return (toxic + prior_rows * prior) / (n + prior_rows)

    odds = {stem: float(np.log(p / (1 - p)) - np.log(overall / (1 - overall))) for stem in found for p in (share(stem),)}
    # Neutral stems matter only where they overrule a telling short stem.
    return {stem: x for stem, x in odds.items() if x > DRIFT or odds.get(stem[:SHORT], 0.0) > DRIFT}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, prior_rows: float = 5, least_rows: int = 3, most_stems: int = 300_000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic: 0 or 1).

    About ``most_rows`` labels are used, chosen by a hash of the id; so many small rows can be sent
    to every task, and no text is shuffled. Null labels and texts are left out. Without labels of
    both kinds every score is low.
    """
    labels = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    share = min(1.0, most_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col("doc_id").alias("id"), F.lower("text").alias("text")).where("text IS NOT NULL")
    rows = rows.join(F.broadcast(chosen), "id").select("text", "toxic")
    stems = stem_odds(rows, prior_rows, least_rows, most_stems)
    if not stems:
        return ToxicityModel({})
    sample = rows.select("toxic", _scores(F.col("text"), stems).alias("s")).select("toxic", "s.*").toPandas()
    best = np.array([max(s, default=0.0) for s in sample["segments"]])
    words, toxic = sample["words"].to_numpy(float), sample["toxic"].to_numpy(float)
    # Over clean texts, scale * words * exp(-best) has the mean 1 under the extreme-value law.
    model = ToxicityModel(stems, 1 / max(1.0, float(np.mean((words * np.exp(-best))[toxic == 0]))))
    excess = np.array([sum(model.excess(n, s) for s in segments) for n, segments in zip(words, sample["fresh"])])
    return ToxicityModel(stems, model.scale, *_scaling(excess, toxic))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages`` (start, end in characters, score) for each text.

    The passages are the segments that score above chance, and the text's score rests on the sum of their new evidence.
    A null text counts as empty, which has no passage and the score of a text without evidence.
    """

    @F.pandas_udf("score double, passages array<struct<start: int, end: int, score: double>>")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = _Weights(model.stems)
        for batch in batches:
            rows = []
            for x in batch:
                words, segments = _segments(x, weights)
                telling = [(a, b, e) for a, b, s, _ in segments if (e := model.excess(words, s)) > 0]
                evidence = sum(model.excess(words, fresh) for _, _, _, fresh in segments)
                spans = [m.span() for m in _WORD.finditer(x.lower())] if telling else []
                passages = [{"start": spans[a][0], "end": spans[b - 1][1], "score": e} for a, b, e in telling]
                rows.append((model.probability(evidence), passages))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return toxicity(F.coalesce(text, F.lit("")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out quarter of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 4, 2))
    model = fit_toxicity_model(docs.where(~F.col("held_out")), labels)
    found = docs.select("doc_id", "held_out", toxicity_of(F.col("text"), model).alias("t"))
    passages = F.size("t.passages").cast("long").alias("n_passages")
    return found.select("doc_id", "held_out", F.col("t.score").alias("score"), (F.col("t.score") >= 0.3).cast("int").alias("predicted"), passages)
