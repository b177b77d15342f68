"""Best-fit packing, hard negatives, whitening, tokens and segments on small made-up rows, against brute force."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import bestfit, negatives, packing, pieces, tokens, toxicity, whitening

ODD_TEXTS = [
    None, "", " ", "a  b", "a\n b \n", "<|endoftext|> is said", "x<|startoftext|>y z", "▁ \x00 日本語 🙂", "\x1c a\x1cb \x85c　 d",
    "ΟΔΟΣ Σ ß İstanbul é", "a\r\n\r\nb   c", "don't WON'T 12345 a1b2!!!??", "x" * 5_000, "word " * 3_000, "word " * 3_000,
]
ODD_VECTORS = [None, [], [None, 1.0, 2.0], [float("nan"), 1.0, 2.0], [float("inf"), 1.0, 2.0], [1.0]]


def fewest_by_trial(lengths, size):
    """The least number of sequences that hold all lengths, by trying every way."""
    best = len(lengths)

    def place(i, room):
        nonlocal best
        if len(room) >= best:
            return
        if i == len(lengths):
            best = len(room)
            return
        for j in range(len(room)):
            if room[j] >= lengths[i]:
                place(i + 1, [r - lengths[i] * (k == j) for k, r in enumerate(room)])
        place(i + 1, [*room, size - lengths[i]])

    place(0, [])
    return best


def test_the_bound_is_never_above_the_best_packing_and_best_fit_never_below_it():
    rng, met = random.Random(3), 0
    for _ in range(150):
        lengths = np.array([rng.randint(1, 20) for _ in range(rng.randint(1, 8))])
        bound, best = bestfit.fewest(np.bincount(lengths, minlength=21), 20), fewest_by_trial(lengths.tolist(), 20)
        sequence, offset, room = bestfit.best_fit_decreasing(lengths, 20)
        assert bound <= best <= len(room)
        met += bound == best
        assert all(sum(lengths[sequence == s]) == 20 - r for s, r in enumerate(room))
    assert met > 130


@pytest.mark.parametrize("path", [bestfit.default_tokenizer(), packing.default_tokenizer()])
def test_tokens_are_those_of_the_tokenizer_file(path):
    described, own = Tokenizer.from_file(path), tokens.TokenIds(path)
    for text in filter(None, ODD_TEXTS):
        assert np.frombuffer(own.ids(text), "<u4").tolist() == described.encode(text, add_special_tokens=False).ids


def test_best_fit_packs_every_token_once_and_exchanges_between_partitions(spark):
    texts = ODD_TEXTS + [f"{'some words ' * (i % 37)}" for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, offset string, open int").repartition(8)
    cut = bestfit.token_pieces(docs, bestfit.default_tokenizer(), size=64)
    found = bestfit.pack_best_fit(cut, 64).toPandas()
    tokenizer = Tokenizer.from_file(bestfit.default_tokenizer())
    for doc_id, rows in found.sort_values(["doc_id", "piece"]).groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert rows.start.tolist() == [0, *rows.length.cumsum()[:-1]] and (rows.length[1:] == 64).all()
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()
    assert found.groupby("sequence_id").length.sum().max() <= 64
    assert found.sequence_id.nunique() <= bestfit.fewest(np.bincount(found.length, minlength=65), 64) + 1
    assert bestfit.pack_best_fit(cut.limit(0), 64).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for size, bits in ((2, 3), (3, 2)):
        cells = np.array([*product(range(1 << bits), repeat=size)])
        keys = [k.tobytes() for k in negatives.hilbert_keys(cells, bits)]
        steps = np.diff(cells[sorted(range(len(cells)), key=keys.__getitem__)], axis=0)
        assert (np.abs(steps).sum(axis=1) == 1).all()


def test_hard_negatives_equal_a_search_over_all_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(negatives, "BUNDLE_ROWS", 100)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 3))  # clusters, so that most blocks lie out of reach; few steps, so that scores tie
    vectors = np.floor(4 * (centres[rng.integers(0, 6, 400)] + rng.normal(scale=0.3, size=(400, 3)))).astype(int)
    labels = rng.integers(0, 3, 400)
    rows = [(i, int(n), [x / 4 for x in v.tolist()], 1) for i, (n, v) in enumerate(zip(labels, vectors))]
    odd = [(1000 + i, 1, v, 1) for i, v in enumerate(ODD_VECTORS)] + [(None, 1, [1.0, 1.0, 1.0], 1), (2000, None, [1.0, 1.0, 1.0], 1)]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>, anchor int")
    found = negatives.hard_negatives(table, F.col("id") % 20 == 0, scale=4).collect()
    expected = set()
    for a in range(0, 400, 20):
        scores = vectors @ vectors[a]
        order = np.lexsort((np.arange(400), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            within = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected |= {(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(within[:3], 1)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0


def test_whitening_finds_repeated_missing_and_odd_directions(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4)) @ np.diag([3.0, 2.0, 2.0, 0.0]) + 1e6  # one direction without variance
    table = spark.createDataFrame([(v.tolist(),) for v in x] + [(v,) for v in ODD_VECTORS], "vector array<double>").repartition(3)
    model = whitening.fit_whitening(table)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:3]
    assert model.count == 300 and np.allclose(model.deviations**2, values) and np.allclose(model.explained, values / values.sum())
    assert model.identity_error < 1e-6
    found = [r[0] for r in table.select(whitening.whiten(F.col("vector"), model)).collect()]
    assert sum(v is None for v in found) == len(ODD_VECTORS)
    assert np.allclose(np.cov(np.array([v for v in found if v]).T, bias=True), np.eye(3), atol=1e-6)
    same = whitening.fit_whitening(spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>"))
    assert same.count == 3 and len(same.deviations) == 0
    assert whitening.fit_whitening(table.limit(0)) is None


def test_equal_variances_in_every_direction_are_all_found():
    x = np.linalg.qr(np.random.default_rng(1).normal(size=(50, 6)))[0]
    right, found = whitening.bidiagonal(lambda w: (x.T @ (x @ w), float((x @ w) @ (x @ w))), 6, np.sqrt(6))
    assert np.allclose(right @ found.T @ found @ right.T, np.eye(6))


def test_toxic_segments_equal_brute_force_and_take_linear_time():
    def best_first(scores, start, end):
        sums = [(sum(scores[i:j]), i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
        most, i, j = max(sums, default=(0, 0, 0))
        return [*best_first(scores, start, i), (i, j), *best_first(scores, j, end)] if most > 0 else []

    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-3, -2, -1, 1, 2, 4]) + rng.random() / 1000 for _ in range(rng.randint(0, 12))]
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == best_first(scores, 0, len(scores))
    assert len(toxicity.maximal_segments([1.0, -2.0] * 100_000)) == 100_000


def test_pieces_are_never_more_than_the_model_s_own(spark, sf0001):
    from sentencepiece import SentencePieceProcessor

    own, codec = SentencePieceProcessor(model_file=pieces.default_model()), pieces.PieceCodec(pieces.default_model())
    texts = [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    encoded = [codec.encode(t) for t in texts]
    assert [codec.decode(ids) for ids in encoded] == texts
    assert all(len(ids) // 4 <= len(own.encode(t)) for ids, t in zip(encoded, texts))


def test_pipeline_keeps_documents_without_id_and_drops_copies_that_share_one(spark):
    texts = ["first text of its own " * 9, "another one that differs " * 9]
    docs = spark.createDataFrame([(None, texts[0]), (7, texts[1]), (7, texts[1]), (7, texts[1])], "doc_id long, text string")
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        assert sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, "").collect()) == [(0, texts[0]), (7, texts[1])]
