"""Near-duplicate documents by weighted word shingles.

Each document is the set of its five-word shingles, weighted by how often they occur. Darts are
thrown into the weighted region of every shingle and the earliest dart of each coordinate makes the
signature; two signatures agree in a coordinate with the chance of the documents' weighted Jaccard
similarity. Documents that share a band of coordinates meet, and the whole texts decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

SHINGLE = 5
#: Coordinates of a band, and bands: at similarity 0.8 a pair shares none with a chance of 1 in 100,000.
ROWS, BANDS = 5, 30
#: Ids that are sent to every task at most; they take about 16 bytes each there.
SENT_IDS = 2_000_000
#: Letters of scripts that put no space between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of lower-case words, ascending, and how often each occurs.

    A text of one to four words is one shingle; a text without a word has none. In scripts without
    spaces between words each letter counts as a word.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    words = text.encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE:
        hashes = np.pad(hashes, (0, SHINGLE - len(words)))
    runs = len(hashes) - SHINGLE + 1
    joined = np.zeros(runs, np.uint64)
    for i in range(SHINGLE):
        joined = _mix(joined + hashes[i : i + runs] + _ODD)
    elements, counts = np.unique(joined, return_counts=True)
    return elements, counts.astype(float)


def dart_signatures(sets: list[tuple[np.ndarray, np.ndarray]], size: int = ROWS * BANDS) -> np.ndarray:
    """A row for each non-empty weighted set: per coordinate, the earliest dart inside an element's weight.

    The weight axis of an element is cut at 0, 1, 2, 4 and so on, and each cut region gets darts at
    random times, as many as it is wide. Both depend on the element alone, so sets share their darts
    as far as their weights reach. A set is done once every coordinate has a dart.
    """
    element = np.concatenate([x for x, _ in sets])
    weight = np.concatenate([w for _, w in sets])
    of = np.repeat(np.arange(len(sets)), [len(x) for x, _ in sets])
    regions = []
    low, width, level = 0.0, 1.0, 0
    while len(inside := np.flatnonzero(weight > low)):
        n = len(inside)
        regions.append((_mix(_mix(element[inside]) + np.uint64(level + 1)), of[inside], np.full(n, low), np.full(n, width), weight[inside]))
        low, width, level = low + width, low + width, level + 1
    state, owner, low, width, top = map(np.concatenate, zip(*regions))
    cut = top < low + width  # darts of these regions can land above the weight
    pace = size * width
    time = -np.log1p(-_unit(state)) / pace
    limit = (np.log(size) + 2) / np.bincount(of, weight, len(sets))
    signature, filled = np.zeros(len(sets) * size, np.uint64), np.zeros(len(sets) * size, bool)
    while not filled.all():
        times, darts, cells = [], [], []
        live = np.flatnonzero(time < limit[owner])
        while len(live):
            now, at, whose = state[live], time[live], owner[live]
            dart = _mix(now ^ np.uint64(0xD1B54A32D192ED03))
            cell = whose * size + (dart % np.uint64(size)).astype(np.int64)
            missed = np.flatnonzero(cut[live])
            if len(missed):
                edge = live[missed]
                missed = missed[low[edge] + width[edge] * _unit(_mix(dart[missed] + _ODD)) >= top[edge]]
            times.append(np.delete(at, missed))
            darts.append(np.delete(dart, missed))
            cells.append(np.delete(cell, missed))
            now = state[live] = _mix(now + _ODD)
            at = time[live] = at - np.log1p(-_unit(now)) / pace[live]
            live = live[at < limit[whose]]
        if darts:
            cell, dart = np.concatenate(cells), np.concatenate(darts)
            fresh = np.flatnonzero(~filled[cell])
            latest = fresh[np.argsort(-np.concatenate(times)[fresh])]
            signature[cell[latest]] = dart[latest]  # the earliest comes last
            filled[cell] = True
        limit = np.where(filled.reshape(-1, size).all(1), limit, 2 * limit)
    return signature.reshape(-1, size)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One number for each band of each signature."""
    rows = signatures.reshape(len(signatures), -1, ROWS)
    keys = np.tile(np.arange(rows.shape[1], dtype=np.uint64), (len(rows), 1))
    for i in range(ROWS):
        keys = _mix(keys + rows[:, :, i] + _ODD)
    return keys.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two shingle sets; two empty ones are equal."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][i], b[1][j]).sum())
    total = float(a[1].sum() + b[1].sum()) - common
    return common / total if total else 1.0


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, a digest that equal shingle sets share, and the band keys, of ``docs`` (doc_id, text)."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                sets = [shingles(text) for text in part.column(1).to_pylist()]
                digests = [xxhash.xxh3_128_digest(x.tobytes() + w.tobytes()) for x, w in sets]
                filled = [s for s in sets if len(s[0])]
                keys = iter(band_keys(dart_signatures(filled)) if filled else ())
                bands = [next(keys) if len(x) else [] for x, _ in sets]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], schema=schema)

    return docs.mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def of_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids``, one for each id.

    Up to ``SENT_IDS`` ids go to every task, so that the other texts are never shuffled; more ids are joined.
    """
    ids = ids.select("doc_id").distinct().checkpoint()
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def similar_pairs(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) whose whole texts in ``docs`` (doc_id, text) are similar enough."""
    texts = of_ids(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))).checkpoint()
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple] = {}
        for batch in batches:
            a, b, text_a, text_b = (column.to_pylist() for column in batch.columns)
            kept = []
            for i in range(len(a)):
                if len(known) > 64:
                    known.clear()
                for key, text in ((a[i], text_a[i]), (b[i], text_b[i])):
                    if key not in known:
                        known[key] = shingles(text)
                kept.append(similarity(known[a[i]], known[b[i]]) >= threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(kept)), batch.column(1).filter(pa.array(kept))], schema=schema)

    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) reaches, as (id, root).

    Every round takes the smallest root among the neighbours and then that root's own root, until
    nothing changes; so even long chains need few rounds.
    """
    ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = ways.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")).checkpoint()
    while True:
        near = ways.join(roots, ways["b"] == roots["id"]).groupBy("a").agg(F.min("root").alias("near"))
        hooked = roots.join(near, roots["id"] == near["a"]).select("id", F.col("root").alias("old"), F.least("root", "near").alias("up"))
        above = roots.select(F.col("id").alias("up"), F.col("root").alias("top"))
        new = hooked.join(above, "up").select("id", "old", F.least("up", "top").alias("root")).checkpoint()
        roots = new.select("id", "root")
        if new.where("old <> root").isEmpty():
            return roots


def _tokens(text: str | None) -> np.ndarray:
    """One number for each occurrence of each shingle, so that weighted similarity becomes that of plain sets."""
    elements, counts = shingles(text)
    counts = counts.astype(int)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return _mix(np.repeat(elements, counts) + nth.astype(np.uint64) * _ODD)


def common_tokens(texts: DataFrame, most: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent tokens of ``texts`` (doc_id, text), ascending, and about how often they occur."""
    schema = pa.schema([("token", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(tokens[n > 1].view(np.int64)), pa.array(n[n > 1])], schema=schema)

        for batch in batches:
            for text in batch.column(1):
                held.append(_tokens(text.as_py()))
                size += len(held[-1])
                if size > 2_000_000:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    counts = texts.select("doc_id", "text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "token").limit(most).toPandas()
    tokens, n = found["token"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(tokens)
    return tokens[order], n[order]


def possible_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Every pair (a, b) of ``texts`` (doc_id, text, root) with different roots that can be similar enough.

    Two sets that overlap in k tokens or more share one among the first of each, all but k - 1, in any
    common order. Rare tokens come first here, so a passage that many documents share makes no pair
    unless it is long enough to make them similar.
    """
    common, often = common_tokens(texts)
    schema = pa.schema([("token", pa.int64()), ("id", pa.int64()), ("root", pa.int64()), ("place", pa.int32()), ("size", pa.int32())])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, root in zip(*(column.to_pylist() for column in batch.columns)):
                tokens = _tokens(text)
                n = np.zeros(len(tokens), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
                    n = np.where(common[at] == tokens, often[at], 0)
                size = len(tokens)
                tokens = tokens[np.lexsort((tokens, n))][: size - int(np.ceil(threshold * size - 1e-6)) + 1]
                k = len(tokens)
                columns = [tokens.view(np.int64), np.full(k, doc_id), np.full(k, root), np.arange(k, dtype=np.int32), np.full(k, size, np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    rows = texts.select("doc_id", "text", "root").mapInArrow(first, "token long, id long, root long, place int, size int").checkpoint()
    a, b = rows.alias("a"), rows.alias("b")
    overlap = F.ceil((F.col("a.size") + F.col("b.size")) * (threshold / (1 + threshold)) - 1e-6)
    fits = (F.col("a.place") + overlap <= F.col("a.size")) & (F.col("b.place") + overlap <= F.col("b.size"))
    met = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.root") != F.col("b.root")) & fits)
    return met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """doc_id, class_id and kept for every row: classes of documents linked by near-equal texts.

    A class takes the smallest id in it as its own, and that document stays. Texts with the same
    shingles, all texts without a word among them, are one class; a null text counts as empty. Rows
    that share an id share their result. An empty table gives an empty result.

    Equal shingle sets are represented once. In every band the members are compared with the one
    that has most company over all bands, which is the likely origin of a group of edited copies, and
    then again, where they are still apart, with another member. That joins most groups of n with about
    n comparisons. Documents whose bands then still hold several classes are searched for every pair
    that can be similar enough, and those pairs are compared until they are linked or none is left.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = signatures(docs).checkpoint()
    sets = signed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    members = sets.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowd = members.join(shared, "band").checkpoint()
    company = crowd.groupBy("id").agg(F.sum("n").alias("company"))
    centres = crowd.join(company, "id").groupBy("band").agg(F.max(F.struct("company", "id")).alias("centre"))
    pairs = crowd.join(centres, "band").select(F.col("id").alias("a"), F.col("centre.id").alias("b")).where("a <> b").distinct()
    links = similar_pairs(pairs, docs, threshold).checkpoint()
    roots = components(links)

    # A band of two is settled by its one comparison.
    placed = crowd.where("n > 2").join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    other = F.min(F.struct(F.xxhash64("id", "band").alias("order"), "id", "root")).alias("other")
    others = placed.groupBy("band").agg(other, F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = placed.join(others, "band").select("id", "root", "other").checkpoint()
    crowded = apart.select(F.col("id").alias("doc_id"), "root").distinct()
    texts = of_ids(docs, crowded).join(crowded, "doc_id").checkpoint()

    def between(links: DataFrame) -> DataFrame:
        """The new links join whole classes, so only the roots of those are followed further."""
        for end in ("a", "b"):
            known = crowded.select(F.col("doc_id").alias(end), "root")
            links = links.join(known, end).withColumn(end, F.col("root")).drop("root")
        return links.select("a", "b").distinct()

    again = apart.where(F.col("root") != F.col("other.root")).select(F.col("id").alias("a"), F.col("other.id").alias("b"))
    late = between(similar_pairs(again.distinct().join(pairs, ["a", "b"], "left_anti"), texts, threshold)).checkpoint()
    tops = components(late).select(F.col("id").alias("root"), F.col("root").alias("top"))
    joined = texts.join(tops, "root", "left").select("doc_id", "text", F.coalesce("top", "root").alias("root"))
    left, most = possible_pairs(joined, threshold).checkpoint(), 4
    while not left.isEmpty():
        # Few comparisons for each document at first: their links settle most of the other pairs.
        ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("a", "b"), "b"))).checkpoint()
        late = late.unionByName(between(similar_pairs(ranked.where(F.col("rank") <= most).select("a", "b"), texts, threshold))).checkpoint()
        tops = components(late).select(F.col("id").alias("root"), F.col("root").alias("top"))
        now = crowded.join(tops, "root", "left").select("doc_id", F.coalesce("top", "root").alias("top"))
        left = ranked.where(F.col("rank") > most).join(now.select(F.col("doc_id").alias("a"), F.col("top").alias("top_a")), "a")
        left = left.join(now.select(F.col("doc_id").alias("b"), F.col("top").alias("top_b")), "b").where("top_a <> top_b").select("a", "b").checkpoint()
        most *= 8

    found = signed.select("doc_id", "digest").join(sets.select("digest", "id"), "digest").join(roots, "id", "left")
    found = found.withColumn("root", F.coalesce("root", "id")).join(tops, "root", "left")
    class_id = F.coalesce("top", "root")
    return found.select("doc_id", class_id.alias("class_id"), F.col("doc_id").eqNullSafe(class_id).alias("kept"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
