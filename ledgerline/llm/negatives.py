"""Hard negatives: for an anchor and each of its nearest rows of the same label, rows of other labels
that are almost as near.

The vectors are written once as Parquet blocks in the order of a Hilbert curve through their space, so
that a block holds neighbours. Each block carries the least and the greatest entry of every dimension.
Interval arithmetic on these zone maps bounds the scores that a block can hold for an anchor, and only
blocks whose bounds reach one of the anchor's score windows are read for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.whitening import complete, sums_of
from ledgerline.session import RunFolders

BLOCK_ROWS = 512
#: Anchors are searched for in groups, each against bundles of blocks; a task holds one group and one block.
GROUP_ROWS, BUNDLE_ROWS, MOST_BUNDLES = 1024, 8192, 4096

_BLOCK = ("block long, bundle int, anchor long, id long, label long, windows array<double>, "
          "one binary, two binary, three binary, low binary, high binary")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (numbers below 2**bits) on a Hilbert curve, as big-endian bytes."""
    x = np.ascontiguousarray(cells.T, dtype=np.uint8)
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of every level of the curve
        below = (1 << bit) - 1
        for axis in x:
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ axis) & below).astype(np.uint8)
            axis ^= swapped
            x[0] ^= np.where(upper, below, swapped).astype(np.uint8)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= turned
    planes = [x >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _on_curve(rows: DataFrame, size: int, count: int) -> DataFrame:
    """``rows`` with ``place``, their key on a curve whose cells are quarters of each dimension."""
    sums = sums_of(rows.select("vector"), lambda b: np.r_[(m := _matrix(b.column(0)).astype(float)).sum(axis=0), (m * m).sum(axis=0)], 2 * size)
    mean = sums[:size] / count
    step = 0.67 * np.sqrt(np.maximum(sums[size:] / count - mean**2, 0))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("vector")) - mean
                keys = hilbert_keys((v > -step).astype(np.uint8) + (v > 0) + (v > step), 2)
                yield batch.append_column("place", pa.array([k.tobytes() for k in keys], pa.binary()))

    return rows.mapInArrow(key, "id long, label long, vector array<int>, is_anchor boolean, place binary")


def _blocks(rows: DataFrame, bundles: int, positives: int) -> DataFrame:
    """Blocks in curve order with their zone maps, and the anchors in them, as rows of one table.

    A block's own rows already give its anchors a score that their nearest rows must reach.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, made = TaskContext.get().partitionId(), 0
        waiting: list[pa.RecordBatch] = []

        def block(table: pa.Table) -> pa.RecordBatch:
            nonlocal made
            number = (bundle << 32) + made
            made += 1
            table = table.sort_by("id")
            ids, labels, is_anchor = (table.column(c).to_numpy() for c in ("id", "label", "is_anchor"))
            vectors = _matrix(table.column("vector").combine_chunks())
            rows = [(number, bundle, None, None, None, None, vectors.astype("<i4").tobytes(), ids.astype("<i8").tobytes(), labels.astype("<i8").tobytes(),
                     vectors.min(axis=0).astype("<i4").tobytes(), vectors.max(axis=0).astype("<i4").tobytes())]
            chosen = np.flatnonzero(is_anchor)
            scores = vectors[chosen].astype(float) @ vectors.T.astype(float)
            scores[(labels[chosen, None] != labels) | (ids[chosen, None] == ids)] = -np.inf
            reached = np.sort(scores, axis=1)[:, -positives] if len(ids) >= positives else np.full(len(chosen), -np.inf)
            for i, floor in zip(chosen.tolist(), reached.tolist()):
                one = vectors[i].astype("<i4").tobytes()
                rows.append((number, bundle, number * BLOCK_ROWS + i, int(ids[i]), int(labels[i]), [100 * floor, np.inf], one, None, None, None, None))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            waiting.append(batch)
            table = pa.Table.from_batches(waiting)
            whole = len(table) - len(table) % BLOCK_ROWS
            for start in range(0, whole, BLOCK_ROWS):
                yield block(table.slice(start, BLOCK_ROWS))
            waiting = table.slice(whole).to_batches()
        if waiting:
            yield block(pa.Table.from_batches(waiting))

    binary = pa.binary()
    schema = pa.schema([("block", pa.int64()), ("bundle", pa.int32()), ("anchor", pa.int64()), ("id", pa.int64()), ("label", pa.int64()),
                        ("windows", pa.list_(pa.float64())), *[(n, binary) for n in ("one", "two", "three", "low", "high")]])
    ordered = rows.repartitionByRange(bundles, "place", "id").sortWithinPartitions("place", "id").drop("place")
    return ordered.mapInArrow(pack, _BLOCK)


class _Anchors:
    """A group of anchors: their vectors, and for each the score windows (times 100) that it looks into."""

    def __init__(self, rows: list[dict]):
        self.group, self.keys = rows[0]["group"], np.array([r["key"] for r in rows])
        self.ids, self.labels = np.array([r["id"] for r in rows]), np.array([r["label"] for r in rows])
        self.vectors = np.stack([np.frombuffer(r["one"], "<i4") for r in rows]).astype(float)
        most = max(len(r["windows"]) for r in rows)
        self.windows = np.array([r["windows"] + [np.inf, -np.inf] * ((most - len(r["windows"])) // 2) for r in rows]).reshape(len(rows), -1, 2)


def _meet(anchors: DataFrame, blocks: DataFrame, tasks: int, visit: Callable[[_Anchors, Iterator[dict]], Iterator[tuple]], columns: list[str]) -> DataFrame:
    """Rows that ``visit`` makes of each group of anchors and the blocks of one bundle, a block at a time."""
    nothing = F.lit(None)
    first = anchors.select("group", "bundle", F.lit(0).alias("turn"), F.col("anchor").alias("key"), "id", "label", "one",
                           nothing.cast("binary").alias("two"), nothing.cast("binary").alias("three"), "windows")
    then = blocks.select("group", "bundle", F.lit(1).alias("turn"), F.col("block").alias("key"), nothing.cast("long").alias("id"), nothing.cast("long").alias("label"),
                         "one", "two", "three", nothing.cast("array<double>").alias("windows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 64) for row in batch.slice(start, 64).to_pylist())
        row = next(rows, None)
        while row is not None:
            pair, members = (row["group"], row["bundle"]), []
            while row is not None and (row["group"], row["bundle"]) == pair and not row["turn"]:
                members.append(row)
                row = next(rows, None)

            def others() -> Iterator[dict]:
                nonlocal row
                while row is not None and (row["group"], row["bundle"]) == pair:
                    yield row
                    row = next(rows, None)

            left = others()
            found = [*visit(_Anchors(members), left)] if members else []
            for _ in left:  # blocks that no anchor looks into
                pass
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], columns)

    dealt = first.unionByName(then).repartitionById(tasks, F.pmod(F.col("group") * 7919 + F.col("bundle"), F.lit(tasks)).cast("int"))
    return dealt.sortWithinPartitions("group", "bundle", "turn", "key").mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _reached(same_label: bool) -> Callable[[_Anchors, Iterator[dict]], Iterator[tuple]]:
    """Blocks whose zone map allows a score inside a window of any of the anchors."""

    def visit(anchors: _Anchors, zones: Iterator[dict]) -> Iterator[tuple]:
        up, down = np.maximum(anchors.vectors, 0), np.minimum(anchors.vectors, 0)
        for zone in zones:
            low, high = (np.frombuffer(zone[c], "<i4").astype(float) for c in ("one", "two"))
            labels = np.unique(np.frombuffer(zone["three"], "<i8"))
            least, most = 100 * (up @ low + down @ high), 100 * (up @ high + down @ low)
            fits = np.isin(anchors.labels, labels) if same_label else (len(labels) > 1) | (anchors.labels != labels[0])
            inside = (most[:, None] >= anchors.windows[:, :, 0]) & (least[:, None] <= anchors.windows[:, :, 1])
            if (inside.any(axis=1) & fits).any():
                yield anchors.group, zone["key"]

    return visit


def _best(same_label: bool, take: int) -> Callable[[_Anchors, Iterator[dict]], Iterator[tuple]]:
    """The best ``take`` rows in every window of every anchor: highest score first, then smallest id."""

    def visit(anchors: _Anchors, blocks: Iterator[dict]) -> Iterator[tuple]:
        shape = (*anchors.windows.shape[:2], take)
        best, whose = np.full(shape, -np.inf), np.zeros(shape, np.int64)
        for block in blocks:
            ids, labels = np.frombuffer(block["two"], "<i8"), np.frombuffer(block["three"], "<i8")
            vectors = np.frombuffer(block["one"], "<i4").reshape(len(ids), -1).astype(float)
            scores = anchors.vectors @ vectors.T
            allowed = (anchors.labels[:, None] == labels) & (anchors.ids[:, None] != ids) if same_label else anchors.labels[:, None] != labels
            scores[~allowed] = -np.inf
            for w in range(shape[1]):
                low, high = anchors.windows[:, w, 0, None], anchors.windows[:, w, 1, None]
                inside = np.where((100 * scores >= low) & (100 * scores <= high), scores, -np.inf)
                top = inside.max(axis=1)
                better = np.flatnonzero((top > -np.inf) & (top >= best[:, w, -1]))
                inside = inside[better]
                for _ in range(min(take, len(ids))):
                    place = inside.argmax(axis=1)  # of equal scores the first, for ids ascend
                    score = inside[np.arange(len(better)), place]
                    inside[np.arange(len(better)), place] = -np.inf
                    all_scores = np.c_[best[better, w], score]
                    all_ids = np.c_[whose[better, w], np.where(score > -np.inf, ids[place], 0)]
                    order = np.lexsort((all_ids, -all_scores), axis=1)[:, :take]
                    best[better, w] = np.take_along_axis(all_scores, order, axis=1)
                    whose[better, w] = np.take_along_axis(all_ids, order, axis=1)
        for a, w, k in np.argwhere(best > -np.inf).tolist():
            yield int(anchors.keys[a]), w, int(best[a, w, k]), int(whose[a, w, k])

    return visit


def _search(anchors: DataFrame, blocks: DataFrame, groups: int, bundles: int, same_label: bool, take: int) -> DataFrame:
    """anchor, place of the window, score, found_id and rank of the best rows in every window."""
    tasks = groups * bundles
    everywhere = anchors.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))
    group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    zones = blocks.select("block", "bundle", F.col("low").alias("one"), F.col("high").alias("two"), "three", group)
    reached = _meet(everywhere, zones, tasks, _reached(same_label), ["group", "block"])
    needed = blocks.select("block", "bundle", "one", "two", "three").join(reached, "block")
    where = needed.select("group", "bundle").distinct()
    found = _meet(anchors.join(where, "group"), needed, tasks, _best(same_label, take), ["anchor", "place", "score", "found_id"])
    ranked = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= take)


FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    rows: DataFrame, is_anchor: Column, id: str = "id", label: str = "label", vector: str = "vector",
    positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same label, the ``negatives``
    nearest rows of other labels whose score is within ``percent`` of the positive's score.

    A score is the inner product of vectors in whole steps of 1/``scale``; among equal scores the
    smaller id comes first. Every row is a candidate, whatever its distance on the curve. Rows with a
    null id or label, or a vector that has no entries, null or non-finite ones, or not the commonest
    length, take no part. Rows with the anchor's own id are not its positives; repeated rows each
    count. An empty table, or one without anchors, gives an empty result.
    """
    spark = rows.sparkSession
    steps = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * scale).cast("int"))
    usable = F.col(id).isNotNull() & F.col(label).isNotNull() & complete(F.col(vector))
    rows = rows.where(usable).select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), steps.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"))
    common = sizes.orderBy(F.desc("rows"), F.desc("size")).first()
    if common is None or not common["anchors"]:
        return spark.createDataFrame([], FOUND)
    folders = RunFolders(spark, "negatives")
    bundles = min(MOST_BUNDLES, -(-common["rows"] // BUNDLE_ROWS))
    groups = -(-common["anchors"] // GROUP_ROWS)

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(folders.output(name))
        return spark.read.parquet(folders.output(name))

    curve = _on_curve(rows.where(F.size("vector") == common["size"]), common["size"], common["rows"])
    table = written(_blocks(curve, bundles, positives), "blocks")
    blocks = table.where("anchor is null")
    anchors = table.where("anchor is not null").select("anchor", "id", "label", "one", "windows").repartitionByRange(groups, "anchor")
    anchors = written(anchors.withColumn("group", F.spark_partition_id()), "anchors")
    nearest = written(_search(anchors, blocks, groups, bundles, True, positives), "positives")
    bounds = F.array(*[F.col("score").cast("double") * p for p in percent])
    windows = nearest.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", bounds.alias("bounds")))).alias("found"))
    windows = windows.select("anchor", F.flatten("found.bounds").alias("windows"))
    found = _search(anchors.drop("windows").join(windows, "anchor"), blocks, groups, bundles, False, negatives)
    positive = nearest.select("anchor", (F.col("rank") - 1).alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = found.withColumnsRenamed({"found_id": "negative_id", "score": "negative_score"}).join(positive, ["anchor", "place"])
    return found.join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor").select(*[c.split()[0] for c in FOUND.split(", ")])


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh one carries the label after its own."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0, id="vec_id", vector="embedding")
