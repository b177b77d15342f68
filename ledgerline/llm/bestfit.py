"""Packing of documents into as few sequences of a fixed length as can be, without cutting short ones.

Every partition packs its pieces by best-fit decreasing. A lower bound from dual-feasible functions
tells how many sequences any packing needs. While more are in use, the pieces of all sequences with
room left are dealt anew, so that partitions exchange them, and packed again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tokens import token_ids
from ledgerline.session import RunFolders

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: A task packs at most so many pieces, or bytes of them, at once.
BLOCK_PIECES, BLOCK_BYTES = 500_000, 128 << 20
#: Each exchange deals the pieces to a quarter of the tasks before; more rounds than these bring nothing.
ROUNDS = 8


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of each document and ``end_id``, in pieces of at most ``size``.

    Only a longer document is cut: its first piece takes what is left beside whole pieces of ``size``.
    A null or empty text is the end alone. ``ids`` holds little-endian unsigned 32-bit numbers. Rows
    that repeat an id are each cut on their own; a null id stays null.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids(tokenizer), np.array(end_id, "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for key, whole in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(whole.as_py()) + end
                n = len(ids) // 4
                starts = [0, *range((n - 1) % size + 1, n, size)]
                rows += [(key, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
                held += len(ids)
                if held > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit(""))).mapInArrow(cut, PIECES)


def fewest(counts: np.ndarray, size: int) -> int:
    """A number of sequences that no packing can go below; ``counts[n]`` pieces have length n.

    Three families of dual-feasible functions: the lengths themselves; long pieces as whole
    sequences, with pieces too short to stand beside them left out; and lengths rounded to parts.
    """
    lengths, counts = np.arange(size + 1), counts.astype(object)
    best = -(-int((lengths * counts).sum()) // size)
    number, tokens = np.cumsum(counts[::-1])[::-1], np.cumsum(lengths * counts)
    for short in range(1, size // 2 + 1):
        long = int(number[size - short + 1])
        between = int(tokens[size - short] - tokens[short - 1])
        best = max(best, long - (-between // size))
    for k in range(1, 33):
        even = (k + 1) * lengths % size == 0
        kept, rounded = int((lengths * counts)[even].sum()), int(((k + 1) * lengths // size * counts)[~even].sum())
        best = max(best, -(-(kept * k + rounded * size) // (size * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and the room left in every sequence.

    Each piece, longest first, goes where the least room remains. ``free`` has a bit for every amount
    of room that some sequence has, so the tightest fit is its lowest bit from the piece's length on.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    having: list[list[int]] = [[] for _ in range(size + 1)]
    free, room = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = free >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            into = having[left].pop()
            if not having[left]:
                free ^= 1 << left
        else:
            left, into = size, len(room)
            room.append(size)
        sequence[i], offset[i] = into, size - left
        room[into] = left = left - length
        if not having[left]:
            free |= 1 << left
        having[left].append(into)
    return sequence, offset, np.array(room, np.int64)


def _packed(pieces: DataFrame, size: int, length: str, rounds: int) -> DataFrame:
    """``pieces`` with their place in a sequence, and whether that one has room left."""
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("open", T.BooleanType())]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (rounds << 58) + (TaskContext.get().partitionId() << 32)

        def placed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            table = pa.Table.from_batches(held)
            lengths = table.column(length).to_numpy()
            if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= size:
                raise ValueError(f"a piece is longer than a sequence of {size} tokens")
            sequence, offset, room = best_fit_decreasing(lengths, size)
            for name, column in (("sequence_id", sequence + first), ("offset", offset), ("open", room[sequence] > 0)):
                table = table.append_column(name, pa.array(column))
            first += len(room)
            yield from table.to_batches()

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_PIECES or sum(b.nbytes for b in held) >= BLOCK_BYTES:
                yield from placed(held)
                held = []
        if held:
            yield from placed(held)

    return pieces.mapInArrow(pack, T.StructType(pieces.schema.fields + added))


def pack_best_fit(pieces: DataFrame, size: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``size`` tokens without gaps.

    Every row is packed once, with all its columns; columns named like the two are replaced. The
    rounds end when the lower bound is met or an exchange no longer saves a sequence. Sequences
    without room are never opened again. An empty table gives an empty result. Each round is written
    to the session's shared folder, so lost executors can't deal pieces twice.
    """
    spark = pieces.sparkSession
    folders = RunFolders(spark, "best-fit")
    pool, settled, before = pieces.drop("sequence_id", "offset", "open"), [], None
    for rounds in range(ROUNDS):
        _packed(pool, size, length, rounds).write.parquet(folders.output(str(rounds)))
        packed = spark.read.parquet(folders.output(str(rounds)))
        counts, used = np.zeros(size + 1, np.int64), 0
        for row in packed.where("open").groupBy(F.col(length).alias("n")).agg(F.count("*").alias("pieces"), F.count_if(F.col("offset") == 0).alias("first")).collect():
            counts[row.n] = row.pieces
            used += row.first
        if before is not None and used + packed.where("offset = 0 and not open").count() >= before[0]:
            settled.append(before[1])
            break
        if used <= fewest(counts, size) or rounds == ROUNDS - 1:
            settled.append(packed)
            break
        settled.append(packed.where("not open"))
        before = used, packed.where("open")
        tasks = max(1, -(-int(counts.sum()) // BLOCK_PIECES), packed.rdd.getNumPartitions() // 4 ** (rounds + 1))
        pool = before[1].drop("sequence_id", "offset", "open").repartition(tasks)
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found.drop("open")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def best_fit_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in sequences of 2048 tokens, with a checksum of each piece's tokens."""
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
