"""Packing of tokenised documents into training sequences of a fixed length.

The documents of each partition form one stream of tokens in their order. A dynamic program chooses
where to cut that stream: every sequence pays for its padding and for cutting a document, less at
the end of a sentence than inside one. The cheapest start of each sequence comes from a monotone
queue over the window of starts in reach, so the cost is linear in the number of possible cuts.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokens import token_ids

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Cost of a cut, in tokens of padding: at the end of a sentence, and anywhere else in a document.
SENTENCE_CUT, HARD_CUT = 8, 48
#: Sequences are cut in blocks of about this many; the last sequence of a block joins the next one.
_BLOCK = 64


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each id of a vocabulary, whether it may end a sentence."""
    vocabulary = token_ids(path).tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith("</w>") and token[:-4] and not token[:-4].strip(".!?")]] = True
    return ends


def best_cuts(ends: list[int], costs: list[float], size: int) -> list[int]:
    """Indexes into ``ends`` where sequences of at most ``size`` tokens end, at the least total cost.

    ``ends`` are the possible cuts in ascending order, no two further apart than ``size``; a
    sequence costs its padding plus the cost of the cut that ends it. The last cut is always taken.
    """
    best, came = [0.0], [-1]
    queue = deque([(0.0, 0, 0)])  # (cost + position, position, index), ascending in the first
    for i, (end, cost) in enumerate(zip(ends, costs), 1):
        while queue[0][1] < end - size:
            queue.popleft()
        least, _, start = queue[0]
        total = least + size - end + cost
        best.append(total)
        came.append(start)
        key = total + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, end, i))
    cuts, i = [], len(ends)
    while i > 0:
        cuts.append(i - 1)
        i = came[i]
    return cuts[::-1]


@dataclass
class Packer:
    """Cuts a stream of documents into sequences; ``ends_sentence`` marks token ids that may end one."""

    size: int
    ends_sentence: np.ndarray
    waiting: list[list] = field(default_factory=list)  # [doc_id, ids, tokens already packed]
    tokens: int = 0
    sequences: int = 0

    def _possible_cuts(self) -> tuple[list[int], list[float]]:
        ends, costs, at = [], [], 0
        for _, ids, done in self.waiting:
            rest = ids[done:]
            sentence = np.flatnonzero(self.ends_sentence[np.minimum(rest[:-1], len(self.ends_sentence) - 1)]) + 1
            anywhere = np.arange(1, len(rest), max(1, self.size // 8))[1:]
            inside = np.union1d(sentence, anywhere)
            cost = np.where(np.isin(inside, sentence, assume_unique=True), float(SENTENCE_CUT), float(HARD_CUT))
            ends += [*(inside + at).tolist(), at + len(rest)]
            costs += [*cost.tolist(), 0.0]
            at += len(rest)
        return ends, costs

    def _take(self, length: int) -> Iterator[tuple]:
        offset = 0
        while offset < length:
            doc_id, ids, done = self.waiting[0]
            n = min(length - offset, len(ids) - done)
            yield doc_id, done, n, len(ids), self.sequences, offset, ids[done : done + n].tobytes()
            offset += n
            if done + n == len(ids):
                self.waiting.pop(0)
            else:
                self.waiting[0][2] += n
        self.tokens -= length
        self.sequences += 1

    def _cut(self, last: bool) -> Iterator[tuple]:
        ends, costs = self._possible_cuts()
        at = 0
        for i in best_cuts(ends, costs, self.size)[:-1]:
            yield from self._take(ends[i] - at)
            at = ends[i]
        while last and self.tokens:  # a sequence as long as a power of two needs no padding
            yield from self._take(min(self.size, 1 << self.tokens.bit_length() - 1))

    def pack(self, documents: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        """Pieces (doc_id, start, length, document's tokens, sequence, offset, ids) in stream order."""
        for doc_id, ids in documents:
            self.waiting.append([doc_id, ids, 0])
            self.tokens += len(ids)
            if self.tokens >= _BLOCK * self.size:
                yield from self._cut(last=False)
        if self.tokens:
            yield from self._cut(last=True)


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``size`` tokens.

    Every document is its tokens and then ``end_id``; a null or empty text is that id alone. Each
    token lies in exactly one piece, and ``ids`` holds a piece's tokens as little-endian unsigned
    32-bit numbers. Order is kept within each input partition. Rows that repeat an id are packed each
    on its own; a null id stays null. An empty table gives no piece. ``size`` must be a power of two.
    """
    schema = pa.schema([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")], ("ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        first = TaskContext.get().partitionId() << 33  # sequences are numbered apart in each partition

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    for key, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                        yield key, np.append(ids, np.array(end_id, "<u4"))

        rows, held = [], 0
        for row in Packer(size, sentence_ends(tokenizer)).pack(documents()):
            rows.append(row)
            held += row[2]
            if held > 1 << 20:
                yield _batch(rows, first, schema)
                rows, held = [], 0
        encoder.forget()
        if rows:
            yield _batch(rows, first, schema)

    return docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit(""))).mapInArrow(pack, PIECES)


def _batch(rows: list[tuple], first: int, schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    columns[4] = [first + n for n in columns[4]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens, with a checksum of each piece's tokens."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
