"""SentencePiece encoding in as few pieces as can be, and decoding.

An Aho-Corasick automaton over all pieces reads a text once. At every position it names the pieces
that end there, and each one may improve the best score of a segmentation up to that position.

Every piece costs 1, and of segmentations equally short the one of more frequent pieces wins. The
vocabulary was made by merging pairs, and its own encoder repeats the merges; so the ids here can
differ from that encoder's, but are never more.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a space in the vocabulary; a text's own one is spelled in bytes, so decoding is exact.
SPACE = "▁"
#: Small costs beside the 1 of every piece: a place in the order of merges, and being a byte.
RANK_COST, BYTE_COST = 1e-10, 1e-3
_PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Longer parts, such as texts without spaces, are not cached; the others take at most so many bytes.
_CACHED_LENGTH, _CACHE_BYTES = 64, 96 << 20
#: Takes the place of a text's own space marks; half of a surrogate pair, which no text from Spark holds.
_MARK = "\ud800"


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a SentencePiece model file.

    No piece holds a space after another character, so a text falls into parts that begin with
    spaces and are encoded apart, each distinct part once while it stays in a bounded cache.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.automaton = ahocorasick.Automaton()
        self.bytes_at = np.zeros(256, int)
        self.shown: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_at[int(piece[3:5], 16)] = i
                self.shown.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.shown.append(b"")
            else:
                self.automaton.add_word(piece, (i, len(piece), RANK_COST * model.get_score(i) - 1))
                self.shown.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()
        self.byte_score = -1 - BYTE_COST
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.taken = 0

    def best_path(self, part: str) -> tuple[float, list[int]]:
        """Score and ids of the best segmentation; characters outside every piece become bytes."""
        best, came = [0.0] + [-np.inf] * len(part), [(0, -1)] * (len(part) + 1)
        at = 0

        def spell(upto: int) -> None:
            nonlocal at
            while at < upto:
                best[at + 1] = best[at] + self.byte_score * len(self._bytes(part[at]))
                came[at + 1] = (at, -1)
                at += 1

        for end, (piece, length, score) in self.automaton.iter(part):
            spell(end + 1)
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], came[end + 1] = total, (end + 1 - length, piece)
        spell(len(part))
        ids, at = [], len(part)
        while at:
            start, piece = came[at]
            ids += [piece] if piece >= 0 else self.bytes_at[list(self._bytes(part[start]))][::-1].tolist()
            at = start
        return best[-1], ids[::-1]

    @staticmethod
    def _bytes(character: str) -> bytes:
        return (SPACE if character == _MARK else character).encode("utf-8")

    def encode(self, text: str) -> bytes:
        """Ids of the text after one leading space, as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        parts = _PART.findall(SPACE + text.replace(SPACE, _MARK).replace(" ", SPACE))
        return b"".join(map(self._part, parts))

    def _part(self, part: str) -> bytes:
        ids = self.recent.get(part)
        if ids is None:
            ids = self.older.get(part) or np.array(self.best_path(part)[1], "<u4").tobytes()
            if len(part) <= _CACHED_LENGTH:
                if self.taken > _CACHE_BYTES // 2:  # parts not used since the last time are forgotten
                    self.older, self.recent, self.taken = self.recent, {}, 0
                self.recent[part] = ids
                self.taken += 250 + 2 * len(part) + len(ids)
        return ids

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.shown.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode(text: Column, model: str) -> Column:
    """Piece ids of each whole text, as little-endian unsigned 32-bit numbers; null stays null."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = piece_codec(model)
        for batch in batches:
            yield pd.Series([None if x is None else codec.encode(x) for x in batch], dtype=object)

    return encoded(text)


def decode(ids: Column, model: str) -> Column:
    """The text that ``encode`` was given, character for character; null stays null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = piece_codec(model)
        for batch in batches:
            yield pd.Series([None if x is None else codec.decode(x) for x in batch], dtype=object)

    return decoded(ids)


def encode_and_check(text: Column, model: str) -> Column:
    """``ids`` as :func:`encode` gives them, and whether they ``decode`` to the very same text."""

    @F.pandas_udf("ids binary, decodes boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model)
        for batch in batches:
            ids = [None if x is None else codec.encode(x) for x in batch]
            yield pd.DataFrame({"ids": ids, "decodes": [i is None or codec.decode(i) == x for i, x in zip(ids, batch)]})

    return encoded(text)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece count and checksum of every document, and whether decoding gives its text back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", encode_and_check(F.col("text"), default_model()).alias("found"))
    n_pieces = (F.octet_length("found.ids") / 4).cast("long").alias("n_pieces")
    return found.select("doc_id", n_pieces, F.crc32("found.ids").alias("ids_crc32"), F.col("found.decodes").alias("decodes"))
