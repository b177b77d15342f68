"""Token ids of whole texts, as byte-level byte-pair tokenizers give them, at a fraction of their time.

The merging is left to ``tiktoken``, which gives the same ids as the tokenizer that a file
describes. A vocabulary that marks the ends of words never joins two of them, so there every
distinct word is tokenised once while it stays in a cache of bounded size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: Bytes that the cached words of one Python worker may take, about half of them words used lately.
CACHE_BYTES = 160 << 20
#: What an entry takes besides its word and ids.
_ENTRY_BYTES = 220
#: Ends a word inside ``tiktoken``, for vocabularies that mark the ends of words.
_MARK = "\0"


def _token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte-level vocabularies spell every byte as one printable character; this spells them back."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ended = {t: t.removesuffix("</w>") for t in vocabulary}
    return {bytes(map(byte_of.__getitem__, word)) + _MARK.encode() * (word != t): vocabulary[t] for t, word in ended.items()}


class TokenIds:
    """Tokenises texts as the ``tokenizers`` file at ``path`` does, without adding special tokens.

    It reads two kinds of byte-level vocabulary: with white space kept in front of the words, and
    with marked ends of words and no white space. Another kind of file raises a ValueError.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, before = described["model"], described["pre_tokenizer"]
        made = [model["vocab"][pair.replace(" ", "") if isinstance(pair, str) else "".join(pair)] for pair in model["merges"]]
        self.marks_ends = model["end_of_word_suffix"] == "</w>"
        if model["type"] != "BPE" or made != sorted(made) or not (self.marks_ends or before.get("use_regex")):
            raise ValueError(f"{path} is no byte-level vocabulary in the order of its merges")
        self.special = [t["content"] for t in described["added_tokens"]]
        if self.marks_ends:
            self.parts = regex.compile(before["pretokenizers"][0]["pattern"]["Regex"] + "| ")
            pattern = rf"[^{_MARK}]+{_MARK}"
        else:
            pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.merge = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=_token_bytes(model["vocab"]), special_tokens={})
        if self.marks_ends:
            self.between = self._merged(f" {_MARK}")[0]
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.taken = 0

    def _merged(self, text: str) -> np.ndarray:
        return np.array(self.merge.encode_ordinary(text), "<u4")

    def _as_described(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _plain(self, words: list[str]) -> bool:
        """Whether no word is empty, holds white space or needs the file's own rules."""
        text = " ".join(words)
        bare = text.split()
        return len(bare) == len(words) and sum(map(len, bare)) == len(text) - len(words) + 1 and not any(token in text for token in (_MARK, *self.special))

    def _of_words(self, words: list[str]) -> list[bytes]:
        """Ids of plain words, all merged in one call and taken apart at the token between them."""
        text = " ".join(words)
        text = text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)
        ids = self._merged(_MARK.join(self.parts.findall(text)) + _MARK)
        ends = [*(np.flatnonzero(ids == self.between) * 4).tolist(), len(ids) * 4]
        flat = ids.tobytes()
        return [flat[start:end] for start, end in zip([0, *[e + 4 for e in ends]], ends)]

    def _learn(self, words: set[str]) -> None:
        new = [*words.difference(self.older)]
        if len(new) < len(words):
            self.recent.update((word, self.older[word]) for word in words.difference(new))
        plain = new if self._plain(new) else [word for word in new if self._plain([word])]
        if plain:
            self.recent.update(zip(plain, self._of_words(plain)))
        for word in set(new).difference(plain) if len(plain) < len(new) else ():
            self.recent[word] = self._as_described(word)
        self.taken += sum(_ENTRY_BYTES + 3 * len(word) for word in words)

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if not self.marks_ends:
            return self._as_described(text) if any(token in text for token in self.special) else self._merged(text).tobytes()
        if self.taken > CACHE_BYTES // 2:  # words not used since the last time are forgotten
            self.older, self.recent, self.taken = self.recent, {}, 0
        words = text.replace("\n", " ").split(" ")
        if unknown := set(words).difference(self.recent):
            self._learn(unknown)
        return b"".join(map(self.recent.__getitem__, words))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        return (np.frombuffer(self.ids(text), "<u4") for text in texts)

    def forget(self) -> None:
        """Let the cached words go: a Python worker outlives its task and serves other work next."""
        self.recent, self.older, self.taken = {}, {}, 0


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """One tokenizer for each file and Python worker."""
    return TokenIds(path)
