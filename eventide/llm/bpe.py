"""Byte-pair encoding over the trie of a batch's distinct words, and decoding.

Every prefix of a word has one last token: the token that ends it and stays apart
from the last token of what lies before. So a depth-first walk over the trie of all new
words finds each encoding from its parent's, and shared prefixes are worked out once.
The sorted words are that walk; what a word shares with its predecessor is kept.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import slices
from eventide.llm.tokens import BYTE_CHARACTERS, Encoder, pieces

# Pairs of tokens known to stay apart or not, beyond which a worker begins anew: some 60 MB.
KNOWN_PAIRS = 400_000

_workers: dict[int, PrefixEncoder] = {}


class PrefixTrie:
    """Encodings of words, written in the vocabulary's characters, by last-token states."""

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        # Whatever a token ends with, so that the search for a last token stops early; -1 if it is no token.
        self.endings = {t[k:]: -1 for t in self.ids for k in range(len(t))} | self.ids
        self.size = {i: len(t) for t, i in self.ids.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.halves.setdefault(self.ids[left + right], (*pair, rank))
        self.apart: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Parts of a token that lie at one of its ends while it is merged, each with the rank that ends it."""
        found, until = [(token, float("inf"))], float("inf")
        while token in self.halves:
            *halves, until = self.halves[token]
            token = halves[side]
            found.append((token, until))
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' touching parts before the tokens are complete."""
        for x, x_until in self._edge(left, 1):
            for y, y_until in self._edge(right, 0):
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _whole(self, token: int) -> bool:
        """Whether the merges make this token from its own bytes."""
        if token not in self.halves:
            return self.size[token] == 1
        left, right, rank = self.halves[token]
        return self._whole(left) and self._whole(right) and all(
            self.rank.get((x, y), rank) >= rank or self.rank[x, y] >= min(x_until, y_until + 1)
            for x, x_until in self._edge(left, 1) for y, y_until in self._edge(right, 0)
        )

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word with its token ids."""
        endings = self.endings
        if len(self.apart) > KNOWN_PAIRS:
            self.apart.clear()
        apart = self.apart
        last: list[int] = []
        before = ""
        for word in sorted(set(words)):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same:]
            for end in range(same + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    token = endings.get(word[start:end])
                    if token is None:
                        raise ValueError("a byte is missing from the vocabulary")
                    if token < 0:
                        continue
                    pair = (last[start - 1] if start else -1, token)
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._whole(token) and (start == 0 or self._stay_apart(*pair))
                    if fits:
                        last.append(token)
                        break
            found, end = [], len(word)
            while end:
                found.append(last[end - 1])
                end -= self.size[found[-1]]
            yield word, found[::-1]
            before = word


class PrefixEncoder(Encoder):
    """Encodes slices of texts; the new words of a slice go through one trie."""

    def __init__(self, vocabulary: str):
        self.new: dict[str, list[int]] = {}
        self.trie = PrefixTrie(json.loads(vocabulary)["model"])
        super().__init__(vocabulary, "<u4", self._from_trie)

    def _from_trie(self, word: str) -> list[int]:
        return self.new[word] if word in self.new else next(self.trie.encode([word]))[1]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        unseen: set[str] = set()
        for text in texts:
            unseen.update(pieces(text or ""))
        unseen -= self.pieces.keys()
        words: set[str] = set()
        for piece in unseen:
            words.update([" " + piece] if piece.isalpha() else self.pattern.findall(" " + piece))
        self.new = dict(self.trie.encode(w.encode().decode("latin-1").translate(BYTE_CHARACTERS) for w in words))
        return [self.encode(text) for text in texts]


def token_bytes(vocabulary: str) -> dict[int, bytes]:
    """The bytes that each token id stands for: all that decoding needs."""
    file = json.loads(vocabulary)
    plain = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
    return {i: bytes(plain.get(c, ord(c) & 0xFF) for c in t) for t, i in file["model"]["vocab"].items()} | {
        t["id"]: t["content"].encode() for t in file.get("added_tokens", [])}


def _worker(vocabulary: str) -> PrefixEncoder:
    if hash(vocabulary) not in _workers:
        _workers.clear()
        _workers[hash(vocabulary)] = PrefixEncoder(vocabulary)
    return _workers[hash(vocabulary)]


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``key`` and ``ids``, little-endian unsigned 32-bit integers.

    ``vocabulary`` is the text of a byte-level BPE file of the tokenizers library. The ids are
    those of that library without added special tokens, truncation or padding. A null or
    empty text has no ids; repeated rows each give a row; other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches):
        encoder = _worker(vocabulary)
        for part in slices(batches, "text"):
            ids = encoder.encode_all(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(ids, pa.binary())], ["key", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``encode`` undone: ``key``, ``ids`` and ``text``; null ids give an empty text."""
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))

    def run(batches):
        known = token_bytes(vocabulary)
        for part in slices(batches, "ids"):
            texts = [b"".join(map(known.__getitem__, np.frombuffer(x or b"", "<u4").tolist())).decode("utf-8", "replace")
                     for x in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["key", "ids", "text"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary, text string").withColumnRenamed("key", key)
