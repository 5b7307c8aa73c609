"""Whole texts as token ids of a vocabulary file of the ``tokenizers`` library.

Byte-pair merges never cross a space that stands before a visible character, so a text is cut
there, each distinct piece is tokenized once, and the ids of a text are its pieces'
ids joined. The vocabulary file is read where the job is planned and travels to the
tasks with it (a few MB); executors need no copy.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# Pieces and words remembered by a worker, a few hundred MB at most; more are tokenized anew.
REMEMBERED = 800_000
WORDS_REMEMBERED = 300_000

# How byte-level vocabularies of the library cut a text, and the characters they write bytes as:
# printable ones stand for themselves, the others are counted on from U+0100.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}

# The first combining character: text below it is its own composed form.
COMBINING = "\u0300"
# Marks that are always pre-tokens of their own behind a letter.
PUNCTUATION = (".", ",")

_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()]
_CUT = re.compile(r" (?=\S)")
_encoders: dict[str, Encoder] = {}


def vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pieces(text: str) -> list[str]:
    """The text cut at spaces, which are left out; white space runs stay whole."""
    if any(space + " " in text for space in _SPACES):
        return _CUT.split(text)
    return text.split(" ")


class Pieces(dict):
    """Ids of pieces that follow a space, as little-endian bytes, made on first use."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, piece):
        ids = self.make(piece)
        if len(self) < self.limit:
            self[piece] = ids
        return ids


def _split_pattern(pre_tokenizer: dict) -> regex.Pattern | None:
    """The pattern that cuts a text into pre-tokens, if the vocabulary is byte-level and has just one."""
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"]:
        return None
    if len(steps) == 1 and steps[0]["use_regex"]:
        return regex.compile(BYTE_LEVEL_PATTERN)
    if len(steps) == 2 and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
        return regex.compile(steps[0]["pattern"]["Regex"])
    return None


def _by_character(library: Tokenizer, normalizer: dict | None) -> dict[int, str] | None:
    """What the normalizer makes of each character below the combining ones, if no neighbour matters to it.

    White space is left out: such a piece goes through the library.
    """
    if not normalizer or {step["type"] for step in normalizer.get("normalizers", [normalizer])} - {"NFC", "Lowercase", "Replace"}:
        return None
    return {c: library.normalizer.normalize_str(chr(c)) for c in range(ord(COMBINING)) if not chr(c).isspace()}


class Encoder:
    """Token ids as the library gives them without added special tokens, truncation or padding.

    ``tokenize`` gives the ids of one pre-token in the vocabulary's own characters; the
    library's model does unless another is given.
    """

    def __init__(self, vocabulary: str, dtype: str = "<u2", tokenize: Callable[[str], list[int]] | None = None):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.code = {"<u2": "H", "<u4": "I"}[dtype]
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.space = " " if self.library.encode(" ", add_special_tokens=False).ids else ""
        self.pattern = _split_pattern(json.loads(vocabulary)["pre_tokenizer"])
        self.folded = _by_character(self.library, json.loads(vocabulary)["normalizer"])
        self.tokenize = tokenize or self._by_model
        self.pieces = Pieces(self._piece, REMEMBERED)
        self.words = Pieces(self._word, WORDS_REMEMBERED) if self.space else self.pieces

    def _by_model(self, word: str) -> list[int]:
        return [token.id for token in self.library.model.tokenize(word)]

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def _word(self, word: str) -> bytes:
        return self._bytes(self.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS)))

    def _normal(self, piece: str) -> str:
        if self.folded and max(piece, default="") < COMBINING:
            return piece.translate(self.folded)
        return self.library.normalizer.normalize_str(piece) if self.library.normalizer else piece

    def _piece(self, piece: str) -> bytes:
        if self.pattern and piece[-1:] in PUNCTUATION and piece[:-1].isalpha():
            return self.pieces[piece[:-1]] + self.words[piece[-1]]
        if self.pattern and piece.isalpha():
            if self.space:
                return self._word(" " + piece)
            plain = self._normal(piece)
            return self._word(plain) if plain == piece else self.pieces[plain]
        return self.first(self.space + piece)

    def first(self, piece: str) -> bytes:
        """Ids of a piece with no text before it."""
        if not self.pattern or any(s in piece for s in self.special):
            return self._bytes(self.library.encode(piece, add_special_tokens=False).ids)
        plain = self._normal(piece)
        words = self.pattern.findall(plain)
        if len(words) == 1 and (self.space or words[0] == piece):
            return self._word(words[0])
        return b"".join([self.pieces[w[1:]] if self.space and w[0] == " " and w != piece and w[1:].isalpha()
                         else self.words[w] for w in words])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian bytes of ``dtype``; a null has none."""
        head, *rest = pieces(text or "")
        return self.first(head) + b"".join(map(self.pieces.__getitem__, rest))


def encoder(vocabulary: str, dtype: str = "<u2") -> Encoder:
    """The worker's encoder for a vocabulary, kept between tasks with what it has learned."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest() + dtype
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary, dtype)
    return _encoders[key]
