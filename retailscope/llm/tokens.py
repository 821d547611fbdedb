"""Exact token ids of whole texts through a bounded cache of text pieces.

Byte-pair encoders split a text into words before they merge, and never join
a word to the white space after it.  A text can therefore be cut wherever
white space follows something else, and each piece encoded on its own; most
pieces are frequent words, found in the cache.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Unicode white space as the encoders see it (Python's \s has four control characters more).
WHITE = " \\t\\n\\r\\f\\v\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECES = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WORDS = re.compile(f"[^{WHITE}]+")
WHOLE = re.compile(r"(?s).+")

# Split pattern of encoders that drop white space.
WORD_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
CACHED_PIECES = 300_000


def _piece_pattern(config: dict) -> re.Pattern:
    """Where texts may be cut for this encoder; unknown kinds are never cut."""
    if any(t["lstrip"] or t["rstrip"] or t["normalized"] or not WORDS.fullmatch(t["content"]) for t in config["added_tokens"]):
        return WHOLE
    before = config["pre_tokenizer"] or {}
    if config["normalizer"] is None and before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]:
        return PIECES
    steps = before.get("pretokenizers", [])
    kinds = [n["type"] for n in (config["normalizer"] or {}).get("normalizers", [])]
    if kinds == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]:
        if steps[0]["pattern"].get("Regex") == WORD_SPLIT and steps[0]["behavior"] == "Removed":
            return WORDS
    return WHOLE


def packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Letters(dict):
    """Stand-ins that a byte-level encoder uses for a character's bytes."""

    def __init__(self, byte_level):
        self.byte_level = byte_level

    def __missing__(self, code: int) -> str:
        self[code] = mapped = self.byte_level.pre_tokenize_str(chr(code))[0][0]
        return mapped


class PieceCache(dict):
    """Piece of text -> its ids as little-endian 32-bit integers, encoded on first use.

    It holds at most ``limit`` pieces in each of two generations.  When the
    young one is full it becomes the old one, from which pieces still in use
    move back, so memory stays bounded and frequent pieces stay known.
    """

    pack = staticmethod(packed)

    def __init__(self, path: str, limit: int = CACHED_PIECES):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pattern = _piece_pattern(config)
        self.lower = self.pattern is WORDS
        self.limit = limit
        self.old: dict = {}
        self.letters = _Letters(ByteLevel(add_prefix_space=False, use_regex=False))

    def value(self, piece: str):
        if self.pattern is not WHOLE:
            if len(piece) > 1 and piece[-1] in ".,;:!?" and piece[-2].lower().isalpha():
                return self[piece[:-1]] + self[piece[-1]]
            if len(piece) > 1 and piece[0] == "\n" and not piece[1].isspace():
                return self["\n"] + self[piece[1:]]
            low = ""
            if self.lower and "\u03a3" not in piece:  # a capital sigma's lower case depends on its place
                low = unicodedata.normalize("NFC", piece).lower()
                if low != piece and low.isalpha():
                    return self[low]
            if piece.removeprefix(" ").isalpha() and (not self.lower or low == piece):
                # One word by any split rule: straight to the merges.
                return self.pack([t.id for t in self.tokenizer.model.tokenize(piece.translate(self.letters))])
        return self.pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def __missing__(self, piece: str):
        value = self.old.get(piece)
        if value is None:
            value = self.value(piece)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[piece] = value
        return value

    def encode(self, text: str | None) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.pattern.findall(text))) if text else b""


def id_type(path: str, end_id: int = 0) -> str:
    """The smallest of 16 and 32 bits that holds all ids of the vocabulary and the end id."""
    return "<u2" if max(Tokenizer.from_file(path).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def piece_cache(path: str) -> PieceCache:
    """The cache of this Python worker, kept between its tasks."""
    return PieceCache(path)
