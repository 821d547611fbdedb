"""A model of how words are spelled, by mixing bit predictions of several contexts.

A word is written bit by bit.  For each bit, the bytes before it select one
pair of counters per context length in hashed tables; each pair predicts the
bit.  Weights chosen by the bit's place mix the predictions in the logistic
domain, and a last table corrects what mixed predictions systematically miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ORDERS = (0, 1, 2, 3, 4, 6)
SLOT_BITS = 19
# Longer words are spelled in sections that begin without context.
SECTION_BYTES = 32
# Few words are read up to so many times, until this many have been read.
PASSES = 4
ENOUGH_WORDS = 40_000
# Words whose bits teach the weights place by place; with more, the last places would count too much.
SPELLED_TOGETHER = 2_500
GATES = 32
FIRST_WEIGHT = 0.3
RATE = 0.02
BUCKETS = 24

_MASKS = np.array([[(1 << 8 * order) - 1] for order in ORDERS], np.uint64)
_FACTORS = np.array([[0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * k & (1 << 64) - 1 | 1] for k in range(len(ORDERS))], np.uint64)


@dataclass
class Step:
    """One bit of many words at once."""

    rows: np.ndarray  # which sections are still being written
    slots: np.ndarray  # [context, row]
    bits: np.ndarray
    gate: int


def sections(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes [section, place], lengths and owners of the words' sections; a blank ends each word."""
    parts, owners = [], []
    for i, word in enumerate(words):
        word += b" "
        for at in range(0, len(word), SECTION_BYTES):
            parts.append(word[at : at + SECTION_BYTES])
            owners.append(i)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    padded = np.frombuffer(b"".join(p.ljust(SECTION_BYTES) for p in parts), np.uint8).reshape(-1, SECTION_BYTES)
    return padded, lengths, np.array(owners, np.int64)


def steps(padded: np.ndarray, lengths: np.ndarray) -> Iterator[Step]:
    """Every bit of the sections in writing order."""
    past = np.zeros(len(padded), np.uint64)
    for place in range(int(lengths.max(initial=0))):
        rows = np.flatnonzero(lengths > place)
        byte = padded[rows, place].astype(np.uint64)
        contexts = (past[rows] & _MASKS) * _FACTORS
        node = np.ones(len(rows), np.uint64)
        for bit in range(7, -1, -1):
            mixed = node * np.uint64(0xD6E8FEB86659FD93)
            slots = ((contexts + mixed) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
            bits = (byte >> np.uint64(bit) & np.uint64(1)).view(np.int64)
            yield Step(rows, slots, bits, 8 * min(place, 3) + bit)
            node = node << np.uint64(1) | bits.astype(np.uint64)
        past[rows] = past[rows] << np.uint64(8) | byte


def count_bits(words: list[bytes]) -> np.ndarray:
    """Counters [context, slot, bit] of the words' bits."""
    padded, lengths, _ = sections(words)
    totals = np.zeros((len(ORDERS), 2 << SLOT_BITS), np.int32)
    for step in steps(padded, lengths):
        for total, slots in zip(totals, step.slots * 2 + step.bits):
            np.add.at(total, slots, np.int32(1))
    return totals.reshape(len(ORDERS), -1, 2)


def _lean(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds that the next bit is one, held back while a context has been seen only a few times."""
    seen = zeros + ones
    return np.log((ones + 0.05) / (zeros + 0.05)) * np.sqrt(seen / (seen + 1.5))


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(np.maximum(-odds, -20), 20)))


def _bucket(odds: np.ndarray) -> np.ndarray:
    return np.clip((odds + 12).astype(np.int64), 0, BUCKETS - 1)


def leans_if_new(counters: np.ndarray) -> np.ndarray:
    """Log-odds [context, 2 * slot + bit] of a one where that bit comes next and its own count is taken out, as if its word were new."""
    zeros, ones = counters[..., 0].astype(np.float32), counters[..., 1].astype(np.float32)
    return np.stack([_lean(np.maximum(zeros - 1, 0), ones), _lean(zeros, np.maximum(ones - 1, 0))], axis=-1).reshape(len(counters), -1)


def fit_mixing(leans_of: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Weights [gate, context] learned from words that were counted in :func:`leans_if_new`, and how often each mixed prediction met which bit."""
    weights = np.full((GATES, len(ORDERS)), FIRST_WEIGHT)
    for again in range(min(PASSES, -(-ENOUGH_WORDS // max(len(words), 1)))):
        right = np.zeros((GATES, BUCKETS, 2))
        for at in range(0, len(words), SPELLED_TOGETHER):
            padded, lengths, _ = sections(words[at : at + SPELLED_TOGETHER])
            for step in steps(padded, lengths):
                leans = np.array([known.take(slots) for known, slots in zip(leans_of, step.slots * 2 + step.bits)], float)
                n, used = len(step.bits), weights[step.gate]
                parts = max(1, n // 256)
                for i in range(parts):
                    part = slice(n * i // parts, n * (i + 1) // parts)
                    some = leans[:, part]
                    used += RATE / 256 * (some @ (step.bits[part] - _probability(used @ some)))
                right[step.gate] += np.bincount(_bucket(used @ leans) * 2 + step.bits, minlength=2 * BUCKETS).reshape(-1, 2)
    return weights, right


class SpellingModel:
    """Fixed after training, so every task scores a word alike."""

    def __init__(self, counters: np.ndarray, fits: list[tuple[np.ndarray, np.ndarray]]):
        """Join what ``fit_mixing`` learned from parts of the words; a part counts by its bits."""
        self.lean = _lean(counters[..., 0], counters[..., 1]).astype(np.float32)
        right = sum((r for _, r in fits), np.zeros((GATES, BUCKETS, 2)))
        bits = right.sum(axis=(1, 2))[:, None]
        summed = sum((w * r.sum(axis=(1, 2))[:, None] for w, r in fits), np.zeros((GATES, len(ORDERS))))
        self.weights = np.where(bits > 0, summed / np.maximum(bits, 1), FIRST_WEIGHT)
        middle = _probability(np.arange(BUCKETS) - 11.5)
        self.correction = (right[..., 1] + 20 * middle) / (right.sum(axis=2) + 20)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word's spelling; all possible words add up to at most one."""
        padded, lengths, owners = sections(words)
        total = np.zeros(len(padded))
        for step in steps(padded, lengths):
            odds = sum(w * self.lean[k].take(step.slots[k]) for k, w in enumerate(self.weights[step.gate]))
            one = (_probability(odds) + self.correction[step.gate][_bucket(odds)]) / 2
            total[step.rows] += np.log10(np.where(step.bits == 1, one, 1 - one))
        return np.bincount(owners, total, len(words))
