"""A language model that reads texts as bits and mixes what several contexts predict for each bit.

A text is a row of symbols: frequent words, signs for other words, and its end.
A Huffman code gives each symbol a path of bits through a tree, so a common
word takes few of them.  Counters say how often each branch was taken overall,
after the same latest common word (which tells the language), after the same
previous word, after the same two words (all three in hashed tables) and in
this text so far.  Weights mix the five predictions in the logistic domain.  A gate picks the weights by how often the contexts have been seen, and
each text refines them while it is read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SLOT_BITS = 19
HASHED = 3
# Words with so short a code are common.
COMMON_BITS = 7
# Gates: three degrees of acquaintance with the previous word, the previous two and the text itself.
GATES = 27
FAMILIAR = 3
# Observations that a context's parent is worth.
PARENT_WEIGHT = 1.0
OWN_PARENT_WEIGHT = 5.0
# Weights with which every text begins: overall, common word, previous word, previous two, the text itself.
# Each context builds on the ones before, so the overall counts weigh less than nothing on their own.
FIRST_WEIGHTS = (-0.4, 0.3, 0.25, 0.25, 0.8)
# Words read between two refinements of a text's weights, and how far one goes.
BLOCK_WORDS = 64
RATE = 0.15
# Words whose bits are held at a time.
CHUNK_WORDS = 1 << 15
# Contexts are looked up for so many words at a time, whose bits stay in a processor's cache.
CACHED_WORDS = 1 << 12

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Code:
    """The branches of all symbols, one symbol after the other; a branch is twice its node plus its bit."""

    begins: np.ndarray
    lengths: np.ndarray
    branches: np.ndarray

    @property
    def size(self) -> int:
        """Counters needed: one per node, then one table per hashed context."""
        return len(self.lengths) + (HASHED << SLOT_BITS)


def huffman_code(weights: list[int]) -> Code:
    """Code of at least two symbols with the given frequencies."""
    n = len(weights)
    parent, side = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.int8)
    heap = [(w, i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    for node in range(n, 2 * n - 1):
        (left, a), (right, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[a] = parent[b] = node
        side[b] = 1
        heapq.heappush(heap, (left + right, node))
    symbols, at, levels = np.arange(n), np.arange(n), []
    while len(at):
        levels.append((symbols, parent[at] - n, side[at]))
        at = parent[at]
        below = at < 2 * n - 2
        symbols, at = symbols[below], at[below]
    owners, nodes, bits = (np.concatenate(part) for part in zip(*levels))
    order = np.argsort(owners, kind="stable")
    lengths = np.bincount(owners, minlength=n)
    return Code(np.cumsum(lengths) - lengths, lengths, (2 * nodes + bits)[order].astype(np.int32))


def contexts(code: Code, symbols: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes [context, word] of the latest common word, the previous word and the previous two, within each text."""
    named = symbols.astype(np.uint64) + np.uint64(1)
    last = np.zeros(len(symbols), np.uint64)
    last[1:] = named[:-1] * (owners[1:] == owners[:-1])
    before = np.zeros(len(symbols), np.uint64)
    before[2:] = named[:-2] * (owners[2:] == owners[:-2])
    latest = np.maximum.accumulate(np.where(code.lengths[symbols] <= COMMON_BITS, np.arange(len(symbols)), 0))
    common = np.zeros(len(symbols), np.uint64)
    common[1:] = named[latest[:-1]] * (owners[latest[:-1]] == owners[1:])
    return np.array([common * _SPREAD, last * _MIX, (last * _MIX + before) * _SPREAD])


def spell(code: Code, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bits each symbol takes, and the branches of all of them."""
    lengths = code.lengths[symbols]
    at = np.repeat(code.begins[symbols] - (np.cumsum(lengths) - lengths), lengths)
    at += np.arange(len(at))
    return lengths, code.branches.take(at)


def hashed_nodes(hashes: np.ndarray, lengths: np.ndarray, branches: np.ndarray) -> Iterator[np.ndarray]:
    """Each context's slots of the branches' nodes in its own table."""
    mixed = (branches >> 1).astype(np.uint64)
    mixed *= _SPREAD
    for hashed in hashes:
        found = np.repeat(hashed, lengths)
        found ^= mixed
        found *= _MIX
        found >>= np.uint64(64 - SLOT_BITS)
        yield found.view(np.int64)


def chunks(code: Code, symbols: np.ndarray, owners: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Parts of the rows of symbols that fit in memory, with the contexts of their words."""
    hashes = contexts(code, symbols, owners)
    for at in range(0, len(symbols), CHUNK_WORDS):
        part = slice(at, at + CHUNK_WORDS)
        yield part, hashes[:, part]


def count_branches(code: Code, symbols: np.ndarray, owners: np.ndarray, totals: np.ndarray) -> None:
    """Add the branches that the texts take to ``totals`` [counter, bit]."""
    flat = totals.reshape(-1)
    # Without context, equal symbols take the same branches.
    times = np.bincount(symbols)
    distinct = np.flatnonzero(times)
    lengths, branches = spell(code, distinct)
    np.add.at(flat, branches, np.repeat(times[distinct], lengths).astype(flat.dtype))
    tables = flat[2 * len(code.lengths) :].reshape(HASHED, -1)
    hashes = contexts(code, symbols, owners)
    for at in range(0, len(symbols), CACHED_WORDS):
        part = slice(at, at + CACHED_WORDS)
        lengths, branches = spell(code, symbols[part])
        bits = branches & 1
        for table, slots in zip(tables, hashed_nodes(hashes[:, part], lengths, branches)):
            np.add.at(table, 2 * slots + bits, flat.dtype.type(1))


def earlier_branches(owners: np.ndarray, branches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often the same owner came to each branch's node before, and how often a one followed."""
    # Node, place and bit in one number sort faster than places by node.
    width = max(len(branches) - 1, 1).bit_length()
    ordered = owners * (int(branches.max(initial=0)) // 2 + 1)
    ordered += branches >> 1
    ordered <<= width
    ordered |= np.arange(len(branches))
    ordered <<= 1
    ordered |= branches & 1
    ordered.sort()
    ones = (ordered & 1).astype(np.int32)
    order = ordered >> 1
    order &= (1 << width) - 1
    ordered >>= width + 1
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    lengths = np.diff(np.append(starts, len(branches)))
    summed = np.cumsum(ones, dtype=np.int32)
    summed -= ones
    summed -= np.repeat(summed[starts], lengths)
    places = np.arange(len(branches), dtype=np.int32)
    places -= np.repeat(places[starts], lengths)
    before = np.empty(len(branches), np.complex64)
    before.real, before.imag = places, summed
    found = np.empty_like(before)
    found[order] = before
    return found.real.copy(), found.imag.copy()


def _chance(ones: np.ndarray, seen: np.ndarray, parent: np.ndarray, weight: float) -> np.ndarray:
    """Chance of a one from its count, the node's count and the parent's chance."""
    return np.clip((ones + weight * parent) / (seen + weight), 1e-6, 1 - 1e-6)


def _odds(chance: np.ndarray) -> np.ndarray:
    return np.log(chance / (1 - chance))


def _mixed(odds: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Chance from log-odds [predictor, bit] and each bit's row of weights [predictor, row]."""
    total = odds[0] * weights[0].take(rows)
    for odd, weight in zip(odds[1:], weights[1:]):
        total += odd * weight.take(rows)
    return 1 / (1 + np.exp(np.clip(-total, -16, 16)))


class Reader:
    """Reads texts with fixed counters; what it learns from a text ends with the text."""

    def __init__(self, code: Code, counters: np.ndarray):
        self.code = code
        general, hashed = np.split(counters, [len(code.lengths)])
        self.general = _chance(general[:, 1], general.sum(axis=1), np.float32(0.5), PARENT_WEIGHT).astype(np.float32)
        # Both counters of a node are looked up as one number.
        self.tables = np.ascontiguousarray(hashed, np.float32).view(np.complex64).reshape(HASHED, -1)

    def predictions(self, hashes: np.ndarray, lengths: np.ndarray, branches: np.ndarray, place: np.ndarray, trained: np.ndarray, own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds [predictor, bit] of the branches that are taken, and each bit's gate.

        ``trained`` marks words that the counters include; each is left out of
        its contexts' counts when they predict it.  ``own`` holds the branches that the first
        text took in earlier chunks.
        """
        seen, ones = earlier_branches(place, branches)
        if own is not None:
            first = np.flatnonzero(place == place[0])
            ones[first] += own[branches[first] | 1]
            seen[first] += own[branches[first]] + own[branches[first] ^ 1]
        odds, gate = np.empty((HASHED + 2, len(branches)), np.float32), np.empty(len(branches), np.int8)
        ends = np.append(0, np.cumsum(lengths))
        for at in range(0, len(lengths), CACHED_WORDS):
            words = slice(at, at + CACHED_WORDS)
            bits = slice(ends[at], ends[words][-1] + lengths[words][-1])
            leave = np.repeat(trained[words].astype(np.float32), lengths[words])
            gate[bits] = self.look_up(hashes[:, words], lengths[words], branches[bits], leave, ones[bits], seen[bits], odds[:, bits])
        return odds, gate

    def look_up(self, hashes: np.ndarray, lengths: np.ndarray, branches: np.ndarray, leave: np.ndarray, own_ones: np.ndarray, own_seen: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """Fill in the log-odds of some words' branches; returns their gates."""
        bits = (branches & 1).astype(np.float32)
        leave_one = leave * bits
        leave_zero = leave - leave_one
        general = chance = self.general.take(branches >> 1)
        odds[0] = _odds(chance)
        gate = np.zeros(len(branches), np.int8)
        for k, (table, slots) in enumerate(zip(self.tables, hashed_nodes(hashes, lengths, branches))):
            counts = table.take(slots)
            ones = np.maximum(counts.imag - leave_one, 0)
            seen = np.maximum(counts.real - leave_zero, 0)
            seen += ones
            chance = _chance(ones, seen, chance, PARENT_WEIGHT)
            odds[k + 1] = _odds(chance)
            if k:
                gate = gate * np.int8(3) + (seen > 0) + (seen > FAMILIAR)
        odds[-1] = _odds(_chance(own_ones, own_seen, general, OWN_PARENT_WEIGHT))
        # From the odds of a one to those of the branch that is taken.
        odds *= 2 * bits - 1
        return gate * np.int8(3) + (own_seen > 0) + (own_seen > FAMILIAR)

    def parts(self, symbols: np.ndarray, owners: np.ndarray, trained: np.ndarray) -> Iterator[tuple]:
        """(texts, longest first, each bit's place among them, ends of blocks, log-odds, gates) of all texts, a chunk at a time.

        The first blocks of all texts in a chunk come first, then the second ones, and so on.
        """
        own, last = None, -1
        for part, hashes in chunks(self.code, symbols, owners):
            owner = owners[part]
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            n_words = np.diff(np.append(begins, len(owner)))
            block = (np.arange(len(owner)) - np.repeat(begins, n_words)) // BLOCK_WORDS
            order = np.argsort(block.astype(np.int16), kind="stable")
            longest = np.argsort(-n_words, kind="stable")
            texts = owner[begins[longest]]
            first, latest = np.argsort(longest)[[0, -1]]
            lengths, branches = spell(self.code, symbols[part][order])
            ends = np.cumsum(lengths)[np.cumsum(np.bincount(block)) - 1]
            place = np.repeat(np.repeat(np.argsort(longest), n_words)[order], lengths)
            carried = own if texts[first] == last else None
            yield texts, place, ends, *self.predictions(hashes[:, order], lengths, branches, place, trained[part][order], carried)
            if part.stop < len(symbols) and owners[part.stop] == texts[latest]:
                more = np.bincount(branches[place == latest], minlength=2 * len(self.code.lengths))
                own, last = more + (carried if carried is not None and first == latest else 0), texts[latest]

    def log10(self, symbols: np.ndarray, owners: np.ndarray, trained: np.ndarray, n_texts: int) -> np.ndarray:
        """Log10 probability of each text; ``owners`` numbers the words' texts from 0, in order."""
        total = np.zeros(n_texts)
        weights = np.tile(np.array(FIRST_WEIGHTS, np.float32)[:, None, None], (n_texts, GATES))
        for texts, place, ends, odds, gate in self.parts(symbols, owners, trained):
            rows = place * GATES + gate
            used = weights[:, texts].reshape(len(weights), -1)
            chances = np.empty(len(rows), np.float32)
            begin = 0
            for end in ends:
                now = slice(begin, end)
                row, odd = rows[now], odds[:, now]
                chances[now] = chance = _mixed(odd, used, row)
                missed = 1 - chance
                # Texts that have ended by now come last and need no refinement.
                times = np.maximum(np.bincount(row), 1)
                pace = RATE / np.sqrt(times)
                for weight, o in zip(used, odd):
                    weight[: len(times)] += (pace * np.bincount(row, o * missed)).astype(np.float32)
                begin = end
            weights[:, texts] = used.reshape(len(weights), -1, GATES)
            total[texts] += np.bincount(place, np.log10(chances), len(texts))
        return total
