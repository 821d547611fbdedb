"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch of words with smallest period q that no neighbouring word
extends.  Short periods are found by comparing every word with the one q places
on.  Longer ones come from minimizers at several scales: at each scale the
smallest hash of a few neighbouring word groups marks a place, and inside a run
these marks recur exactly one period apart.  Equal neighbouring marks therefore
name the periods worth comparing.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.common import read_documents, text_rows

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Periods up to this are compared directly.
SHORT_PERIOD = 16
RUN = "struct<start:long,length:long,period:long>"
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:n], values[width - size : width - size + n])


def _stretches(words: np.ndarray, period: int) -> list[tuple[int, int]]:
    """(start, length) of stretches long enough for a run in which words ``period`` apart are equal."""
    same = np.zeros(len(words) - period + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
    long = lengths >= max(LEAST_WORDS, LEAST_PERIODS * period)
    return list(zip(starts[long].tolist(), lengths[long].tolist()))


def _has_smaller_period(words: np.ndarray, period: int) -> bool:
    """Whether a stretch of at least two periods repeats at a proper divisor of ``period``."""
    return any(period % d == 0 and (words[d:] == words[:-d]).all() for d in range(1, period // 2 + 1))


def long_periods(words: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
    """(text, period) for every period above SHORT_PERIOD that a run may have.

    ``words`` holds the numbered words of several texts, longest text first,
    and ``ends`` where each text ends.  A scale serves the periods from ``low``
    to ``high``: groups of ``high`` words cannot recur inside a run closer than
    its period, and a run of three periods holds the same window of groups twice.
    """
    lengths = np.diff(ends, prepend=0)
    powers = np.full(len(words), STEP, np.uint64)
    powers[:1] = 1
    noise = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    noise = (noise ^ (noise >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(noise * np.multiply.accumulate(powers), dtype=np.uint64)))
    powers[1:] = STEP_BACK
    back = np.multiply.accumulate(powers)
    found, low = set(), SHORT_PERIOD + 1
    while n_texts := int((lengths >= LEAST_PERIODS * low).sum()):
        high = low * 3 // 2
        window = 2 * low - high + 1
        n = int(ends[n_texts - 1]) - high + 1
        if n < window:
            break
        groups = (sums[high : high + n] - sums[:n]) * back[:n]
        groups ^= groups >> np.uint64(32)
        least = _sliding(groups, window, np.minimum)
        edge = np.zeros(window - 1, np.uint64)
        marks = np.flatnonzero(groups == _sliding(np.concatenate((edge, least, edge)), window, np.maximum))
        marks = marks[np.argsort(groups[marks], kind="stable")]
        apart = np.diff(marks)
        near = (groups[marks[1:]] == groups[marks[:-1]]) & (apart >= low) & (apart <= high)
        texts = np.searchsorted(ends, marks[:-1][near], "right")
        found.update(zip(texts.tolist(), apart[near].tolist()))
        low = high + 1
    return found


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, by start, then period."""
    by_length = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    names = {word: i for i, word in enumerate(dict.fromkeys(word for text in texts for word in text))}
    parts, ends, at = [], [], 0
    for rank, i in enumerate(by_length):
        parts += [np.fromiter(map(names.__getitem__, texts[i]), np.int64, len(texts[i])), [len(names) + rank]]  # a word of its own ends each text
        at += len(texts[i]) + 1
        ends.append(at)
    words, ends = np.concatenate([np.asarray(p, np.int64) for p in parts]), np.array(ends)
    found = [set() for _ in texts]
    for period in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        for start, length in _stretches(words, period):
            text = int(np.searchsorted(ends, start, "right"))
            if not _has_smaller_period(words[start : start + length], period):
                found[text].add((start - (int(ends[text - 1]) if text else 0), length, period))
    for text, period in long_periods(words, ends):
        own = words[ends[text - 1] if text else 0 : ends[text] - 1]
        if len(own) > period:
            found[text].update((s, n, period) for s, n in _stretches(own, period) if not _has_smaller_period(own[s : s + n], period))
    runs: list = [None] * len(texts)
    for rank, i in enumerate(by_length):
        runs[i] = sorted(found[rank], key=lambda run: (run[0], run[2]))
    return runs


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return b" ".join(w for w, gone in zip(words, dropped.tolist()) if not gone) if runs else b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, strongest, collapsed) for every document.

    Words are what stands between ASCII blanks.  A run is at least 24 words
    and three periods long.  ``strongest`` repeats its period most often (ties:
    first start, then shortest period) and is null without runs.  ``collapsed``
    is the text with each run cut back to its first period and one space
    between words.  Null and blank texts have no words.  Texts are judged one by one, so
    repeated rows get equal results; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_rows(batches):
            words = [text.split() if text else [] for text in texts]
            runs = find_runs(words)
            records = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            best = [min(found, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None) for found in records]
            kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "n_words": pa.array(map(len, words), pa.int64()),
                "runs": pa.array(records, pa.list_(kind)), "strongest": pa.array(best, kind),
                "collapsed": pa.array(map(_without_repeats, words, runs), pa.binary()),
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    found = rows.mapInArrow(scan, f"doc_id long, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and checksums of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of every document of the corpus."""
    return run_digests(read_documents(spark, data_dir))
