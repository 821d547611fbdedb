"""How probable a language model finds each document.

Texts are read as rows of symbols by a model that mixes bit predictions of
several contexts and adapts to each text.  It has symbols for frequent words;
which other word stands in a place follows from how often that word occurs in
all training documents and from a model of spelling, and is looked up by a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.bit_mixing import BUCKETS, GATES, ORDERS, SLOT_BITS, SpellingModel, count_bits, fit_mixing, leans_if_new
from retailscope.llm.common import blank_separated_words, read_documents, stored, text_rows
from retailscope.llm.context_mixing import Code, Reader, count_branches, huffman_code

# A word has its own symbol if at least one in so many training words is this word,
# so there are never more symbols than this.
RAREST_SYMBOL = 1 << 19
# Distinct words from which one task learns mixing weights of spelling.
LEARNED_TOGETHER = 100_000
HELD_WORDS = 200_000
HASH_SEED = 42
# Few enough that a group of very long texts fits in memory.
READ_TOGETHER = 64
# Tables of counters travel between tasks in so many parts.
COUNTER_PARTS = 1024


def is_held_out(doc_id: int | None) -> bool:
    """Every fifth document by the checksum of its id is kept out of training."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): every distinct word and how often it occurs in training documents."""

    def rows(counts: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for doc_ids, texts in text_rows(batches):
            for doc_id, text in zip(doc_ids, texts):
                words = blank_separated_words(text)
                counts.update(dict.fromkeys(words, 0) if is_held_out(doc_id) else words)
            if len(counts) > HELD_WORDS:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def counter_parts(totals: np.ndarray) -> pa.RecordBatch:
    """One task's counters in parts, for :func:`added_counters`."""
    parts = np.array_split(totals.ravel().astype(np.int64), COUNTER_PARTS)
    return pa.RecordBatch.from_pydict({"part": pa.array(range(COUNTER_PARTS), pa.int32()), "counts": pa.array([p.tobytes() for p in parts], pa.binary())})


def added_counters(counted: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' ``size`` counters; only sums reach the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(sums.keys(), pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    sums = counted.repartition("part").mapInArrow(add, counted.schema).toArrow().sort_by("part")
    return np.concatenate([np.frombuffer(counts.as_buffer(), np.int64) for counts in sums["counts"]]) if len(sums) else np.zeros(size, np.int64)


def fit_spelling(known: DataFrame, counters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """What each part of the distinct words teaches about mixing; every word is in one part, chosen by its hash."""
    shared = known.sparkSession.sparkContext.broadcast(leans_if_new(counters))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [word for batch in batches for word in batch.column(0).to_pylist()]
        if words:
            weights, right = fit_mixing(shared.value, words)
            yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.ravel()]), "right": pa.array([right.ravel()])})

    place = F.xxhash64("word")
    dealt = known.repartition(-(-known.count() // LEARNED_TOGETHER) or 1, place).sortWithinPartitions(place, "word")
    fits = dealt.mapInArrow(fit, "weights array<double>, right array<double>").collect()
    return [(np.array(f["weights"]).reshape(GATES, -1), np.array(f["right"]).reshape(GATES, BUCKETS, 2)) for f in fits]


def spelling_model(words: DataFrame) -> SpellingModel:
    """Fit the spelling of all training words; tasks count bits and learn, and only sums and weights reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ORDERS), 1 << SLOT_BITS, 2), np.int64)
        for batch in batches:
            found = batch.column(0).to_pylist()
            if found:
                total += count_bits(found)
        yield counter_parts(total)

    known = words.where("n > 0").select("word")
    counted = known.mapInArrow(count, "part int, counts binary")
    counters = added_counters(counted, len(ORDERS) * 2 << SLOT_BITS).reshape(len(ORDERS), -1, 2)
    return SpellingModel(counters, fit_spelling(known, counters))


def spell_words(words: DataFrame, model: SpellingModel) -> DataFrame:
    """Add ``spelled``, the log10 probability of each word's spelling."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = np.maximum(shared.value.log10(batch.column("word").to_pylist()), -290)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelled)], names=["word", "n", "spelled"])

    return words.mapInArrow(spell, "word binary, n long, spelled double")


@dataclass
class Symbols:
    """Numbers of the frequent words; three more stand for the end, for another word again and for a new other word."""

    numbers: dict[bytes, int]
    base: np.ndarray  # log10 share of each frequent word and of the end
    end_known: bool

    def read(self, text: str | None) -> tuple[np.ndarray, dict[bytes, int], float]:
        """The text's symbols, how often it has each other word, and the log10 chance of picking the repeated ones."""
        end = len(self.numbers)
        words = blank_separated_words(text)
        found = np.fromiter(map(self.numbers.get, words, repeat(end + 2)), np.int32, len(words))
        others, picked = {}, 0.0
        for place in np.flatnonzero(found == end + 2).tolist():
            word = words[place]
            if word in others:
                others[word] += 1
                picked -= log10(len(others))
                found[place] = end + 1
            else:
                others[word] = 1
        return np.append(found, np.int32(end)), others, picked


def signed_hashes(words: dict[bytes, int]) -> np.ndarray:
    """Hashes of words, as Spark's xxhash64 gives them."""
    return np.array([xxhash.xxh64_intdigest(w, HASH_SEED) for w in words], np.uint64).view(np.int64)


def read_texts(docs: DataFrame, symbols: Symbols) -> DataFrame:
    """One row per text: its symbols, what word counts say about them, and its other words by hash."""
    shared = docs.sparkSession.sparkContext.broadcast(symbols)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_symbols = shared.value
        end = len(known_symbols.numbers)
        for doc_ids, texts in text_rows(batches, READ_TOGETHER):
            rows = [known_symbols.read(text) for text in texts]
            frequent = [found[found <= end] for found, _, _ in rows]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "held_out": pa.array(map(is_held_out, doc_ids), pa.bool_()),
                "n_bytes": pa.array([len(text.encode("utf-8", "replace")) if text else 0 for text in texts], pa.int64()),
                "n_tokens": pa.array([len(found) for found, _, _ in rows], pa.int64()),
                "n_known": pa.array([len(f) - (not known_symbols.end_known) for f in frequent], pa.int64()),
                "base_score": pa.array([float(known_symbols.base[f].sum()) for f in frequent]),
                "picked": pa.array([float(picked) for _, _, picked in rows]),
                "symbols": pa.array([found for found, _, _ in rows], pa.list_(pa.int32())),
                "hash": pa.array([signed_hashes(others) for _, others, _ in rows], pa.list_(pa.int64())),
                "times": pa.array([list(others.values()) for _, others, _ in rows], pa.list_(pa.int64())),
            })

    schema = "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, base_score double, picked double, symbols array<int>, hash array<long>, times array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, schema)


def symbol_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(batch, symbols, owners) of a few texts at a time from batches whose first column holds the symbols."""
    for batch in batches:
        for at in range(0, batch.num_rows, READ_TOGETHER):
            part = batch.slice(at, READ_TOGETHER)
            texts = part.column(0)
            yield part, texts.flatten().to_numpy(), np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))


def count_contexts(training: DataFrame, code: Code) -> np.ndarray:
    """Counters [counter, bit] over all training texts; tasks count and only sums per counter reach the driver."""
    shared = training.sparkSession.sparkContext.broadcast(code)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((shared.value.size, 2), np.uint32)
        for _, symbols, owners in symbol_rows(batches):
            count_branches(shared.value, symbols, owners, totals)
        yield counter_parts(totals)

    counted = training.select("symbols").mapInArrow(count, "part int, counts binary")
    return added_counters(counted, 2 * code.size).reshape(-1, 2).astype(np.float32)


def score_symbols(texts: DataFrame, reader: Reader) -> DataFrame:
    """(doc_id, score): log10 probability of each text's symbols."""
    shared = texts.sparkSession.sparkContext.broadcast(reader)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, symbols, owners in symbol_rows(batches):
            trained = ~np.array(part.column("held_out").to_pylist(), bool)
            found = shared.value.log10(symbols, owners, trained[owners], part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return texts.select("symbols", "held_out", "doc_id").mapInArrow(score, "doc_id long, score double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text under a model of the training documents.

    Texts are lower-cased words between blanks and an end sign.  ``base_score``
    uses word counts alone, ``score`` the whole model; ``bits_per_byte`` is
    the latter as a code length.  Training documents are scored as if the word
    to be predicted had not been counted in its context, so they compare with
    others.  A null or empty text is its end sign alone.  Rows with a null
    ``doc_id`` count as one document.
    """
    words = stored(count_words(docs), "text-scores")
    ends = docs.select(F.count_if(~F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)))).first()[0]
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    n_tokens, n_types = known[0] + ends, known[1] + (ends > 0)

    least = max(2, -(-n_tokens // RAREST_SYMBOL))
    frequent = words.where(F.col("n") >= least).toArrow().sort_by("word")
    counts = np.append(frequent["n"].to_numpy(), ends)
    other_tokens, other_types = int(n_tokens - counts.sum()), max(n_types - len(counts), 1)
    code = huffman_code([*counts.tolist(), other_tokens // 8 + 1, other_tokens + 1])
    general = n_tokens + 0.5 * (n_types + 1)
    symbols = Symbols({w: i for i, w in enumerate(frequent["word"].to_pylist())}, np.log10((counts + 0.5) / general), ends > 0)
    texts = stored(read_texts(docs, symbols), "text-scores")
    reader = Reader(code, count_contexts(texts.where("not held_out"), code))

    others = words.where(F.col("n") < least)
    spelled = spell_words(others, spelling_model(words)).select(F.xxhash64("word").alias("hash"), "n", "spelled")
    rare = texts.select("doc_id", "held_out", F.inline(F.arrays_zip("hash", "times"))).join(spelled, "hash")
    elsewhere = F.col("n") - F.when(F.col("held_out"), 0).otherwise(F.col("times"))
    zero = F.lit(0).cast("long")
    looked_up = rare.select(
        "doc_id", "held_out", zero.alias("n_bytes"), zero.alias("n_tokens"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.log10((F.col("n") + 0.5) / general)).alias("base_score"),
        F.log10((elsewhere + other_types * F.pow(F.lit(10.0), "spelled")) / (other_tokens + other_types)).alias("score"),
    )
    read = score_symbols(texts, reader).select(
        "doc_id", F.lit(False).alias("held_out"), *[zero.alias(c) for c in ("n_bytes", "n_tokens", "n_known")], F.lit(0.0).alias("base_score"), "score"
    )
    counted = texts.select("doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "base_score", F.col("picked").alias("score"))
    return counted.unionByName(looked_up).unionByName(read).groupBy("doc_id").agg(
        F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"),
        F.try_divide(-F.sum("score") * float(np.log2(10)), F.sum("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document of the corpus."""
    return score_texts(read_documents(spark, data_dir))
