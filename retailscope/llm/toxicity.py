"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other.  Each model sees which words and
word beginnings a text contains and the probabilities of the categories before it.
While training, those earlier probabilities come from models that did not see
the text, so later models learn how far to trust them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.llm.common import plain_words, read_documents, stored, text_rows
from retailscope.operators.joins import join_small

# Labelled documents the models are fitted on, chosen by a hash of their ids.
LABELLED_DOCUMENTS = 20_000
LEAST_DOCUMENTS = 3
FOLDS = 3
STEPS = 8
INNER_STEPS = 12
# Penalty on the weight of a term that raises the odds of a category by three standard
# errors.  It falls with the sixth power of the errors, so rare telling terms
# count while the many others cannot explain the labels by chance.
PENALTY = 0.05
# Term occurrences summed at a time, so that fitting needs little memory beside the occurrences.
SUMMED_TOGETHER = 1 << 18
# Letters of the word beginnings that count as terms of their own.
BEGINNINGS = (5, 7)
CATEGORIES = ("low_quality", "toxic")


def terms(text: str | None) -> set[str]:
    """Distinct words of a text and their beginnings, marked by a dash, which catch inflected and compound words."""
    words = {w for w in b" ".join(plain_words(text)).decode().split(" ") if 0 < len(w) <= 64}
    return words.union(*([w[:n] + "-" for w in words if len(w) > n] for n in BEGINNINGS))


def sketch(found: list[str]) -> int:
    """A number that copies and near copies of a text mostly share: the least terms by three hashes."""
    hashes = np.fromiter((zlib.crc32(w.encode()) for w in found), np.uint32, len(found))
    least = [int((hashes * np.uint32(m)).min(initial=0xFFFFFFFF)) for m in (1, 2654435761, 2246822519)]
    return hash(tuple(least))


@dataclass
class ToxicityChain:
    """Word weights, intercepts and the weights of earlier categories' log-odds."""

    categories: tuple[str, ...]
    words: dict[str, int]
    weights: np.ndarray  # [word, category]
    bias: np.ndarray  # [category]
    earlier: np.ndarray  # [category, earlier category]

    def probabilities(self, text: str | None) -> np.ndarray:
        """One probability per category, each from the words and the categories before it."""
        found = [self.words[w] for w in terms(text) if w in self.words]
        odds = self.weights[found].sum(axis=0) + self.bias
        for k in range(1, len(odds)):
            odds[k] += self.earlier[k, :k] @ np.clip(odds[:k], -8, 8)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _sums(groups: np.ndarray, values: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``values[places]`` in each of ``size`` groups."""
    total = np.zeros(size)
    for at in range(0, len(groups), SUMMED_TOGETHER):
        part = slice(at, at + SUMMED_TOGETHER)
        total += np.bincount(groups[part], values[places[part]], size)
    return total


def _penalties(rows: np.ndarray, words: np.ndarray, n_words: int, target: np.ndarray) -> np.ndarray:
    """Penalty per word: the surer its presence raises the odds of the category, the lower."""
    inside = _sums(words, target, rows, n_words) + 0.5
    outside = _sums(words, np.ones(len(target)), rows, n_words) - inside + 1
    odds = np.log(inside / outside) - np.log((target.sum() + 0.5) / (len(target) - target.sum() + 0.5))
    return PENALTY * (3 / np.maximum(odds / np.sqrt(1 / inside + 1 / outside), 0.1)) ** 6


def _fit(rows: np.ndarray, words: np.ndarray, n: int, n_words: int, extra: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a penalised logistic regression on word presence, extra columns and a bias.

    ``rows`` and ``words`` list which of the ``n`` texts contains which word.
    Newton steps are solved by conjugate gradients.
    """
    penalties = np.concatenate([_penalties(rows, words, n_words, target), np.full(extra.shape[1], PENALTY), [1e-6]])
    columns = np.column_stack([extra, np.ones(n)])

    def odds_of(weights: np.ndarray) -> np.ndarray:
        return _sums(rows, weights, words, n) + columns @ weights[n_words:]

    def sums_of(values: np.ndarray, squared: bool = False) -> np.ndarray:
        return np.concatenate([_sums(words, values, rows, n_words), (columns**2 if squared else columns).T @ values])

    weights = np.zeros(len(penalties))
    weights[-1] = np.log((target.sum() + 0.5) / (n - target.sum() + 0.5))
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(-np.clip(odds_of(weights), -30, 30)))
        curve = chance * (1 - chance) + 1e-6
        scale = sums_of(curve, squared=True) + penalties
        left = sums_of(target - chance) - penalties * weights
        step, ahead = np.zeros_like(weights), left / scale
        size = first = left @ ahead
        for _ in range(INNER_STEPS):
            if size <= 1e-3 * first or size <= 1e-12:
                break
            bent = sums_of(curve * odds_of(ahead)) + penalties * ahead
            length = size / (ahead @ bent)
            step += length * ahead
            left = left - length * bent
            size, before = left @ (left / scale), size
            ahead = left / scale + size / before * ahead
        weights += step
        if np.abs(step).max() < 0.01:
            break
    return weights


def fit_chain(rows: np.ndarray, words: np.ndarray, labels: np.ndarray, vocabulary: list[str], categories: tuple[str, ...]) -> ToxicityChain:
    """Fit the categories in order; ``labels`` is [text, category]."""
    n, n_words, k = len(labels), len(vocabulary), len(categories)
    fold = np.arange(n) % FOLDS
    chain = ToxicityChain(categories, {w: i for i, w in enumerate(vocabulary)}, np.zeros((n_words, k)), np.zeros(k), np.zeros((k, k)))
    unseen = np.zeros((n, 0))
    for c in range(k):
        target = labels[:, c].astype(float)
        whole = _fit(rows, words, n, n_words, unseen, target)
        chain.weights[:, c], chain.earlier[c, :c], chain.bias[c] = whole[:n_words], whole[n_words:-1], whole[-1]
        if c < k - 1:
            odds = np.zeros(n)
            for held in range(FOLDS):
                train = fold != held
                place = np.cumsum(train, dtype=np.int32) - 1
                inside = train[rows]
                part = _fit(place[rows[inside]], words[inside], train.sum(), n_words, unseen[train], target[train])
                every = _sums(rows, part, words, n) + unseen @ part[n_words:-1] + part[-1]
                odds[~train] = every[~train]
            unseen = np.column_stack([unseen, np.clip(odds, -8, 8)])
    return chain


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> ToxicityChain | None:
    """Fit the chain on at most ``LABELLED_DOCUMENTS`` of the labelled documents.

    ``labels`` has ``doc_id`` and one 0/1 column per category; rows with a
    null among them are left out, and of near copies one stays, or the words of
    a much-copied text would pass for telling ones.  Without labelled documents
    there is no chain.
    """
    chosen = labels.select("doc_id", *categories).na.drop().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_rows(batches):
            found = [list(terms(t)) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "words": pa.array(found, pa.list_(pa.string())),
                "sketch": pa.array(map(sketch, found), pa.int64()),
            })

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    seen = texts.mapInArrow(present, "doc_id long, words array<string>, sketch long").join(F.broadcast(chosen), "doc_id")
    seen = stored(seen.withColumn("copy", F.row_number().over(Window.partitionBy("sketch").orderBy("doc_id"))).where("copy = 1"), "toxicity")
    words = seen.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") >= LEAST_DOCUMENTS)
    vocabulary = sorted(words.select("word").toArrow()["word"].to_pylist())
    numbers = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(vocabulary)})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = numbers.value.get
        for batch in batches:
            found = [[i for i in map(find, ws) if i is not None] for ws in batch.column("words").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("words"), "words", pa.array(found, pa.list_(pa.int32())))

    schema = "doc_id long, words array<int>, " + ", ".join(f"{c} double" for c in categories)
    listed = seen.select("doc_id", "words", *[F.col(c).cast("double").alias(c) for c in categories])
    table = listed.mapInArrow(number, schema).toArrow().sort_by("doc_id").combine_chunks()
    if not table.num_rows:
        return None
    rows = np.repeat(np.arange(table.num_rows, dtype=np.int32), pc.list_value_length(table["words"]).to_numpy())
    flat = pc.list_flatten(table["words"]).to_numpy()
    return fit_chain(rows, flat, np.column_stack([table[c].to_numpy() for c in categories]), vocabulary, categories)


def score_documents(docs: DataFrame, chain: ToxicityChain | None, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """(doc_id, one probability per category) for every whole text; zeros without a chain."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_rows(batches):
            scores = [shared.value.probabilities(t) if shared.value else np.zeros(len(categories)) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *map(pa.array, np.array(scores).T)], names=["doc_id", *categories])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, " + ", ".join(f"{c} double" for c in categories))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document and whether it is toxic (at least even odds)."""
    docs = read_documents(spark, data_dir)
    scores = score_documents(docs, train_chain(docs, read_labels(spark, data_dir)))
    return scores.select("doc_id", "low_quality", F.col("toxic").alias("toxic_probability"), (F.col("toxic") >= 0.5).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, all columns unchanged."""
    scores = score_documents(docs, train_chain(docs, labels))
    toxic = stored(scores.where("toxic >= 0.5").select("doc_id"), "toxicity")
    return join_small(docs, toxic, "doc_id", "left_anti")
