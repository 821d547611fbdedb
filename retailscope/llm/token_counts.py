"""Number of tokens per document, for budgets and context limits.

Texts are cut into pieces that an encoder treats on their own.  The lengths
of frequent pieces are broadcast as one small table; a worker encodes the
rest itself and remembers them.  Pieces are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.common import read_documents, text_rows, tokenizer_path
from retailscope.llm.tokens import PieceCache, piece_cache

# Entries of the broadcast table; at most 64 characters each, so under 10 MB.
FREQUENT_PIECES = 50_000
# About how many documents are read to choose those entries.  They affect speed only: every
# length is the encoder's own, in the table or not.
WARM_UP_DOCUMENTS = 20_000


class _Lengths(PieceCache):
    """Piece -> number of its ids, beginning from the broadcast table."""

    pack = staticmethod(len)

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(path)
        self.frequent = frequent
        self.update(frequent)

    def clear(self) -> None:
        super().clear()
        self.update(self.frequent)

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.pattern.findall(text))) if text else 0


_workers_lengths: dict[tuple, _Lengths] = {}


def _lengths(path: str, table) -> _Lengths:
    """This worker's lengths for one broadcast table, kept between its tasks."""
    key = (path, table.id if hasattr(table, "id") else id(table))
    if key not in _workers_lengths:
        _workers_lengths.clear()
        _workers_lengths[key] = _Lengths(path, table.value)
    return _workers_lengths[key]


def frequent_piece_lengths(docs: DataFrame, tokenizer: str) -> dict[str, int]:
    """The most frequent pieces of some documents and their numbers of tokens.

    Every task names its own most frequent pieces, so only short summaries
    are added up.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern, seen = piece_cache(tokenizer).pattern, Counter()
        for _, texts in text_rows(batches):
            for text in texts:
                seen.update(p for p in pattern.findall(text or "") if len(p) <= 64)
            if len(seen) > 4 * FREQUENT_PIECES:
                seen = Counter(dict(seen.most_common(FREQUENT_PIECES)))
        top = seen.most_common(FREQUENT_PIECES)
        yield pa.RecordBatch.from_pydict({"piece": pa.array([p for p, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    share = min(1.0, WARM_UP_DOCUMENTS / max(docs.count(), 1))
    some = docs.select("doc_id", "text").sample(share, seed=0)
    pieces = some.mapInArrow(summarise, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    top = pieces.orderBy(F.desc("n"), "piece").limit(FREQUENT_PIECES).collect()
    lengths = _Lengths(tokenizer, {})
    return {row.piece: lengths[row.piece] for row in top}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Whole texts are counted, without added special tokens; a null text
    counts as an empty one, with no bytes and no tokens.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_piece_lengths(docs, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(tokenizer, table)
        for doc_ids, texts in text_rows(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_bytes": pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()),
                "n_tokens": pa.array([lengths.count(t) for t in texts], pa.int64()),
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole corpus, marking documents beyond a context of 1,024 tokens."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), limit=1024)
