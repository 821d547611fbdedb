"""Pack documents into training sequences next to documents like them.

A document's word pieces are hashed into a vector, the vector is projected to
a few dimensions and the place there becomes one number along a Hilbert
curve, which keeps neighbours in space close on the line.  Documents are
range-sorted by that number and laid end to end, so each sequence holds
documents of similar content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.common import read_documents, stored, text_rows, tokenizer_path
from retailscope.llm.tokens import id_type, packed, piece_cache

SEQUENCE_LENGTH = 2048
HASHED_SIZE = 1024
DIMENSIONS = 4
BITS = 15
PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_numbers(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of rows of integer coordinates below ``2**bits``.

    From the highest bit down, each coordinate's bit decides whether the rest
    of the first coordinate is mirrored or swapped, which turns every
    sub-cube so that the curve stays connected; a Gray code then gives the
    order of the sub-cubes.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(n):
            high = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> bit & 1)
    return place


def _curve_places(token_lists: list[np.ndarray]) -> np.ndarray:
    """Hilbert numbers of documents given by their token ids."""
    directions = np.random.default_rng(0).standard_normal((HASHED_SIZE, DIMENSIONS))
    directions /= np.linalg.norm(directions, axis=0)
    vectors = np.array([np.bincount(ids * np.uint32(2654435761) >> np.uint32(22), minlength=HASHED_SIZE) for ids in token_lists], float)
    vectors = np.log1p(vectors)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    cells = (vectors @ directions + 1) / 2 * (1 << BITS)
    return hilbert_numbers(np.clip(cells, 0, (1 << BITS) - 1), BITS)


def encode_with_places(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, place, ids): each text's ids with the end id, and its place on the curve.

    Ids have :func:`id_type`, which halves what is written and shuffled for
    most vocabularies.
    """
    end, dtype = packed([end_id]), id_type(tokenizer, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = piece_cache(tokenizer)
        for doc_ids, texts in text_rows(batches):
            encoded = [np.frombuffer(cache.encode(text) + end, "<u4") for text in texts]
            places = _curve_places(encoded)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "place": pa.array(places, pa.int64()),
                "ids": pa.array([ids.astype(dtype).tobytes() for ids in encoded], pa.binary()),
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, place long, ids binary")


class _Packer:
    """Lays documents end to end and cuts the line into sequences."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.open: list[tuple] = []
        self.filled = 0
        self.out: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            take = min(total - start, self.length - self.filled)
            self.open.append((doc_id, start, take, ids[4 * start : 4 * (start + take)], total))
            self.filled += take
            start += take
            if self.filled == self.length:
                self._close(self.length)

    def _close(self, length: int) -> None:
        """Emit the first ``length`` open ids as one sequence."""
        offset, rest = 0, []
        for doc_id, start, count, ids, total in self.open:
            take = min(count, length - offset)
            if take:
                self.out.append((doc_id, start, take, ids[: 4 * take], total, self.sequence, offset))
                offset += take
            if take < count:
                rest.append((doc_id, start + take, count - take, ids[4 * take :], total))
        self.open, self.filled = rest, self.filled - length
        self.sequence += 1

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, which need no filling."""
        while self.filled:
            self._close(1 << self.filled.bit_length() - 1)

    def take_rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.out)) or [()] * 7
        self.out = []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of documents with their sequence, their offset in it and their ids.

    Every id of every document lies in exactly one piece.  All sequences are
    full; the end of each partition's line is cut into shorter ones at powers
    of two.  A null or empty text is its end id alone.  Equal texts share one
    place on the curve and are kept apart by ``doc_id``, so no group of copies
    has to fit into one partition.
    """
    encoded = stored(encode_with_places(docs, tokenizer, end_id), "packing")
    dtype = id_type(tokenizer, end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 40)
        for doc_ids, texts in text_rows(batches):
            for doc_id, ids in zip(doc_ids, texts):
                packer.add(doc_id, np.frombuffer(ids, dtype).astype("<u4").tobytes())
            yield packer.take_rows()
        packer.finish()
        yield packer.take_rows()

    line = encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return line.select("doc_id", "ids").mapInArrow(pack, PIECES_SCHEMA)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their crc32."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus packed into sequences of 2,048 tokens, one row per piece of a document."""
    return with_checksums(pack_documents(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), end_id=1))
