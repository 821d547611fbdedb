"""Token ids of a corpus as Arrow files with random access.

Documents are laid end to end in ascending ``doc_id`` order and cut into
sequences of equal length.  A file holds record batches with two columns of
fixed-size lists, ``tokens`` and ``mask`` (false on the filling of a file's
last sequence), uncompressed: a trainer maps a file into memory and takes
sequence *i* as a slice, without decoding anything before it.

Next to the files lies a Parquet index: for each document its file, the place
of its first token there and its number of tokens.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.llm.common import read_documents, text_rows, tokenizer_path
from retailscope.llm.tokens import id_type, packed, piece_cache
from retailscope.sources.storage import new_run_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64
INDEX_SCHEMA = "doc_id long, file string, first long, n_tokens long"


class _SequenceFile:
    """Collects ids and writes them out a record batch at a time."""

    def __init__(self, path: str, length: int, dtype: str):
        self.length, self.dtype = length, np.dtype(dtype)
        self.schema = pa.schema([
            ("tokens", pa.list_(pa.from_numpy_dtype(self.dtype), length)),
            ("mask", pa.list_(pa.bool_(), length)),
        ])
        files, name = arrow_fs.FileSystem.from_uri(path)
        files.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.sink = files.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        full = self.length * SEQUENCES_PER_BATCH
        if self.n_waiting >= full:
            joined = np.concatenate(self.waiting)
            cut = len(joined) - len(joined) % full
            for at in range(0, cut, full):
                self._write(joined[at : at + full], full)
            self.waiting, self.n_waiting = [joined[cut:].copy()], len(joined) - cut

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < n_real)
        lists = [pa.FixedSizeListArray.from_arrays(column, self.length) for column in (pa.array(ids), mask)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            filled = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
            filled[: len(ids)] = ids
            self._write(filled, len(ids))
        self.writer.close()
        self.sink.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH) -> None:
    """Encode every text of ``docs`` (doc_id, text) into token files under ``folder``.

    A null or empty text is its end id alone.  Ids are stored in 16 bits when
    the vocabulary fits.  Each task writes one file under a name of its own
    and the index names only files of tasks that succeeded, so a repeated
    task does no harm.  No documents give an empty index and no files.
    """
    dtype = id_type(tokenizer, end_id)
    end = packed([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, out, first = piece_cache(tokenizer), None, 0
        name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.arrow"
        for doc_ids, texts in text_rows(batches):
            out = out or _SequenceFile(f"{folder}/tokens/{name}", length, dtype)
            firsts, counts = [], []
            for text in texts:
                ids = np.frombuffer(cache.encode(text) + end, "<u4")
                out.add(ids)
                firsts.append(first)
                counts.append(len(ids))
                first += len(ids)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "file": pa.array([name] * len(doc_ids), pa.string()),
                "first": pa.array(firsts, pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
            })
        if out:
            out.close()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


class TokenFile:
    """Random access to the ids of one token file."""

    def __init__(self, path: str):
        files, name = arrow_fs.FileSystem.from_uri(path)
        local = isinstance(files, arrow_fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(name) if local else files.open_input_file(name))
        self.length = self.reader.schema.field("tokens").type.list_size

    def sequence_batch(self, number: int) -> np.ndarray:
        """The ids of one record batch as a view of the file."""
        return self.reader.get_batch(number).column("tokens").flatten().to_numpy()

    def ids(self, first: int, count: int) -> Iterator[np.ndarray]:
        """Ids ``first`` to ``first + count`` in slices that follow the record batches."""
        size = self.length * SEQUENCES_PER_BATCH
        while count > 0:
            number, at = divmod(first, size)
            part = self.sequence_batch(number)[at : at + count]
            yield part
            first, count = first + len(part), count - len(part)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The document index with ``start``: the ids of all documents before each one.

    Files follow ``doc_id`` order by name, so a running total over one row
    per file gives each file's share of ``start``.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
        .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    return index.join(F.broadcast(files), "file").withColumn("start", F.col("before") + F.col("first")).drop("before")


def document_checksums(index: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids back from the files and digest them.

    ``ids_crc32`` is the crc32 of the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, name = None, None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    opened, name = TokenFile(f"{folder}/tokens/{file}"), file
                crc = 0
                for ids in opened.ids(first, count):
                    crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                sums.append(crc)
            kept = batch.select(["doc_id", "start", "n_tokens"])
            yield kept.append_column("ids_crc32", pa.array(sums, pa.int64()))

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report every document as read back from them."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return document_checksums(read_index(spark, folder), folder)
