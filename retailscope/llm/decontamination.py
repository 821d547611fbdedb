"""Benchmark passages in training documents, found through a positional inverted index.

The index lists where benchmark words stand in the documents.  Each half window
of a benchmark item is looked up by its rarest word, and the lists of its next
rarest words, moved by their offsets, are intersected with the places found.
Where all of them stand in place, so are the item's other words looked up.  An
unbroken run of matching words is an exact match; matches whose offsets shift
by a few words are proximity matches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.llm.common import plain_words, read_documents, stored, text_rows
from retailscope.operators.joins import join_small

WINDOW_WORDS = 13
# Share of a document's words that must lie in benchmark windows: one in 20.
CONTAMINATED_ONE_IN = 20
PROXIMITY_WORDS = 3
# Words of a half window, beside its rarest, that must stand in place before the others are looked up.
NEXT_RAREST = 2
# Slots of the word filter sent to all tasks: 2 MB however large the benchmark is.
FILTER_SLOTS = 1 << 21


def _slots(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) & (FILTER_SLOTS - 1)


def benchmark_words(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per word of each distinct item: item, item_id, place, word, slot, n_needed.

    ``n_needed`` is the length of the item's windows: ``window``, or all its
    words if it has fewer.  Items without words have no rows.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_ids, texts in text_rows(batches):
            for item_id, text in zip(item_ids, texts):
                words = plain_words(text)
                n = len(words)
                item = f"{item_id}:{zlib.crc32(b' '.join(words)):08x}:{n}"
                yield pa.RecordBatch.from_pydict({
                    "item": pa.array([item] * n, pa.string()),
                    "item_id": pa.array([item_id] * n, pa.string()),
                    "place": pa.array(range(n), pa.int32()),
                    "word": pa.array([w.decode() for w in words], pa.string()),
                    "slot": pa.array(_slots(words), pa.int32()),
                    "n_needed": pa.array([min(n, window)] * n, pa.int32()),
                })

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string")).distinct()
    return items.mapInArrow(split, "item string, item_id string, place int, word string, slot int, n_needed int")


def _in_dense_spans(marked: np.ndarray, least: int) -> np.ndarray:
    """Keep the marks of which ``least`` stand within as many words and the allowed slack."""
    span = min(least + PROXIMITY_WORDS, len(marked))
    before = np.concatenate(([0], np.cumsum(marked)))
    dense = np.flatnonzero(before[span:] - before[: len(before) - span] >= least)
    edges = np.bincount(dense, minlength=len(marked) + 1) - np.bincount(dense + span, minlength=len(marked) + 1)
    return marked & (np.cumsum(edges[: len(marked)]) > 0)


def positional_index(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, places, words): where words of the benchmark stand in each document.

    A window can only occur, exactly or nearly, where as many benchmark words
    stand close together, so words elsewhere are left out.  Items shorter than
    a window have a word filter and a length of their own.
    """
    filters = []
    for part, least in ((items.where(F.col("n_needed") == window), window), (items.where(F.col("n_needed") < window), None)):
        found = part.select("slot").distinct().toArrow().column("slot").to_numpy()
        if len(found):
            slots = np.zeros(FILTER_SLOTS, bool)
            slots[found] = True
            filters.append((np.packbits(slots), least or part.agg(F.min("n_needed")).first()[0]))
    filters = docs.sparkSession.sparkContext.broadcast(filters)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [(np.unpackbits(slots).view(bool), least) for slots, least in filters.value]
        for doc_ids, texts in text_rows(batches):
            counts, places, found = [], [], []
            for text in texts:
                words = plain_words(text)
                slots = _slots(words)
                kept = np.zeros(len(words), bool)
                for table, least in tables:
                    kept |= _in_dense_spans(table[slots], least)
                at = np.flatnonzero(kept)
                counts.append(len(words))
                places.append(at.astype(np.int32))
                found.append([words[i].decode() for i in at])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_words": pa.array(counts, pa.int64()),
                "places": pa.array(places, pa.list_(pa.int32())),
                "words": pa.array(found, pa.list_(pa.string())),
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(index, "doc_id long, n_words long, places array<int>, words array<string>")


def postings(index: DataFrame) -> DataFrame:
    """The index by word: (doc_id, word, at)."""
    zipped = F.arrays_zip(F.col("places").alias("at"), F.col("words").alias("word"))
    return index.select("doc_id", F.inline(zipped)).select("doc_id", "word", "at")


def aligned_words(lists: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, item, item_id, n_needed, shift, place): item words found where a half window's rarest word puts them.

    ``shift`` is the distance between a word's place in the document and in
    the item.  Each half window asks for its rarest words only, so one
    foreign word in a window leaves a half that is found.  Where half a window
    is found, words up to ``PROXIMITY_WORDS`` beside their places are looked up as well.
    """
    counts = lists.groupBy("word").agg(F.count("*").alias("n"))
    half = max(window // 2, 1)
    ahead = Window.partitionBy("item").orderBy("place")
    rated = items.join(counts, "word", "left").withColumn("rarity", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "word"))
    rated = rated.withColumn("rarest", F.sort_array(F.collect_list("rarity").over(ahead.rowsBetween(0, half - 1)))).withColumn(
        "n_words", F.count("*").over(Window.partitionBy("item"))
    )
    asked = rated.where(f"place + least(n_needed, {half}) <= n_words and rarest[0].n > 0").select(
        "item", F.col("rarest")[0].place.alias("place"), F.col("rarest")[0].word.alias("word"),
        F.slice("rarest", 2, NEXT_RAREST).alias("others"),
    ).distinct()
    found = join_small(lists, asked, "word").select("doc_id", "item", (F.col("at") - F.col("place")).alias("shift"), "others")
    alone = found.where("size(others) = 0").select("doc_id", "item", "shift")
    places = found.select("doc_id", "item", "shift", F.size("others").alias("n"), F.explode("others").alias("other")).select(
        "doc_id", "item", "shift", "n", F.col("other.place").alias("place"), (F.col("shift") + F.col("other.place")).alias("at"), F.col("other.word").alias("word")
    ).distinct()
    met = places.join(lists, ["doc_id", "at", "word"], "left_semi").groupBy("doc_id", "item", "shift").agg(F.count("*").alias("met"), F.min("n").alias("n"))
    found = alone.unionByName(met.where("met >= n").select("doc_id", "item", "shift")).distinct()

    def in_place(shifts: DataFrame) -> DataFrame:
        expected = join_small(shifts, items.select("item", "item_id", "n_needed", "place", "word"), "item")
        expected = expected.withColumn("at", F.col("shift") + F.col("place"))
        return expected.join(lists, ["doc_id", "at", "word"], "left_semi").select("doc_id", "item", "item_id", "n_needed", "shift", "place")

    first = stored(in_place(found), "decontamination")
    halves = first.groupBy("doc_id", "item", "shift").agg(F.count("*").alias("n"), F.first("n_needed").alias("n_needed")).where(f"n >= least(n_needed, {half})")
    beside = F.explode(F.sequence(F.col("shift") - PROXIMITY_WORDS, F.col("shift") + PROXIMITY_WORDS))
    more = halves.select("doc_id", "item", beside.alias("shift")).distinct().join(first, ["doc_id", "item", "shift"], "left_anti")
    return first.unionByName(in_place(more))


def exact_matches(aligned: DataFrame) -> DataFrame:
    """(doc_id, item_id, first, last): unbroken runs of an item's words at least a window long."""
    line = Window.partitionBy("doc_id", "item", "shift").orderBy("place")
    runs = aligned.withColumn("run", F.col("place") - F.row_number().over(line))
    runs = runs.groupBy("doc_id", "item", "shift", "run").agg(
        F.first("item_id").alias("item_id"), F.first("n_needed").alias("n_needed"), F.min("place").alias("a"), F.max("place").alias("b")
    )
    return runs.where("b - a + 1 >= n_needed").select("doc_id", "item_id", (F.col("a") + F.col("shift")).alias("first"), (F.col("b") + F.col("shift")).alias("last"))


def proximity_matches(aligned: DataFrame, slack: int = PROXIMITY_WORDS) -> DataFrame:
    """(doc_id, item_id): items of which a window's worth of words stands nearly in place.

    Neighbouring shifts at most ``slack`` words apart count together, so a few
    inserted or dropped words do not hide a passage.
    """
    line = Window.partitionBy("doc_id", "item").orderBy("shift")
    shifts = aligned.select("doc_id", "item", "shift").distinct()
    new = F.coalesce((F.col("shift") - F.lag("shift").over(line) > slack).cast("int"), F.lit(1))
    shifts = shifts.withColumn("new", new).withColumn("band", F.sum("new").over(line))
    words = aligned.join(shifts, ["doc_id", "item", "shift"]).groupBy("doc_id", "item", "band").agg(
        F.first("item_id").alias("item_id"), F.first("n_needed").alias("n_needed"), F.sort_array(F.collect_set("place")).alias("places")
    ).where("size(places) >= n_needed")
    close = f"exists(sequence(0, size(places) - n_needed), i -> places[i + n_needed - 1] - places[i] < n_needed + {slack})"
    return words.where(close).select("doc_id", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document stands in the benchmark.

    ``n_hit`` counts words inside any exact match, ``n_items`` the items
    matched exactly, ``n_near_items`` those matched at least by proximity.  A
    document is contaminated if at least one word in 20 is hit.  Null texts
    have no words and a null ``item_id`` counts as an empty one.  Without
    benchmark items nothing is hit.
    """
    items = stored(benchmark_words(benchmark, window), "decontamination")
    index = stored(positional_index(docs, items, window), "decontamination")
    aligned = stored(aligned_words(postings(index), items, window), "decontamination")
    exact = exact_matches(aligned)
    hit = exact.select("doc_id", F.explode(F.sequence("first", "last")).alias("at")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    matched = exact.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    near = proximity_matches(aligned).groupBy("doc_id").agg(F.count("*").alias("n_near_items"))
    found = near.join(hit.join(matched, "doc_id"), "doc_id", "left")
    rows = index.select("doc_id", "n_words").join(found, "doc_id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
        ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document of the corpus by the benchmark table."""
    found = contamination(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "n_near_items",
    )
