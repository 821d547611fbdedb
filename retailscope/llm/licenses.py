"""Licence notices in documents, found by diagonal voting.

Every pair of neighbouring words of a document is joined to the places where
the pair stands in known notices.  Pairs that agree on the offset between
document and notice vote for one diagonal; neighbouring diagonals are merged,
so small changes to a notice do not hide it, and the covered share of the
notice decides.  Notices are whole licence texts and the sentences that name a licence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.llm.common import plain_words, read_documents, stored, text_rows
from retailscope.llm.licence_texts import LICENCE_TEXTS

# Short phrases that count wherever their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Openings of common public licence notices, and the labels they give.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under a creative commons attribution sharealike": "cc-by-sa",
    "this work has been dedicated to the public domain": "public-domain",
}

# Offsets this close belong to one occurrence of a notice.
MERGED_OFFSETS = 2
COVERED_SHARE = 0.75
# Notices with fewer pairs of words must be found whole: one word may be all that tells them apart.
SHORT_NOTICE = 8


def pair_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit number per pair of neighbouring words, from both words' checksums."""
    sums = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    return (sums[:-1] << np.uint64(32) | sums[1:]).view(np.int64)


def _templates() -> list[tuple]:
    """(pair, text, notice, label, is_phrase, place, n_pairs): where each pair of words stands in the notices."""
    return [
        (int(pair), f"{a.decode()} {b.decode()}", b" ".join(words).decode(), label, is_phrase, place, len(words) - 1)
        for notices, is_phrase in ((PHRASES, True), (NOTICES | LICENCE_TEXTS, False))
        for words, label in ((plain_words(text), label) for text, label in notices.items())
        for place, (pair, a, b) in enumerate(zip(pair_hashes(words), words, words[1:]))
    ]


def notice_votes(docs: DataFrame) -> DataFrame:
    """Word pairs of every document that stand in a notice, and one row besides for each document.

    Pairs are joined by their hashes, and the words themselves must be equal too.
    """
    templates = _templates()
    known = np.unique(np.array([pair for pair, *_ in templates], np.int64))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_rows(batches):
            words = [plain_words(t) for t in texts]
            counts = np.fromiter(map(len, words), np.int64, len(words))
            sizes = np.maximum(counts, 1)  # a document without words keeps one row
            flat = [word for own in words for word in own or [b""]]
            starts = np.cumsum(sizes) - sizes
            hashes = np.append(pair_hashes(flat), 0)
            found = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            found[starts + sizes - 1] = False  # the last word begins no pair
            spelled = pa.array([f"{flat[i].decode()} {flat[i + 1].decode()}" for i in np.flatnonzero(found)], pa.string())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(words)), sizes))),
                "n_words": pa.array(np.repeat(counts, sizes)), "at": pa.array((np.arange(len(flat)) - np.repeat(starts, sizes)).astype(np.int32)),
                "pair": pa.array(hashes), "text": spelled.take(pa.array(np.cumsum(found) - 1, mask=~found)),
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    every = rows.mapInArrow(pairs, "doc_id long, n_words long, at int, pair long, text string")
    places = docs.sparkSession.createDataFrame(
        templates, "pair long, text string, notice string, label string, is_phrase boolean, place int, n_pairs int"
    )
    return every.join(F.broadcast(places), ["pair", "text"], "left").where("notice is not null or at = 0").drop("text")


def notice_spans(votes: DataFrame) -> DataFrame:
    """(doc_id, label, is_phrase, first, score): occurrences of notices and phrases.

    A phrase needs all its pairs on one diagonal.  A notice is found over
    neighbouring diagonals and may lack some pairs unless it is short.
    """
    lines = votes.where("notice is not null").withColumn("shift", F.col("at") - F.col("place"))
    keys = ["doc_id", "notice", "label", "is_phrase", "n_pairs"]
    diagonals = lines.groupBy(*keys, "shift").agg(F.collect_set("place").alias("places"))
    line = Window.partitionBy("doc_id", "notice").orderBy("shift")
    apart = F.col("is_phrase") | F.coalesce(F.col("shift") - F.lag("shift").over(line) > MERGED_OFFSETS, F.lit(True))
    bands = diagonals.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(line))
    spans = bands.groupBy(*keys, "band").agg(
        F.min("shift").alias("first"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found")
    ).withColumn("score", F.col("n_found") / F.col("n_pairs"))
    needed = F.when(F.col("is_phrase") | (F.col("n_pairs") < SHORT_NOTICE), 1.0).otherwise(COVERED_SHARE)
    return spans.where(F.col("score") >= needed).select("doc_id", "label", "is_phrase", F.col("first").cast("long").alias("first"), "score")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices per document.

    ``n_base`` counts the places of the short phrases, ``first_word`` and
    ``last_word`` are the smallest and largest of them; ``labels`` adds those
    of longer notices.  ``score`` is the covered share of the best match, zero
    without one.  Null texts have no words.
    """
    votes = stored(notice_votes(docs), "licenses")
    spans = notice_spans(votes)
    phrase = F.col("is_phrase")
    found = spans.groupBy("doc_id").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    every = votes.where("at = 0").select("doc_id", "n_words").distinct()
    return every.join(found, "doc_id", "left").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document of the corpus."""
    return scan_licenses(read_documents(spark, data_dir))
