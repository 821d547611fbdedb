"""Passages that also stand in an earlier document, removed byte by byte.

Every string of 50 bytes has a key: the smallest hash of the 18-byte groups in
it.  Equal strings have equal keys, and neighbouring strings mostly share one,
so a document is a row of short segments, one per key.  Keys that occur in one
document only cannot hold a repeat.  The other segments meet by key, and each
task sorts the suffixes of its segments and walks their Burrows-Wheeler
transform: starting from the empty string, intervals of equal prefixes are
extended backwards by one byte at a time, breadth first, which finds the places
where neighbouring suffixes share 0, 1, 2, ... bytes in that order.  After 50
steps the suffixes not yet told apart share 50 bytes or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.common import read_documents, stored
from retailscope.operators.joins import join_small

PASSAGE_BYTES = 50
GROUP_BYTES = 18
# Repeated keys up to this many are marked in a table that all tasks get; more are joined.
BROADCAST_KEYS = 1 << 28
# The table has 16 to 32 bits per key, but no more than 2 to this power (64 MB).
TABLE_BITS = 29
# Bits of a key from which its places in the table are read.
PLACE_SHIFTS = (15, 32)
# Keys in more segments than this are split: each of their strings gets a key of its own.
COMMON_SEGMENTS = 2_000
# Bytes looked at together: small enough for a processor's cache.
BLOCK_BYTES = 1 << 17
# Bytes of segments whose suffixes are sorted together.
SORTED_BYTES = 1 << 19
# Segments a task remembers, to pass on one row for those that many of its documents share.
KNOWN_SEGMENTS = 200_000

MULTIPLIER = 0x9E3779B97F4A7C15
# Random 64-bit value per byte.
BYTE_HASHES = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64)


def string_keys(text: np.ndarray, length: int, group: int) -> np.ndarray:
    """Key of each string of ``length`` bytes: the smallest hash of the ``group``-byte groups in it."""
    hashes, size = BYTE_HASHES[text], 1
    whole, covered = None, 0
    while size <= group:
        step = np.uint64(pow(MULTIPLIER, size, 1 << 64))
        if group & size:
            whole = hashes if whole is None else whole[: len(hashes) - covered] * step + hashes[covered:]
            covered += size
        if 2 * size <= group:
            hashes = hashes[:-size] * step + hashes[size:]
        size *= 2
    whole = whole ^ (whole >> np.uint64(29))
    whole *= np.uint64(0xBF58476D1CE4E5B9)
    whole ^= whole >> np.uint64(32)
    width = length - group + 1
    n, size = len(whole) - width + 1, 1
    while 2 * size <= width:
        whole = np.minimum(whole[:-size], whole[size:])
        size *= 2
    return np.minimum(whole[:n], whole[width - size : width - size + n])


def keyed_segments(texts: list[bytes], length: int, group: int) -> Iterator[tuple]:
    """(text number, place, bytes, starts, stops, keys): neighbouring string starts that share a key.

    Texts are cut into blocks; ``place`` is where the block's bytes begin in
    the text, and ``starts`` and ``stops`` count from there.
    """
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, BLOCK_BYTES):
            part = text[at : at + BLOCK_BYTES + length - 1]
            keys = string_keys(np.frombuffer(part, np.uint8), length, group)
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            yield number, at, part, starts, np.append(starts[1:], len(keys)), keys[starts]


def sorted_suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of the suffixes of a circular text in the order of their first ``length`` bytes."""
    n = len(text)
    bits = n.bit_length()
    # Up to 2 MB, places stand in the low bits of the numbers sorted: sorting values is faster than sorting places by them.
    packed = 3 * bits <= 64
    shift, places, size = np.uint64(bits), np.arange(n, dtype=np.uint64), (64 - bits) // 8 if packed else 8
    around, keys = np.resize(text, n + size), np.zeros(n, np.uint64)
    for i in range(size):
        keys = keys << np.uint64(8) | around[i : i + n]
    while True:
        if packed:
            keys = keys << shift | places
            keys.sort()
            order = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
            keys >>= shift
        else:
            order = np.argsort(keys)
            keys = keys[order]
        if size >= length:
            return order
        ranks = np.empty(n, np.uint64)
        ranks[order] = np.cumsum(np.concatenate(([False], keys[1:] != keys[:-1])))
        step = min(size, length - size)
        keys = ranks << shift | np.roll(ranks, -step)
        size += step


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in sorted order shares less than ``length`` bytes with the one before it.

    An interval holds the suffixes that begin with one string.  The bytes
    before them, read from the Burrows-Wheeler transform, lead to the intervals
    of all strings one byte longer.  The end of an interval is a place where
    that many bytes less one are shared; intervals whose end is known already
    are not followed any further.
    """
    n = len(text)
    transform = text[order - 1]
    by_byte = np.argsort(transform, kind="stable").astype(np.int32)
    target = np.empty(n, np.int32)
    target[by_byte] = np.arange(n, dtype=np.int32)
    same = transform[by_byte[1:]] == transform[by_byte[:-1]]
    following, previous = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    apart = np.zeros(n + 1, bool)
    apart[[0, n]] = True
    low, high = np.array([0], np.int32), np.array([n], np.int32)
    for _ in range(length):
        sizes = high - low
        before = np.cumsum(sizes, dtype=np.int32) - sizes
        at = np.arange(int(sizes.sum()), dtype=np.int32) + np.repeat(low - before, sizes)
        ends = np.sort(target[at[following[at] >= np.repeat(high, sizes)]]) + 1
        starts = np.sort(target[at[previous[at] < np.repeat(low, sizes)]])
        new = ~apart[ends]
        low, high = starts[new], ends[new]
        apart[high] = True
    return apart[:n]


def repeated_starts(segments: list[bytes], ranks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, first): for every byte of the joined segments the smallest rank whose segment holds the string starting there.

    ``ranks`` has the smallest rank of each segment, ``offsets`` where each
    begins.  Starts too near a segment's end for a whole string get the largest value.
    """
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    offsets = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(segments), np.uint8)
    owner = np.repeat(ranks, sizes)
    whole = np.arange(len(text)) - np.repeat(offsets, sizes) <= np.repeat(sizes - length, sizes)
    owner[~whole] = np.iinfo(np.int64).max
    order = sorted_suffixes(text, length)
    groups = np.flatnonzero(shared_prefixes(text, order, length))
    least = np.minimum.reduceat(owner[order], groups)
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(least, np.diff(np.append(groups, len(text))))
    first[~whole] = np.iinfo(np.int64).max
    return offsets, first


def _identified(docs: DataFrame) -> DataFrame:
    """(rank, version, bytes): documents in their order; rows with one id but other texts stay apart."""
    text = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"), F.xxhash64(text).alias("version"), text.alias("bytes"))


def _texts(batches: Iterator[pa.RecordBatch], size: int = 64) -> Iterator[list[list]]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield [column.to_pylist() for column in batch.slice(at, size).columns]


def repeated_keys(rows: DataFrame, length: int, group: int) -> DataFrame:
    """(key, common) of the string keys that occur in more than one document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranks, texts in _texts(batches):
            found = [(keys.view(np.int64), np.full(len(keys), ranks[number])) for number, *_, keys in keyed_segments(texts, length, group)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["key", "rank"])

    counted = rows.select("rank", "bytes").mapInArrow(keys, "key long, rank long").groupBy("key").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last"), F.count("*").alias("n")
    )
    return counted.where("first < last").select("key", (F.col("n") > COMMON_SEGMENTS).alias("common"))


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def marked_keys(repeated: DataFrame, n: int) -> np.ndarray:
    """A table [part, byte] of bits: each repeated key marks two places in one part.

    Both places of another key may be marked by chance.  Its segments are then
    compared for nothing, but no repeat is lost.
    """
    n_parts = 1 << min(max((16 * n).bit_length(), 15), TABLE_BITS) - 15
    part = F.col("key").bitwiseAND(F.lit(n_parts - 1))
    places = [F.shiftright("key", shift).bitwiseAND(F.lit((1 << 15) - 1)) for shift in PLACE_SHIFTS]
    # Keys are dealt before they are marked, so each part of the table is made once.
    dealt = repeated.select("key", part.alias("part")).repartition("part")
    parts = dealt.groupBy("part").agg(*[F.bitmap_construct_agg(place).alias(f"bits{i}") for i, place in enumerate(places)]).toArrow()
    table = np.zeros((n_parts, 1 << 12), np.uint8)
    for number, *marks in zip(*parts.columns):
        for bits in marks:
            table[number.as_py()] |= np.frombuffer(bits.as_buffer(), np.uint8)
    return table


def are_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have both their places marked."""
    parts, found = keys & np.uint64(len(table) - 1), np.uint8(1)
    for shift in PLACE_SHIFTS:
        place = keys >> np.uint64(shift) & np.uint64((1 << 15) - 1)
        found = found & table[parts, place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)
    return found.astype(bool)


def _with_own_keys(rows: DataFrame, repeated: DataFrame, length: int, group: int) -> DataFrame:
    """Documents with the repeated keys that occur in them, for more keys than tasks can hold."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranks, versions, texts in _texts(batches):
            found = [
                (keys.view(np.int64), np.full(len(keys), ranks[number]), np.full(len(keys), versions[number]))
                for number, *_, keys in keyed_segments(texts, length, group)
            ]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["key", "rank", "version"])

    own = rows.mapInArrow(keys, "key long, rank long, version long").join(repeated, "key")
    own = own.groupBy("rank", "version").agg(F.collect_list("key").alias("keys"), F.collect_list("common").alias("common"))
    return rows.join(own, ["rank", "version"])


def repeated_segments(rows: DataFrame, length: int, group: int) -> DataFrame:
    """(key, segment, rank, version, start, stop): where strings of each document may stand in another one.

    ``segment`` holds the bytes of the strings that start from ``start`` to
    ``stop``.  It is null where the task has already met the same bytes in a
    document of lower rank: all those strings are repeats.
    """
    repeated = stored(repeated_keys(rows, length, group), "repeated-passages")
    given = None
    n_keys = repeated.count()
    if n_keys <= BROADCAST_KEYS:
        split = repeated.where("common").select("key").toArrow().column("key").to_numpy()
        given = rows.sparkSession.sparkContext.broadcast((marked_keys(repeated, n_keys), np.sort(split.view(np.uint64))))
    else:
        rows = _with_own_keys(rows, repeated, length, group)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for ranks, versions, texts, *own in _texts(batches):
            if given is not None:
                table, common = given.value
            else:
                found = np.array([k for keys in own[0] for k in keys], np.int64).view(np.uint64)
                wanted, common = np.unique(found), np.unique(found[np.array([c for flags in own[1] for c in flags], bool)])
            out: list[tuple] = []
            for number, at, part, starts, stops, keys in keyed_segments(texts, length, group):
                rank, version = ranks[number], versions[number]
                hits = np.flatnonzero(are_marked(table, keys) if given is not None else _among(keys, wanted))
                pieces = []
                for start, stop, key, split in zip(starts[hits].tolist(), stops[hits].tolist(), keys[hits].view(np.int64).tolist(), _among(keys[hits], common).tolist()):
                    if split:
                        pieces += [(i, i + 1, None) for i in range(start, stop)]
                    else:
                        pieces.append((start, stop, key))
                covered = None
                for start, stop, key in pieces:
                    segment = part[start : stop + length - 1]
                    lowest = known.get(segment)
                    if lowest is not None and lowest < rank:
                        if covered and covered[1] == start:
                            covered[1] = stop
                        else:
                            covered = [start, stop]
                            out.append((hash((version, start)), None, rank, version, at, covered))
                        continue
                    if len(known) >= KNOWN_SEGMENTS:
                        known.clear()
                    known[segment] = rank
                    if key is None:
                        key = xxhash.xxh64_intdigest(segment) - 2**63
                    out.append((key, segment, rank, version, at, (start, stop)))
            if out:
                key, segment, rank, version, at, ends = zip(*out)
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(key, pa.int64()), "segment": pa.array(segment, pa.binary()), "rank": pa.array(rank, pa.int64()),
                    "version": pa.array(version, pa.int64()), "start": pa.array([a + e[0] for a, e in zip(at, ends)], pa.int32()),
                    "stop": pa.array([a + e[1] for a, e in zip(at, ends)], pa.int32()),
                })

    return rows.mapInArrow(cut, "key long, segment binary, rank long, version long, start int, stop int")


def repeats(segments: DataFrame, length: int) -> DataFrame:
    """(rank, version, start, stop): starts of strings that also stand in a document of lower rank."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        named = rows.column("segment").combine_chunks().dictionary_encode()
        number, ranks = named.indices.to_numpy(), rows.column("rank").to_numpy()
        least = np.full(len(named.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(least, number, ranks)
        offsets, first = repeated_starts(named.dictionary.to_pylist(), least, length)
        starts = rows.column("start").to_numpy()
        sizes = rows.column("stop").to_numpy() - starts
        row = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = np.flatnonzero(first[offsets[number[row]] + within] < ranks[row])
        new = np.flatnonzero(np.concatenate(([True], (np.diff(found) != 1) | (np.diff(row[found]) != 0)))) if len(found) else found
        last = found[np.append(new[1:], len(found)) - 1] if len(found) else found
        row, start = row[found[new]], (starts[row] + within)[found[new]]
        return pa.RecordBatch.from_arrays([
            pa.array(ranks[row]), pa.array(rows.column("version").to_numpy()[row]), pa.array(start.astype(np.int32)),
            pa.array((start + last - found[new] + 1).astype(np.int32)),
        ], ["rank", "version", "start", "stop"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from rows.filter(pc.is_null(rows.column("segment"))).select(["rank", "version", "start", "stop"]).to_batches()
            waiting.append(rows.filter(pc.is_valid(rows.column("segment"))))
            if sum(part.column("segment").nbytes for part in waiting) >= SORTED_BYTES:
                rows = pa.concat_tables(waiting)
                keys = rows.column("key").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
                if whole:
                    yield compare(rows.slice(0, whole))
                waiting = [rows.slice(whole)]
        if sum(map(len, waiting)):
            yield compare(pa.concat_tables(waiting))

    met = segments.repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(expand, "rank long, version long, start int, stop int")


def whole_copies(rows: DataFrame) -> DataFrame:
    """(rank, version) of documents whose whole text is that of a document of lower rank."""
    named = rows.select("rank", "version", F.md5("bytes").alias("digest"))
    first = named.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    return join_small(named, stored(first, "repeated-passages"), "digest").where("rank > first").select("rank", "version").distinct()


def drop_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES, group: int = GROUP_BYTES) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): every document without the passages that an earlier one has.

    A byte goes if a string of ``length`` bytes that covers it also starts in
    a document with a smaller ``doc_id``.  Texts are judged as given, as UTF-8
    bytes, each on its own: no match spans two of them.  ``removed`` lists the
    (start, stop) of what went and ``kept`` the remaining bytes, which may
    begin or end within a character.  Null texts are empty.  Rows with equal
    ids do not remove each other; a null id counts as the largest.

    Of documents with the same text only the first is searched: every string of
    the others stands in it.
    """
    rows = _identified(docs)
    copies = stored(whole_copies(rows), "repeated-passages")
    found = repeats(repeated_segments(join_small(rows, copies, ["rank", "version"], "left_anti"), length, group), length)
    found = found.groupBy("rank", "version").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("starts"))
    wholly = F.array(F.struct(F.lit(0).alias("start"), F.lit(2**31 - 1).alias("stop")))
    found = found.unionByName(copies.withColumn("starts", wholly))
    marked = join_small(rows.withColumn("doc_id", F.nullif("rank", F.lit(2**63 - 1))), stored(found, "repeated-passages"), ["rank", "version"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts, starts in _texts(batches):
            removed, kept = [], []
            for text, found in zip(texts, starts):
                spans: list[list[int]] = []
                for span in (found or []) if len(text) >= length else []:
                    stop = min(span["stop"] + length - 1, len(text))
                    if spans and span["start"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], stop)
                    else:
                        spans.append([span["start"], stop])
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                removed.append([{"start": a, "stop": b} for a, b in spans])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), "kept": pa.array(kept, pa.binary()),
            })

    return marked.select("doc_id", "bytes", "starts").mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in an earlier one, and a checksum of what is left."""
    found = drop_repeated_passages(read_documents(spark, data_dir))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
