"""Groups of near-duplicate documents by SimHash fingerprints and BK-trees.

Each document gets a 64-bit fingerprint from its word shingles.  Distinct
fingerprints are sharded by shared blocks of bits; each shard forms a BK-tree,
in which a node's subtrees are keyed by their distance to it, and a search
follows only keys within the radius.  Links between distinct fingerprints are
then joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.common import blank_separated_words, read_documents, salted_join, stored, text_rows
from retailscope.llm.hamming import block_keys, connected_components, masks_for

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Members up to which a shard is searched as one tree; larger shards take the other exact way.
TREE_MEMBERS = 20_000


def simhash(words: list[bytes], shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint whose bits are those set in over half of the shingles' XXH64 hashes.

    Repeated shingles count each time.  Fewer words than a shingle are one
    shingle; no words give zero.
    """
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in map(b" ".join, shingles)], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint): the fingerprint of every text as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_rows(batches):
            prints = np.array([simhash(blank_separated_words(t), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def tree_labels(members: np.ndarray, radius: int) -> np.ndarray:
    """For each of the sorted distinct fingerprints the first member it is linked with.

    The BK-tree is built and searched in one descent: a subtree's first member
    is its node, the others are its children by their distance to it, and only
    searches whose own distance is within ``radius`` of a child's key go on
    into that child.
    """
    labels = np.arange(len(members))
    everyone = np.arange(len(members))
    stack = [(everyone, everyone)]
    while stack:
        subtree, searches = stack.pop()
        node = subtree[0]
        away = np.bitwise_count(members[searches] ^ members[node])
        linked = np.unique(labels[searches[away <= radius]])
        if len(linked) > 1:
            labels[np.isin(labels, linked)] = linked[0]
        children = subtree[1:]
        if len(children):
            keys = np.bitwise_count(members[children] ^ members[node])
            for key in np.unique(keys):
                follow = searches[(away <= key + radius) & (away + radius >= key)]
                stack.append((children[keys == key], follow))
    return labels


def shard_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    A shard's members are tied to the first member of their group instead of
    to each other.  Shards beyond ``TREE_MEMBERS`` are handed on whole as
    links from null, for :func:`midpoint_links`.
    """
    masks = masks_for(radius, prints.count())
    shards = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), masks)).alias("shard")).select("shard.*", "fingerprint")
    ordered = shards.repartition("table", "key").sortWithinPartitions("table", "key", "fingerprint")

    def links(a: np.ndarray, b: np.ndarray, known: bool = True) -> pa.RecordBatch:
        first = pa.array(a, pa.int64(), mask=None if known else np.ones(len(a), bool))
        return pa.RecordBatch.from_arrays([first, pa.array(b, pa.int64())], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held, large = None, [], False
        for batch in batches:
            table, key, prints = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero((np.diff(table) != 0) | (np.diff(key) != 0)) + 1
            starts, ends = [0, *cuts], [*cuts, len(key)]
            found_a, found_b = [], []
            for start, end in zip(starts, ends):
                if (table[start], key[start]) != held_key:
                    if not large:
                        _search_shard(held, radius, found_a, found_b)
                    held_key, held, large = (table[start], key[start]), [], False
                held.append(prints[start:end])
                if large or sum(map(len, held)) > TREE_MEMBERS:
                    large = True
                    for part in held:
                        yield links(part, part, known=False)
                    held = []
            if found_a:
                yield links(np.concatenate(found_a), np.concatenate(found_b))
        found_a, found_b = [], []
        if not large:
            _search_shard(held, radius, found_a, found_b)
        if found_a:
            yield links(np.concatenate(found_a), np.concatenate(found_b))

    return ordered.mapInArrow(search, "a long, b long")


def _search_shard(held: list[np.ndarray], radius: int, found_a: list, found_b: list) -> None:
    if sum(map(len, held)) > 1:
        members = np.concatenate(held).view(np.uint64)
        labels = tree_labels(members, radius)
        tied = labels != np.arange(len(members))
        if tied.any():
            found_a.append(members[labels[tied]].view(np.int64))
            found_b.append(members[tied].view(np.int64))


def midpoint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between fingerprints within ``radius`` bits, without comparing pairs.

    Two fingerprints up to ``radius`` bits apart share a value at most half
    that many bits (rounded up) from both.  Each is tied to the smallest
    fingerprint around every such value, so the work grows with the number
    of fingerprints even if they all lie close together.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    flips = [sum(1 << b for b in bits) for n in range(radius // 2 + 1) for bits in combinations(range(64), n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    around = prints.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("flip"))
    around = around.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    smallest = around.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("most")).where("a < most")
    return salted_join(around, smallest, "middle", how="inner").select("a", F.col("fingerprint").alias("b")).where("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``radius`` bits apart.  Null, empty and blank texts
    have fingerprint zero and are linked like any other.  A null ``doc_id``
    counts as larger than all others.  No documents give no rows.
    """
    printed = stored(fingerprints(docs, shingle), "near-duplicates")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "near-duplicates")
    links = stored(shard_links(distinct, radius), "near-duplicates")
    large = links.where("a is null").select(F.col("b").alias("fingerprint")).distinct()
    links = links.where("a is not null")
    if not large.isEmpty():
        links = links.union(midpoint_links(large, radius))
    roots = connected_components(links, "near-duplicates").withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = stored(grouped.join(first, "root").select("fingerprint", "component_id"), "near-duplicates")
    return salted_join(printed, groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(read_documents(spark, data_dir))
