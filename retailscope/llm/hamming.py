"""Finding 64-bit fingerprints that differ in few bits.

Cut the 64 bits into ``radius + extra`` blocks: two fingerprints at most
``radius`` bits apart agree on at least ``extra`` whole blocks.  One table per
choice of ``extra`` blocks, keyed by just those bits, therefore brings every
such pair together at least once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import stored


def block_masks(radius: int, extra: int) -> list[int]:
    """Signed 64-bit masks, one per table, that keep the bits of its blocks."""
    n = radius + extra
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, extra)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def masks_for(radius: int, n_fingerprints: int) -> list[int]:
    """Tables whose keys are long enough that unrelated fingerprints seldom share one."""
    extra = 1
    while extra < 4 and 2 ** (64 * extra // (radius + extra)) < 4 * n_fingerprints:
        extra += 1
    return block_masks(radius, extra)


def block_keys(fingerprint: Column, masks: list[int]) -> Column:
    """Array of (table, key) of one fingerprint."""
    return F.array(*[
        F.struct(F.lit(i).alias("table"), fingerprint.bitwiseAND(F.lit(mask)).alias("key")) for i, mask in enumerate(masks)
    ])


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """(node, root): for every node of ``edges`` (a, b) the smallest node it is linked with.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to its smallest neighbour.  Paths halve
    each time, and each step is an aggregation and a join that spread over the
    cluster.  A root is tied to itself in the result.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003), F.bit_xor(F.xxhash64("high", "low"))).first())

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = stored(links, job)
    before, now = None, state(links)
    while now != before:
        around = links.select(F.col("high").alias("x"), F.col("low").alias("y")).unionByName(
            links.select(F.col("low").alias("x"), F.col("high").alias("y"))
        )
        smallest = around.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("least"))
        larger = around.where("y > x").join(smallest, "x").select(F.col("y").alias("high"), F.col("least").alias("low")).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(smaller.union(smallest.select("high", "least")).distinct(), job)
        before, now = now, state(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
