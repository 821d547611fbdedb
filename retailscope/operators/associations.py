"""Which products are bought together on one invoice."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = Fraction(2, 100)
MIN_CONFIDENCE = Fraction(3, 10)
RULES = "antecedent array<string>, consequent string, baskets long, support double, confidence double, lift double"
# Baskets whose items are compared at once, one bit each; a multiple of 64.
BLOCK_BASKETS = 4096
COUNTED_TOGETHER = 4096


def invoice_baskets(clean: DataFrame) -> DataFrame:
    """``(items)``: the distinct products of each invoice, lines without invoice or product left out."""
    lines = clean.select("invoice_no", "description").filter("invoice_no IS NOT NULL AND description IS NOT NULL")
    return lines.groupBy("invoice_no").agg(F.collect_set("description").alias("items")).select("items")


def basket_bits(baskets: DataFrame, items: list[str]) -> DataFrame:
    """``(bits)``: per block of baskets and for each of ``items`` in turn, one bit per basket that tells whether the item is in it."""
    shared = baskets.sparkSession.sparkContext.broadcast(items)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_BASKETS):
                part = batch.column(0).slice(at, BLOCK_BASKETS)
                found = pc.fill_null(pc.index_in(part.flatten().cast(pa.string()), names), -1).to_numpy(zero_copy_only=False)
                owners = pc.list_parent_indices(part).to_numpy()
                held = np.zeros((len(names), BLOCK_BASKETS), bool)
                held[found[found >= 0], owners[found >= 0]] = True
                yield pa.RecordBatch.from_pydict({"bits": pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())})

    return baskets.select("items").mapInArrow(mark, "bits binary")


def count_together(bits: DataFrame, n_items: int, sets: np.ndarray, least: int) -> dict[tuple[int, ...], int]:
    """Those of ``sets`` (one per row, as item numbers) that at least ``least`` baskets hold, and how many do."""
    shared = bits.sparkSession.sparkContext.broadcast(sets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        totals = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for block in batch.column(0):
                held = np.frombuffer(block.as_buffer(), np.uint64).reshape(n_items, -1)
                for at in range(0, len(wanted), COUNTED_TOGETHER):
                    first, *others = wanted[at : at + COUNTED_TOGETHER].T
                    together = held[first]
                    for other in others:
                        together &= held[other]
                    totals[at : at + COUNTED_TOGETHER] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": pa.array(found), "freq": pa.array(totals[found])})

    counted = bits.mapInArrow(count, "place long, freq long").groupBy("place").agg(F.sum("freq").alias("freq"))
    return {tuple(sets[r.place].tolist()): r.freq for r in counted.filter(F.col("freq") >= least).collect()}


def larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one more item of which every part is among ``sets``; numbers in a set ascend."""
    known, larger = set(sets), []
    for _, alike in groupby(sorted(sets), key=lambda s: s[:-1]):
        for one, other in combinations(alike, 2):
            joined = (*one, other[-1])
            if all(part in known for part in combinations(joined, len(one))):
                larger.append(joined)
    return larger


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """``(items, freq)``: every set of items, in ascending order, that at least ``least`` baskets hold.

    Sets grow by one item per pass over the baskets, which are read as bits.
    Only counts of sets reach the driver; how many there are depends on the
    share of baskets asked for and not on the number of baskets.
    """
    sold = baskets.select(F.explode(F.array_distinct("items")).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    single = sold.filter(F.col("item").isNotNull() & (F.col("freq") >= least)).orderBy("item").collect()
    names = [r.item for r in single]
    found = {(i,): r.freq for i, r in enumerate(single)}
    bits, latest = None, list(found)
    while larger := larger_sets(latest):
        bits = bits or basket_bits(baskets, names).checkpoint()
        counted = count_together(bits, len(names), np.array(larger), least)
        found |= counted
        latest = list(counted)
    rows = {"items": pa.array([[names[i] for i in items] for items in found], pa.list_(pa.string())), "freq": pa.array(found.values(), pa.int64())}
    return baskets.sparkSession.createDataFrame(pa.table(rows))


def association_rules(baskets: DataFrame, min_support: Fraction = MIN_SUPPORT, min_confidence: Fraction = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``antecedent -> consequent`` between sets of any size and one more product.

    ``support`` is the share of baskets with all of a rule's products,
    ``confidence`` their share among baskets with the antecedent, and ``lift``
    how much more often than by chance.  Both limits are compared in whole
    numbers, so a rule that just reaches them is kept.  ``baskets`` is read
    several times, so it is best saved.  No baskets give no rules.
    """
    n = baskets.count()
    if not n:
        return baskets.sparkSession.createDataFrame([], RULES)
    sets = frequent_sets(baskets, max(-(-n * min_support.numerator // min_support.denominator), 1))
    split = sets.filter("size(items) > 1").select("items", F.col("freq").alias("baskets"), F.explode("items").alias("consequent"))
    split = split.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    whole = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    single = sets.filter("size(items) = 1").select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    rules = split.join(whole, "antecedent").filter(
        F.col("baskets") * min_confidence.denominator >= F.col("with_antecedent") * min_confidence.numerator
    ).join(single, "consequent")
    confidence = F.col("baskets") / F.col("with_antecedent")
    return rules.select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / F.lit(n)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(n))).alias("lift"),
    )
