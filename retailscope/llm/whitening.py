"""Whitening of embedding vectors from exact integer covariances.

Entries become integers, so sums do not depend on the order of rows.  Each
task packs the bits of its vectors across rows: one 64-bit word holds one bit
of one dimension for 64 rows.  ANDing the words of two dimensions and counting
the ones, weighted by the bits' values, gives their exact cross-product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.common import stored

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# Rows whose bits a task packs at once: 1,024 words per bit of a dimension.
BLOCK_ROWS = 65_536
EXACT = pa.decimal128(38, 0)
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose vector is present and wholly finite."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False))
    )


def integer_matrix(vectors: pa.Array) -> np.ndarray:
    """One row of whole numbers ``floor(1024 * entry) + 100000`` per vector."""
    lengths = np.unique(vectors.value_lengths().to_numpy())
    if len(lengths) > 1:
        raise ValueError(f"vectors must have one length, found {lengths.tolist()}")
    entries = np.floor(vectors.flatten().to_numpy() * SCALE)
    if np.abs(entries).max(initial=0) >= 2**53:
        raise ValueError("vector entries must be below 2**43 in size")
    return entries.astype(np.int64).reshape(len(vectors), -1) + OFFSET


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(dimensions, bits, words): bit b of each non-negative value, packed across rows."""
    n, width = values.shape
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    planes = np.zeros((width, n_bits, -(-n // 64)), np.uint64)
    for bit in range(n_bits):
        packed = np.packbits((values >> bit & 1).astype(bool).T, axis=1)
        planes.view(np.uint8)[:, bit, : packed.shape[1]] = packed
    return planes


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over rows of value i times value j, as Python integers (upper triangle)."""
    low = values.min(axis=0)
    planes = bit_planes(values - low)
    width, n_bits, _ = planes.shape
    weights = np.array([1 << b for b in range(n_bits)], object)
    shifted = np.zeros((width, width), object)
    for i in range(width):
        for bit in range(n_bits):
            ones = np.bitwise_count(planes[i:] & planes[i, bit]).sum(axis=2, dtype=np.int64)
            shifted[i, i:] += (ones.astype(object) @ weights) << bit
    low = low.astype(object)
    sums = (values - low.astype(np.int64)).sum(axis=0).astype(object)
    return shifted + np.outer(low, sums) + np.outer(sums, low) + len(values) * np.outer(low, low)


def exact_products(vectors: DataFrame) -> dict[tuple[int, int], int]:
    """Sums of products of every two dimensions over all rows; dimension 0 is the constant 1.

    So (0, 0) counts the rows and (0, j) sums dimension j.  What reaches the
    driver depends on the vectors' length only.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                values = integer_matrix(batch.column(0).slice(at, BLOCK_ROWS))
                total = total + cross_products(np.hstack((np.ones((len(values), 1), np.int64), values)))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({
                "width": pa.array([len(total) - 1] * len(i), pa.int32()), "i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                "product": pa.array(list(total[i, j]), EXACT),
            })

    parts = vectors.select("vector").mapInArrow(partial, "width int, i int, j int, product decimal(38,0)")
    found = parts.groupBy("width", "i", "j").agg(F.sum("product").alias("product")).collect()
    if len(widths := {r.width for r in found}) > 1:
        raise ValueError(f"vectors must have one length, found {sorted(widths)}")
    return {(r.i, r.j): int(r.product) for r in found}


def covariance(products: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariance of the integer vectors: centred while still integers, then divided once."""
    n, width = products[0, 0], max(j for _, j in products)
    found = np.zeros((width, width))
    for i in range(1, width + 1):
        for j in range(i, width + 1):
            found[i - 1, j - 1] = found[j - 1, i - 1] = (n * products[i, j] - products[0, i] * products[0, j]) / n**2
    return found


def centred_exactly(values: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * value - sum`` per entry, in 64-bit integers if the squares of a row sum up within them."""
    largest = n * int(np.abs(values).max(initial=0)) + max(map(abs, sums))
    if largest < 2**62:
        centred = values * n - np.array(sums, np.int64)
        if values.shape[1] * int(np.abs(centred).max(initial=0)) ** 2 < 2**63:
            return centred
    return values.astype(object) * n - np.array(sums, object)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: its whitened coordinate.

    ``embeddings`` needs ``vec_id`` and ``embedding``.  Vectors that are null
    or hold null or non-finite entries are left out; vectors of different
    lengths are an error.  Repeated rows count each time and keep a row each.
    Components without variance have no rows, so an empty table or one with a
    single distinct vector gives none.  ``deviation`` is the exact squared
    distance from the mean times n squared, ``explained`` the component's share
    of the variance, and ``identity_error`` how far the covariance of the
    returned coordinates is from the identity at most.
    """
    spark = embeddings.sparkSession
    vectors = usable_vectors(embeddings)
    products = exact_products(vectors)
    if len(products) < 2:
        return spark.createDataFrame([], RESULT)
    spread = covariance(products)
    variance, directions = np.linalg.eigh(spread)
    kept = [i for i in np.argsort(-variance, kind="stable")[:components] if variance[i] > 1e-12 * np.trace(spread)]
    if not kept:
        return spark.createDataFrame([], RESULT)
    n, sums = products[0, 0], [products[0, j] for j in range(1, len(spread) + 1)]
    project = directions[:, kept] / np.sqrt(variance[kept])

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                centred = centred_exactly(integer_matrix(part.column(1)), n, sums)
                points = (centred / n).astype(float) @ project
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array((centred**2).sum(axis=1).tolist(), EXACT), pa.array(list(points), pa.list_(pa.float64())),
                ], ["vec_id", "deviation", "point"])

    points = stored(vectors.mapInArrow(coordinates, "vec_id long, deviation decimal(38,0), point array<double>"), "whitening")
    pairs = [(i, j) for i in range(len(kept)) for j in range(i, len(kept))]
    measured = points.agg(*[F.covar_pop(F.col("point")[i], F.col("point")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(measured, pairs))
    shares = F.array(*[F.lit(float(variance[i] / np.trace(spread))) for i in kept])
    return points.select("vec_id", "deviation", F.posexplode("point").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedding table on its eight strongest components.

    ``deviation`` is null where it does not fit 64 bits.
    """
    rows = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
