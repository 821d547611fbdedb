"""Mean silhouette of a clustering in z-space, exact or from a sample.

For point i with cluster A: a = mean distance to the other members of A,
b = smallest mean distance to the members of another non-empty cluster,
s = (b - a) / max(a, b), and 0 for a singleton (or when a = b = 0).

Both forms only ever shuffle points and their sums of distances per cluster,
never point pairs.

* Exact: points are dealt into blocks, and every pair of blocks is one task
  group.  A distance is computed once and added to the sums of both its points.
  Work is inherently n^2; what is moved is n x blocks.
* Sampled: a hash-chosen sample (bounded by its size parameter) is shipped to
  every task, and each partition of all points adds its distance sums for
  every sample point.  Work is sample x n.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.sources.storage import work_root

COORDS = ("z_recency", "z_frequency", "z_monetary")
# Points of a block at most: two of them and their sums fit in any task.
BLOCK_POINTS = 65_536
# Few points are dealt into up to so many blocks, so that all cores have pairs of blocks to work on.
LEAST_BLOCKS = 16
# Distances held at a time, small enough for a processor's cache.
_ROWS, _COLUMNS = 64, 1024


def _distances(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """(rows, columns, Euclidean distances) of parts of the matrix between two sets of points; each part replaces the last."""
    square, total = np.empty((2, _ROWS * _COLUMNS))
    across = np.ascontiguousarray(right.T)
    for i in range(0, len(left), _ROWS):
        rows = left[i : i + _ROWS]
        for j in range(0, len(right), _COLUMNS):
            columns = across[:, j : j + _COLUMNS]
            shape = len(rows), columns.shape[1]
            part, more = (buffer[: shape[0] * shape[1]].reshape(shape) for buffer in (total, square))
            np.subtract(rows[:, :1], columns[0], out=part)
            np.multiply(part, part, out=part)
            for axis in range(1, len(columns)):
                np.subtract(rows[:, axis : axis + 1], columns[axis], out=more)
                np.multiply(more, more, out=more)
                np.add(part, more, out=part)
            yield slice(i, i + shape[0]), slice(j, j + shape[1]), np.sqrt(part, out=part)


def _members(cluster: np.ndarray, k: int) -> np.ndarray:
    """(points, k): one where the point is in the cluster."""
    return (cluster[:, None] == np.arange(k)).astype(float)


def _sums_by_cluster(left: np.ndarray, right: np.ndarray, right_cluster: np.ndarray, k: int) -> np.ndarray:
    """(len(left), k) sums of Euclidean distances from each left point to the right points of each cluster."""
    out, members = np.zeros((len(left), k)), _members(right_cluster, k)
    for i, j, distances in _distances(left, right):
        out[i] += distances @ members[j]
    return out


def _sums_both_ways(left: np.ndarray, left_cluster: np.ndarray, right: np.ndarray, right_cluster: np.ndarray, k: int) -> np.ndarray:
    """(len(left) + len(right), k) sums of distances from each point to the other set's points of each cluster."""
    out = np.zeros((len(left) + len(right), k))
    forth, back = out[: len(left)], out[len(left) :]
    left_members, right_members = _members(left_cluster, k), _members(right_cluster, k)
    for i, j, distances in _distances(left, right):
        forth[i] += distances @ right_members[j]
        back[j] += distances.T @ left_members[i]
    return out


def _scores(partial: DataFrame, sizes: DataFrame) -> DataFrame:
    """Silhouette per point from ``(id, cluster, target, dist_sum)`` partial sums."""
    sums = partial.groupBy("id", "cluster", "target").agg(F.sum("dist_sum").alias("dist_sum"))
    sums = sums.join(F.broadcast(sizes.withColumnRenamed("cluster", "target").withColumnRenamed("size", "target_size")), "target")
    own_size = F.first(F.when(F.col("target") == F.col("cluster"), F.col("target_size")), ignorenulls=True)
    a_sum = F.sum(F.when(F.col("target") == F.col("cluster"), F.col("dist_sum")))
    b = F.min(F.when(F.col("target") != F.col("cluster"), F.col("dist_sum") / F.col("target_size")))
    per_point = sums.groupBy("id", "cluster").agg(own_size.alias("own_size"), a_sum.alias("a_sum"), b.alias("b"))
    a = F.col("a_sum") / (F.col("own_size") - 1)
    s = (
        F.when(F.col("own_size") <= 1, F.lit(0.0))
        .when(F.greatest(a, F.col("b")) == 0, F.lit(0.0))
        .otherwise((F.col("b") - a) / F.greatest(a, F.col("b")))
    )
    return per_point.select("id", s.alias("s"))


def _prepare(points: DataFrame, key: str, cluster: str):
    pts = points.select(F.col(key).alias("id"), F.col(cluster).cast("int").alias("cluster"), *COORDS)
    work_root(pts.sparkSession)
    pts = pts.checkpoint(eager=True)
    sizes = pts.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    size_rows = sizes.collect()
    if len(size_rows) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    k = max(r["cluster"] for r in size_rows) + 1
    n = sum(r["size"] for r in size_rows)
    return pts, sizes, k, n


def silhouette_exact(points: DataFrame, key: str = "customer_id", cluster: str = "cluster", block_size: int = BLOCK_POINTS) -> DataFrame:
    """One row ``(silhouette, n)`` over all pairs of points."""
    pts, sizes, k, n = _prepare(points, key, cluster)
    blocks = max(math.ceil(n / block_size), min(LEAST_BLOCKS, math.ceil(n / 2048)))
    # Each pair of blocks is named by its smaller and its larger block.
    block, other = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = pts.select(block.alias("block"), other.alias("other"), "id", "cluster", *COORDS)
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    sums = [f"sum_{c}" for c in range(k)]

    def kernel(pair: pd.DataFrame) -> pd.DataFrame:
        first = (pair["block"] == pair["low"]).to_numpy()
        xyz, clusters = pair[list(COORDS)].to_numpy(float), pair["cluster"].to_numpy(np.int64)
        if first.all() and pair["high"].iloc[0] == pair["low"].iloc[0]:
            order, found = np.arange(len(pair)), _sums_by_cluster(xyz, xyz, clusters, k)
        else:
            order = np.concatenate([np.flatnonzero(first), np.flatnonzero(~first)])
            found = _sums_both_ways(xyz[first], clusters[first], xyz[~first], clusters[~first], k)
        return pair[["id", "cluster"]].iloc[order].reset_index(drop=True).join(pd.DataFrame(found, columns=sums))

    # A fixed number of partitions keeps small but slow groups from being put together in one task.
    met = dealt.repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high")
    partial = met.applyInPandas(kernel, "id string, cluster int, " + ", ".join(f"{c} double" for c in sums))
    whole = partial.groupBy("id", "cluster").agg(*[F.sum(c).alias(c) for c in sums])
    targets = F.explode(F.array(*[F.struct(F.lit(c).alias("target"), F.col(name).alias("dist_sum")) for c, name in enumerate(sums)]))
    scores = _scores(whole.select("id", "cluster", targets.alias("to")).select("id", "cluster", "to.*"), sizes)
    return scores.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n"))


def silhouette_sampled(
    points: DataFrame, sample_size: int = 10_000, seed: int = 42, key: str = "customer_id", cluster: str = "cluster"
) -> DataFrame:
    """One row ``(silhouette, sampled)``: the mean over a hash-chosen sample, each scored against all points."""
    pts, sizes, k, n = _prepare(points, key, cluster)
    h = F.xxhash64(F.lit(seed), F.col("id"))
    sample = pts.orderBy(h, F.col("id")).limit(sample_size).collect()
    s_ids = np.array([r["id"] for r in sample], dtype=object)
    s_cl = np.array([r["cluster"] for r in sample], dtype=np.int32)
    s_xyz = np.array([[r[c] for c in COORDS] for r in sample], dtype=float).reshape(-1, len(COORDS))

    def kernel(batches):
        total = np.zeros((len(s_xyz), k))
        for pdf in batches:
            total += _sums_by_cluster(s_xyz, pdf[list(COORDS)].to_numpy(float), pdf["cluster"].to_numpy(np.int64), k)
        yield pd.DataFrame({
            "id": np.repeat(s_ids, k), "cluster": np.repeat(s_cl, k),
            "target": np.tile(np.arange(k, dtype=np.int32), len(s_ids)), "dist_sum": total.ravel(),
        })

    partial = pts.select("cluster", *COORDS).mapInPandas(kernel, "id string, cluster int, target int, dist_sum double")
    scores = _scores(partial, sizes)
    return scores.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("sampled"))
