"""Euclidean k-means with several seeded starts, as Spark jobs.

Each round is one pass over the (checkpointed) points: a vectorised kernel
per partition assigns every point to the nearest centre of every active run
and returns partial sums per (run, cluster); Spark adds the partials and only
runs x k rows reach the driver, which computes the next centres.  All starts
(and, for the elbow curve, all k) advance in the same pass.  Runs stop at a
fixed point, so on return every point sits at its nearest centre (ties to the
lower cluster) and every centre is the mean of its members.

Seeding is k-means++: each next seed is drawn with probability proportional
to the squared distance to the seeds so far, by an exponential race on a hash
of (seed, point id, run, step).  The draw depends only on the data, never on
partitioning or row order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COORDS = ("z_recency", "z_frequency", "z_monetary")
_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROWS_PER_STEP = 4096


@dataclass
class KMeansRun:
    run: int
    k: int
    restart: int
    centres: np.ndarray
    inertia: float
    sizes: np.ndarray
    iterations: int

    @property
    def valid(self) -> bool:
        return bool((self.sizes > 0).all())


def _mix(h: np.ndarray, salt: int) -> np.ndarray:
    """SplitMix64 finaliser of ``h`` xor ``salt``: well-spread 64-bit values."""
    with np.errstate(over="ignore"):
        z = (h.astype(np.uint64) ^ np.uint64(salt & 0xFFFFFFFFFFFFFFFF)) + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _uniform(h: np.ndarray, run: int, step: int) -> np.ndarray:
    bits = _mix(h, run * 1_000_003 + step) >> np.uint64(11)
    return (bits.astype(np.float64) + 0.5) / float(2**53)


def _nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest centre; ``argmin`` keeps the lower index on ties."""
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    idx = np.argmin(d2, axis=1)
    return idx, d2[np.arange(len(x)), idx]


def _seed_kernel(chosen: dict[int, np.ndarray], step: int, dims: int):
    def run(batches):
        best: dict[int, tuple] = {}
        for pdf in batches:
            x = pdf[[f"c{j}" for j in range(dims)]].to_numpy(float)
            h = pdf["h"].to_numpy(np.int64).view(np.uint64)
            for r, c in chosen.items():
                d2 = np.ones(len(x)) if len(c) == 0 else _nearest(x, c)[1]
                with np.errstate(divide="ignore"):
                    t = np.where(d2 > 0, -np.log(_uniform(h, r, step)) / d2, np.inf)
                if len(t) == 0:
                    continue
                i = int(np.argmin(t))
                if np.isfinite(t[i]) and (r not in best or t[i] < best[r][0]):
                    best[r] = (float(t[i]), *[float(v) for v in x[i]])
        rows = [(r, *v) for r, v in best.items()]
        yield pd.DataFrame(rows, columns=["run", "t", *[f"c{j}" for j in range(dims)]])

    return run


def _lloyd_kernel(centres: dict[int, np.ndarray], dims: int):
    def run(batches):
        acc = {r: (np.zeros(len(c)), np.zeros((len(c), dims)), np.zeros(len(c))) for r, c in centres.items()}
        for pdf in batches:
            x_all = pdf[[f"c{j}" for j in range(dims)]].to_numpy(float)
            for lo in range(0, len(x_all), _ROWS_PER_STEP):
                x = x_all[lo:lo + _ROWS_PER_STEP]
                for r, c in centres.items():
                    idx, d2 = _nearest(x, c)
                    n, s, e = acc[r]
                    k = len(c)
                    n += np.bincount(idx, minlength=k)
                    e += np.bincount(idx, weights=d2, minlength=k)
                    for j in range(dims):
                        s[:, j] += np.bincount(idx, weights=x[:, j], minlength=k)
        rows = []
        for r, (n, s, e) in acc.items():
            for ci in np.flatnonzero(n):
                rows.append((r, int(ci), int(n[ci]), float(e[ci]), *[float(v) for v in s[ci]]))
        yield pd.DataFrame(rows, columns=["run", "c", "n", "sse", *[f"s{j}" for j in range(dims)]])

    return run


def prepare_points(points: DataFrame, seed: int = 42, key: str = "customer_id", coords=COORDS) -> DataFrame:
    """Points as ``(h, c0, c1, ...)`` with the per-point hash used by seeding."""
    return points.select(
        F.xxhash64(F.lit(seed), F.col(key)).alias("h"), *[F.col(c).cast("double").alias(f"c{j}") for j, c in enumerate(coords)]
    )


def fit_runs(points: DataFrame, runs: dict[int, tuple[int, int]], seed: int = 42, max_iter: int | None = None,
             key: str = "customer_id", coords=COORDS) -> list[KMeansRun]:
    """Fit every run (run -> (k, restart)) to a fixed point; fail if ``max_iter`` rounds do not reach it.

    ``points`` should be checkpointed or cached by the caller: every round is
    one pass over it.
    """
    dims = len(coords)
    prepared = prepare_points(points, seed, key, coords)
    ks = {r: k for r, (k, _) in runs.items()}
    chosen = {r: np.zeros((0, dims)) for r in runs}
    seed_schema = "run int, t double, " + ", ".join(f"c{j} double" for j in range(dims))
    for step in range(max(ks.values())):
        active = {r: chosen[r] for r in runs if ks[r] > step}
        picks = (
            prepared.mapInPandas(_seed_kernel(active, step, dims), seed_schema)
            .groupBy("run").agg(F.min_by(F.struct(*[f"c{j}" for j in range(dims)]), "t").alias("p"))
            .collect()
        )
        for row in picks:
            chosen[row["run"]] = np.vstack([chosen[row["run"]], [row["p"][f"c{j}"] for j in range(dims)]])
    done: dict[int, KMeansRun] = {}
    active = {}
    for r, c in chosen.items():
        if len(c) < ks[r]:
            done[r] = KMeansRun(r, ks[r], runs[r][1], c, float("inf"), np.zeros(ks[r]), 0)
        else:
            active[r] = c
    lloyd_schema = "run int, c int, n long, sse double, " + ", ".join(f"s{j} double" for j in range(dims))
    it = 0
    while active:
        if it == max_iter:
            raise RuntimeError(f"{len(active)} k-means run(s) still move after {max_iter} rounds")
        it += 1
        stats = (
            prepared.mapInPandas(_lloyd_kernel(active, dims), lloyd_schema)
            .groupBy("run", "c")
            .agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dims)])
            .collect()
        )
        by_run: dict[int, list] = {}
        for row in stats:
            by_run.setdefault(row["run"], []).append(row)
        for r in list(active):
            old = active[r]
            new = old.copy()
            sizes = np.zeros(len(old))
            sse = 0.0
            for row in by_run.get(r, []):
                sizes[row["c"]] = row["n"]
                sse += row["sse"]
                new[row["c"]] = [row[f"s{j}"] / row["n"] for j in range(dims)]
            if np.array_equal(new, old) or np.max(np.abs(new - old)) <= 1e-12:
                done[r] = KMeansRun(r, ks[r], runs[r][1], new, sse, sizes, it)
                del active[r]
            else:
                active[r] = new
    return [done[r] for r in sorted(done)]


def best_runs(results: list[KMeansRun]) -> dict[int, KMeansRun]:
    """Lowest-inertia run per k, preferring runs without an empty cluster."""
    best: dict[int, KMeansRun] = {}
    for res in results:
        cur = best.get(res.k)
        if cur is None or (res.valid, -res.inertia) > (cur.valid, -cur.inertia):
            best[res.k] = res
    return best


def fit_kmeans(points: DataFrame, k: int, n_init: int = 10, seed: int = 42, **kw) -> KMeansRun:
    runs = {i: (k, i) for i in range(n_init)}
    return best_runs(fit_runs(points, runs, seed=seed, **kw))[k]


def elbow(points: DataFrame, ks=range(1, 11), n_init: int = 10, seed: int = 42, coords=COORDS, **kw) -> dict[int, KMeansRun]:
    """Best run per k for every k below the number of distinct points."""
    distinct = points.select(*coords).distinct().count()
    ks = [k for k in ks if k < distinct]
    runs = {}
    for k in ks:
        for i in range(n_init):
            runs[len(runs)] = (k, i)
    return best_runs(fit_runs(points, runs, seed=seed, coords=coords, **kw))


def centres_frame(spark: SparkSession, centres: np.ndarray, coords=COORDS) -> DataFrame:
    """Model-sized centre table ``(cluster, <coords>)``."""
    rows = [(int(i), *[float(v) for v in c]) for i, c in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"{c} double" for c in coords)
    return spark.createDataFrame(rows, schema)
