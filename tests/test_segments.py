"""Clustering, silhouette and scoring checked against plain numpy computations."""

import math

import numpy as np
import pytest

from retailscope.operators import kmeans, segment, silhouette

COORDS = ["z_recency", "z_frequency", "z_monetary"]


def points_frame(spark, pts, clusters=None):
    rows = [(f"c{i}", *map(float, p)) + ((int(clusters[i]),) if clusters is not None else ()) for i, p in enumerate(pts)]
    schema = "customer_id string, z_recency double, z_frequency double, z_monetary double"
    if clusters is not None:
        schema += ", cluster int"
    return spark.createDataFrame(rows, schema)


def blobs(seed=3, n=60):
    rnd = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [5, 5, 0], [0, 5, 5]], dtype=float)
    return np.vstack([c + rnd.normal(scale=0.6, size=(n, 3)) for c in centres])


def brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_exact_and_sampled_match_brute_force(spark):
    x = blobs()
    labels = np.array([0] * 60 + [1] * 60 + [2] * 59 + [3])  # cluster 3 is a singleton
    df = points_frame(spark, x, labels)
    want = brute_silhouette(x, labels)
    exact = silhouette.silhouette_exact(df, block_size=50).collect()[0]
    assert exact["n"] == len(x) and math.isclose(exact["silhouette"], want, rel_tol=1e-9)
    sampled = silhouette.silhouette_sampled(df, sample_size=10_000).collect()[0]
    assert sampled["sampled"] == len(x) and math.isclose(sampled["silhouette"], want, rel_tol=1e-9)
    part = silhouette.silhouette_sampled(df, sample_size=90).collect()[0]
    assert part["sampled"] == 90 and abs(part["silhouette"] - want) < 0.1


def test_each_distance_counts_for_both_points():
    pick = np.random.default_rng(8)
    left, right = pick.normal(size=(150, 3)), pick.normal(size=(2100, 3))
    left[:5] = right[:5]
    groups, others = pick.integers(0, 3, len(left)), pick.integers(0, 3, len(right))
    whole = np.sqrt(((left[:, None] - right[None]) ** 2).sum(axis=2))
    want = np.vstack([np.stack([whole[:, others == c].sum(axis=1) for c in range(3)], 1), np.stack([whole[groups == c].sum(axis=0) for c in range(3)], 1)])
    assert np.allclose(silhouette._sums_both_ways(left, groups, right, others, 3), want, rtol=1e-12)


def test_silhouette_needs_two_clusters(spark):
    df = points_frame(spark, blobs()[:10], np.zeros(10, dtype=int))
    with pytest.raises(ValueError):
        silhouette.silhouette_exact(df).collect()


def lloyd_numpy(x, k, rnd):
    c = x[rnd.choice(len(x), k, replace=False)]
    for _ in range(300):
        lab = np.argmin(((x[:, None] - c[None]) ** 2).sum(2), axis=1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return ((x - c[lab]) ** 2).sum()


def test_kmeans_fixed_point_and_quality(spark):
    x = blobs(seed=5)
    df = points_frame(spark, x)
    best = kmeans.fit_kmeans(df, 3, n_init=5, seed=1)
    c = best.centres
    lab = np.argmin(((x[:, None] - c[None]) ** 2).sum(2), axis=1)
    for j in range(3):
        assert np.allclose(x[lab == j].mean(0), c[j], atol=1e-9)
    inertia = ((x - c[lab]) ** 2).sum()
    assert math.isclose(inertia, best.inertia, rel_tol=1e-9)
    rnd = np.random.default_rng(0)
    reference = min(lloyd_numpy(x, 3, rnd) for _ in range(10))
    assert inertia <= reference * 1.02
    elbow = kmeans.elbow(df, range(1, 4), n_init=3)
    assert math.isclose(elbow[1].inertia, ((x - x.mean(0)) ** 2).sum(), rel_tol=1e-9)


def test_kmeans_does_not_stop_before_the_fixed_point(spark):
    with pytest.raises(RuntimeError):
        kmeans.fit_kmeans(points_frame(spark, blobs(seed=5)), 3, n_init=2, max_iter=1)


def test_scoring_validation_and_nearest_centre(spark):
    scaler = spark.createDataFrame([("recency", 10.0, 2.0, 5), ("frequency", 3.0, 1.0, 5), ("monetary", 100.0, 50.0, 5)],
                                   "feature string, mean double, scale double, n long")
    centres = spark.createDataFrame([(0, 0.0, 0.0, 0.0), (1, 1.0, 1.0, 1.0)], "cluster int, z_recency double, z_frequency double, z_monetary double")
    labels = spark.createDataFrame([(0, "Regular"), (1, "High-Value")], "cluster int, segment string")
    # Made-up requests: valid, on the tie plane, and each kind of invalid input.
    requests = spark.createDataFrame(
        [(1, 10, 3, 100.0), (2, 12, 4, 150.0), (3, 11, 3, 125.0), (4, None, 3, 1.0), (5, -1, 3, 1.0), (6, 1, 0, 1.0),
         (7, 1, 1, float("nan")), (8, 1, 1, -0.5)],
        "request_id long, recency long, frequency long, monetary double",
    )
    out = {r["request_id"]: r for r in segment.score_requests(requests, scaler, centres, labels).collect()}
    assert (out[1]["cluster"], out[1]["segment"]) == (0, "Regular")
    assert (out[2]["cluster"], out[2]["segment"]) == (1, "High-Value")
    assert out[3]["cluster"] == 0  # equal distance to both centres goes to the lower number
    for bad in (4, 5, 6, 7, 8):
        assert out[bad]["cluster"] is None and out[bad]["segment"] is None and out[bad]["z_recency"] is None
    checked = {r["request_id"]: r for r in segment.validate_requests(requests).collect()}
    assert [checked[i]["is_valid"] for i in range(1, 9)] == [True, True, True, False, False, False, False, False]
    assert all(checked[i]["reason"] for i in range(4, 9))


def test_rank_labels_and_rules(spark):
    profile = spark.createDataFrame(
        [(0, 10.0, 20.0, 9000.0, 5), (1, 200.0, 1.0, 100.0, 50), (2, 30.0, 5.0, 900.0, 40), (3, 300.0, 2.0, 900.0, 10)],
        "cluster int, recency double, frequency double, monetary double, n_customers long",
    )
    ranks = {r["cluster"]: r["segment"] for r in segment.label_clusters_by_rank(profile).collect()}
    assert ranks == {0: "High-Value", 2: "Regular", 3: "Occasional", 1: "At-Risk"}
    rules = {r["cluster"]: r["segment"] for r in segment.label_clusters_by_rules(profile).collect()}
    assert rules[0] == "High-Value" and rules[1] == "At-Risk" and rules[2] == "Regular"
    assert set(rules.values()) <= {"High-Value", "At-Risk", "Regular", "Occasional"}


def test_assignment_distance(spark):
    centres = spark.createDataFrame([(0, 0.0, 0.0, 0.0), (1, 3.0, 4.0, 0.0)], "cluster int, z_recency double, z_frequency double, z_monetary double")
    pts = points_frame(spark, [[3.0, 4.0, 0.0], [0.5, 0.0, 0.0]])
    out = {r["customer_id"]: (r["cluster"], r["distance"]) for r in segment.assign_to_centres(pts, centres).collect()}
    assert out == {"c0": (1, 0.0), "c1": (0, 0.5)}
