"""Jobs that train, save or refresh, each run on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from retailscope.operators import segment
from retailscope.plans import cleaning, recommendations, segments


@pytest.fixture
def data(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("groups", [3, 6])
def test_chosen_k_scores_all_customers_and_names_every_segment(spark, data, monkeypatch, groups):
    # Made-up points: far-apart groups with more customers than a sample would hold.
    points = spark.range(12_000).select(
        F.col("id").cast("string").alias("customer_id"), *[((F.col("id") % groups) * 10.0 + (F.col("id") % 7) / 10).alias(c) for c in segment.COORDS],
        F.lit(1).alias("recency"), F.lit(1).alias("frequency"), (F.col("id") % groups).cast("double").alias("monetary"),
        (F.col("id") % groups).cast("decimal(38,4)").alias("monetary_exact"),
    )
    _, _, scaler = segments._points(spark, data)
    monkeypatch.setattr(segments, "_points", lambda *_: (points, None, scaler))
    saved = []
    monkeypatch.setattr(segments.artifacts, "save_segment_model", lambda *model: saved.extend(model[-1].collect()))
    rows = {r.k: r for r in segments.choose_k_by_silhouette(spark, data).collect()}
    assert sorted(rows) == list(range(2, 9)) and [k for k, r in rows.items() if r.chosen] == [groups]
    assert rows[groups].silhouette > 0.99
    assert len({r.segment for r in saved if r.segment}) == groups


def test_trained_centres_are_the_means_of_named_clusters(spark, data):
    z, _, scaler = segments._points(spark, data)
    assigned, centres, labels = segments.train_model(spark, z, scaler)
    means = {r.cluster: r for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in segment.COORDS]).collect()}
    for row in centres.collect():
        assert all(abs(row[c] - means[row.cluster][c]) < 1e-6 for c in segment.COORDS)
    assert labels.where("segment is null").count() == 0


def test_second_build_replaces_saved_lists(spark, data, tmp_path):
    first = recommendations.build_item_recommendations(spark, data, str(tmp_path))
    second = recommendations.build_item_recommendations(spark, data, str(tmp_path))
    assert first.count() == second.count() > 0


def test_table_shape_counts_the_tables(spark, data):
    shapes = cleaning.table_shape(spark, data).collect()
    n = spark.read.parquet(f"{data}/invoice_lines.parquet").count()
    assert n in {value for row in shapes for value in row}
