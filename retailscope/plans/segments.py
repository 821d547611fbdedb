"""Segmentation jobs: the stand-in model queries, model training and scoring.

The stand-in model pairs the data's own scaler with four fixed centres in
z-space.  It makes every query downstream of clustering (profiles, labels,
scoring, campaign lists) reproducible without depending on a k-means fit.
"""

from __future__ import annotations

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import features, kmeans, segment, silhouette
from retailscope.plans.customers import materialized_rfm
from retailscope.sources import artifacts
from retailscope.sources.storage import new_run_dir, work_root
from retailscope.sources.tables import read_score_requests, read_segment_actions

# Stand-in centres (cluster, z_recency, z_frequency, z_monetary).
STAND_IN_CENTRES = (
    (0, -0.5, -0.3, -0.2),
    (1, 1.5, -0.5, -0.3),
    (2, -0.7, 1.5, 1.0),
    (3, -0.9, 5.0, 6.0),
)

SEGMENT_K = 4
N_INIT = 10
SEED = 42


def stand_in_centres(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(STAND_IN_CENTRES), "cluster int, z_recency double, z_frequency double, z_monetary double")


def _rfm_and_scaler(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rfm = materialized_rfm(spark, data_dir)
    return rfm, features.rfm_scaler(rfm)


def _stand_in_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete customers with unscaled and z features and their stand-in cluster."""
    return _assigned(spark, *_rfm_and_scaler(spark, data_dir))


def _assigned(spark: SparkSession, rfm: DataFrame, scaler: DataFrame) -> DataFrame:
    z = segment.segment_features(rfm, scaler)
    keep = ("customer_id", "recency", "frequency", "monetary", "monetary_exact", *segment.COORDS)
    return segment.assign_to_centres(z, stand_in_centres(spark), keep=keep)


def assign_customers_to_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm, scaler = _rfm_and_scaler(spark, data_dir)
    z = features.standardized_rfm(rfm, scaler)
    return segment.assign_to_centres(z, stand_in_centres(spark))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.cluster_profile(_stand_in_assigned(spark, data_dir))


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.profile_quantiles(segment.cluster_profile(_stand_in_assigned(spark, data_dir)))


def label_clusters_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.label_clusters_by_rules(segment.cluster_profile(_stand_in_assigned(spark, data_dir)))


def label_clusters_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.label_clusters_by_rank(segment.cluster_profile(_stand_in_assigned(spark, data_dir)))


def _stand_in_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = _stand_in_assigned(spark, data_dir)
    labels = segment.label_clusters_by_rank(segment.cluster_profile(assigned))
    return segment.customer_segments(assigned, labels)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stand_in_segments(spark, data_dir)


def segment_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _stand_in_segments(spark, data_dir)
    return seg.select("customer_id", "recency", F.col("monetary").cast("double").alias("monetary"), "segment")


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _stand_in_segments(spark, data_dir)
    return seg.filter(F.col("segment") == "At-Risk").select("customer_id", "recency", "frequency", "monetary")


def segment_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _stand_in_segments(spark, data_dir).select("customer_id", "segment")
    return segment.add_action_notes(seg, read_segment_actions(spark, data_dir)).select("customer_id", "segment", "note")


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.validate_requests(read_score_requests(spark, data_dir))


def score_requests_with_given_model(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm, scaler = _rfm_and_scaler(spark, data_dir)
    labels = segment.label_clusters_by_rank(segment.cluster_profile(_assigned(spark, rfm, scaler)))
    return segment.score_requests(read_score_requests(spark, data_dir), scaler, stand_in_centres(spark), labels)


def segment_action_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_requests_with_given_model(spark, data_dir).select("request_id", "segment")
    return segment.add_action_notes(scored, read_segment_actions(spark, data_dir)).select("request_id", "segment", "note")


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return silhouette.silhouette_exact(_stand_in_assigned(spark, data_dir))


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return silhouette.silhouette_sampled(_stand_in_assigned(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reliably checkpointed z-points with unscaled features, plus rfm and scaler."""
    rfm, scaler = _rfm_and_scaler(spark, data_dir)
    work_root(spark)
    z = segment.segment_features(rfm, scaler).checkpoint(eager=True)
    return z, rfm, scaler


def train_model(spark: SparkSession, z: DataFrame, scaler: DataFrame, k: int = SEGMENT_K, n_init: int = N_INIT, seed: int = SEED):
    """Fit k-means on the z-points and name the clusters by spend; returns (assigned, centres, labels)."""
    best = kmeans.fit_kmeans(z, k, n_init=n_init, seed=seed)
    centres = kmeans.centres_frame(spark, best.centres)
    keep = ("customer_id", "recency", "frequency", "monetary", "monetary_exact", *segment.COORDS)
    assigned = segment.assign_to_centres(z, centres, keep=keep)
    labels = segment.label_clusters_by_rank(segment.cluster_profile(assigned)).select("cluster", "segment")
    return assigned, centres, labels


def train_segment_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit, save scaler / centres / labels in ``folder``, and return every customer's cluster and segment."""
    z, _, scaler = _points(spark, data_dir)
    assigned, centres, labels = train_model(spark, z, scaler)
    folder = folder or new_run_dir(spark, "train_segment_model")
    artifacts.save_segment_model(spark, folder, scaler, centres, labels)
    return segment.customer_segments(assigned, labels)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    z, _, _ = _points(spark, data_dir)
    best = kmeans.elbow(z, range(1, 11), n_init=N_INIT, seed=SEED)
    rows = [(int(k), float(r.inertia)) for k, r in sorted(best.items())]
    return spark.createDataFrame(rows, "k int, inertia double")


def choose_k_by_silhouette(spark: SparkSession, data_dir: str, ks=range(2, 9)) -> DataFrame:
    """Fit each k, score it by silhouette, save the best model; one row per k.

    The silhouette on squared distances follows from sums per cluster, so all
    customers count at linear cost.
    """
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster")
    features_of = VectorAssembler(inputCols=list(segment.COORDS), outputCol="features")
    z, _, scaler = _points(spark, data_dir)
    fits = kmeans.elbow(z, ks, n_init=N_INIT, seed=SEED)
    rows = []
    for k, run in sorted(fits.items()):
        centres = kmeans.centres_frame(spark, run.centres)
        assigned = segment.assign_to_centres(z, centres, keep=("customer_id", *segment.COORDS))
        score = evaluator.evaluate(features_of.transform(assigned))
        rows.append((int(k), float(run.inertia), float(score)))
    best_k = max(rows, key=lambda r: (r[2], -r[0]))[0]
    centres = kmeans.centres_frame(spark, fits[best_k].centres)
    assigned = segment.assign_to_centres(z, centres, keep=("customer_id", "recency", "frequency", "monetary"))
    labels = segment.label_clusters_by_rank(segment.cluster_profile(assigned)).select("cluster", "segment")
    artifacts.save_segment_model(spark, new_run_dir(spark, "choose_k_by_silhouette"), scaler, centres, labels)
    out = [(k, inertia, sil, k == best_k) for k, inertia, sil in rows]
    return spark.createDataFrame(out, "k int, inertia double, silhouette double, chosen boolean")


def score_segment_requests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Score all requests with the model saved in ``folder``; without a folder, train and save one first."""
    if folder is None:
        folder = new_run_dir(spark, "score_segment_requests")
        train_segment_model(spark, data_dir, folder)
    model = artifacts.load_segment_model(spark, folder)
    return segment.score_requests(read_score_requests(spark, data_dir), model["scaler"], model["centres"], model["labels"])
