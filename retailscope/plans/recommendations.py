"""Recommender jobs: item matrices, similarities, saved top-5 lists and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import associations, on_demand
from retailscope.operators import recommend as rec
from retailscope.plans.common import clean_lines
from retailscope.sources import artifacts
from retailscope.sources.storage import new_run_dir, work_root
from retailscope.sources.tables import read_product_requests


def _model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Recommender tables from one scan of the lines.

    The interaction aggregate feeds several branches (item totals, the
    matrix, the buyer pairs), so it is reliably checkpointed to the shared
    checkpoint folder: the lines are scanned once and the lineage is cut.
    """
    work_root(spark)
    cells = rec.interactions(clean_lines(spark, data_dir)).checkpoint(eager=True)
    return rec.recommendation_model_from_interactions(cells)


def _light_model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The item tables without similarities (nothing is materialised)."""
    return rec.recommendation_model(clean_lines(spark, data_dir))


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.popular_items(clean_lines(spark, data_dir))


def item_customer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _light_model(spark, data_dir)["matrix"]


def item_buyer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _light_model(spark, data_dir)["pairs"]


def item_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return rec.item_cosine_similarity(m["edges"], m["ids"])


def jaccard_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return rec.jaccard_item_similarity(m["edges"], m["ids"])


def similarity_heatmap_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return rec.similarity_heatmap(m["edges"], m["ids"])


def build_recommendations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Top-5 lists and the catalogue of ``data_dir``'s lines (lazy)."""
    m = _model(spark, data_dir)
    return rec.top_similar_items(m["edges"], m["ids"]), rec.product_catalogue(m["popular"])


def similar_items_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar products for each requested one, out of everything ever sold."""
    work_root(spark)
    sold = on_demand.item_buyers(clean_lines(spark, data_dir)).checkpoint()
    return on_demand.similar_items_on_demand(sold, read_product_requests(spark, data_dir))


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together on one invoice, as rules."""
    work_root(spark)
    return associations.association_rules(associations.invoice_baskets(clean_lines(spark, data_dir)).checkpoint())


def build_item_recommendations(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Compute and save the lists and catalogue, replacing the previous version in ``folder`` whole."""
    recs, catalogue = build_recommendations(spark, data_dir)
    folder = folder or new_run_dir(spark, "build_item_recommendations")
    artifacts.save_recommendations(spark, folder, recs, catalogue)
    return artifacts.load_recommendations(spark, folder)["recommendations"]


def similar_items_for_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    recs = rec.top_similar_items(m["edges"], m["ids"])
    top_item = m["popular"].filter(F.col("rank") == 1).agg(F.max("description")).scalar()
    return rec.similar_items_for(recs, top_item)


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.product_catalogue(rec.popular_items(clean_lines(spark, data_dir)))


def serve_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the lists, load them back as the application does, answer the requests."""
    recs, catalogue = build_recommendations(spark, data_dir)
    folder = new_run_dir(spark, "serve_recommendation_requests")
    artifacts.save_recommendations(spark, folder, recs, catalogue)
    saved = artifacts.load_recommendations(spark, folder)
    return rec.lookup_recommendations(read_product_requests(spark, data_dir), saved["recommendations"])


def customer_basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return rec.customer_basket_recommendations(m["coded"], m["edges"], m["ids"])
