"""Streaming jobs run to completion over the landed tables.

Each job streams one table file of ``data_dir`` (``availableNow`` trigger),
waits until everything present has been processed, and returns what its
sink holds.  Given a ``folder``, a job keeps its checkpoint, sink and model
there and a later run goes on from them with what has landed since; otherwise
it begins anew in a run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.plans.recommendations import build_recommendations
from retailscope.plans.segments import _points, train_model
from retailscope.sources import artifacts
from retailscope.sources.storage import SavedTable, new_run_dir
from retailscope.streaming import jobs
from retailscope.streaming.sources import landing_stream


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_stream(spark, data_dir, "invoice_lines.parquet")


def stream_clean_lines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    run = folder or new_run_dir(spark, "stream_clean_lines")
    jobs.start_clean_lines(_lines(spark, data_dir), f"{run}/clean_lines", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/clean_lines")


def stream_monthly_revenue(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    run = folder or new_run_dir(spark, "stream_monthly_revenue")
    table = SavedTable(spark, f"{run}/monthly_revenue")
    jobs.start_monthly_revenue(_lines(spark, data_dir), table, f"{run}/checkpoint").awaitTermination()
    return table.read()


def stream_country_line_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    run = folder or new_run_dir(spark, "stream_country_line_counts")
    table = SavedTable(spark, f"{run}/country_lines")
    jobs.start_country_line_counts(_lines(spark, data_dir), table, f"{run}/checkpoint").awaitTermination()
    return table.read()


def stream_product_units(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    run = folder or new_run_dir(spark, "stream_product_units")
    table = SavedTable(spark, f"{run}/product_units")
    jobs.start_product_units(_lines(spark, data_dir), table, f"{run}/checkpoint").awaitTermination()
    return table.read().select("description", "units", "lines")


def stream_score_requests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Train and save a model from the lines, load it once, then stream the requests through it."""
    run = folder or new_run_dir(spark, "stream_score_requests")
    if not SavedTable(spark, f"{run}/model").exists():
        z, _, scaler = _points(spark, data_dir)
        _, centres, labels = train_model(spark, z, scaler)
        artifacts.save_segment_model(spark, f"{run}/model", scaler, centres, labels)
    model = artifacts.load_segment_model(spark, f"{run}/model")
    requests = landing_stream(spark, data_dir, "score_requests.parquet")
    jobs.start_score_requests(requests, model, f"{run}/scored", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/scored")


def stream_recommendation_lookups(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Build and save the lists from the lines, load them once, then stream the requests through them."""
    run = folder or new_run_dir(spark, "stream_recommendation_lookups")
    if not SavedTable(spark, f"{run}/lists").exists():
        recs, catalogue = build_recommendations(spark, data_dir)
        artifacts.save_recommendations(spark, f"{run}/lists", recs, catalogue)
    saved = artifacts.load_recommendations(spark, f"{run}/lists")
    requests = landing_stream(spark, data_dir, "product_requests.parquet")
    jobs.start_recommendation_lookups(requests, saved["recommendations"], f"{run}/answers", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/answers")

