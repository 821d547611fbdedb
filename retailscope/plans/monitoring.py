"""Jobs that look back: do saved models and lists still fit what customers do?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators import backtest, features, segment, segment_changes
from retailscope.plans.common import clean_lines
from retailscope.plans.segments import stand_in_centres, train_model
from retailscope.sources import artifacts
from retailscope.sources.storage import new_run_dir, work_root

# Where the past ends: models and lists are made from sales before it.
CUTOFF = dt.datetime(2023, 7, 1)
# The two moments between which customers may change segment.
MOMENTS = (CUTOFF, dt.datetime(2024, 1, 1))
# Names of the stand-in centres.
STAND_IN_LABELS = ((3, "High-Value"), (2, "Regular"), (0, "Occasional"), (1, "At-Risk"))


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)
    return features.invoice_sums(clean_lines(spark, data_dir)).checkpoint()


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Hit rate per rank of the lists that sales before the cutoff would have given."""
    work_root(spark)
    purchases = backtest.split_purchases(clean_lines(spark, data_dir), cutoff).checkpoint()
    return backtest.recommendation_backtest(purchases, backtest.earlier_lists(purchases))


def segment_migration(spark: SparkSession, data_dir: str, folder: str | None = None, moments=MOMENTS) -> DataFrame:
    """Customers whose segment changed between two moments, for retention work.

    Both are scored with the model saved in ``folder``; without a folder, a
    model of the stand-in centres is saved first.
    """
    invoices = _invoices(spark, data_dir)
    if folder is None:
        folder = new_run_dir(spark, "segment_migration")
        labels = spark.createDataFrame(list(STAND_IN_LABELS), "cluster int, segment string")
        scaler = features.rfm_scaler(features.customer_rfm(invoices))
        artifacts.save_segment_model(spark, folder, scaler, stand_in_centres(spark), labels)
    model = artifacts.load_segment_model(spark, folder)
    before, after = (features.customer_rfm_as_of(invoices, moment) for moment in moments)
    return segment_changes.segment_migration(before, after, model)


def train_model_as_of(spark: SparkSession, invoices: DataFrame, folder: str, as_of: dt.datetime = CUTOFF) -> None:
    """Train on the customers of a past moment; save the model and its fit in ``folder``, replacing the one there."""
    rfm = features.customer_rfm_as_of(invoices, as_of).checkpoint()
    scaler = features.rfm_scaler(rfm).checkpoint()
    _, centres, labels = train_model(spark, segment.segment_features(rfm, scaler).checkpoint(), scaler)
    fit = segment_changes.cluster_fit(segment_changes.placed_customers(rfm, {"scaler": scaler, "centres": centres}))
    artifacts.save_segment_model(spark, folder, scaler, centres, labels, fit)


def segment_model_drift(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How well the segment model saved in ``folder`` fits today's customers, cluster by cluster.

    Without a folder, a model is first trained on the customers of
    :data:`CUTOFF`.  A growing inertia per customer says that it is time to train anew.
    """
    invoices = _invoices(spark, data_dir)
    if folder is None:
        folder = new_run_dir(spark, "segment_model_drift")
        train_model_as_of(spark, invoices, folder)
    model = artifacts.load_segment_model(spark, folder, with_fit=True)
    return segment_changes.model_drift(model, segment_changes.placed_customers(features.customer_rfm(invoices), model))
