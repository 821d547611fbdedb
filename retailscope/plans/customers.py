"""Customer feature jobs (RFM, its distributions and its scaling)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators import features, retention
from retailscope.plans.common import clean_lines
from retailscope.sources.storage import work_root

# Moment of the historical feature snapshot used for back-testing.
AS_OF = dt.datetime(2023, 7, 1, 0, 0, 0)


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.snapshot_date(clean_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_rfm(clean_lines(spark, data_dir))


def customer_rfm_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_rfm_as_of(clean_lines(spark, data_dir), AS_OF)


def materialized_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer RFM written once to the shared checkpoint folder.

    Jobs that read the features in several branches (bounds and counts of a
    histogram, scaler and z-scores) then scan the lines once instead of once
    per branch.
    """
    work_root(spark)
    return features.customer_rfm(clean_lines(spark, data_dir)).checkpoint(eager=True)


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rfm_histograms(materialized_rfm(spark, data_dir))


def approx_customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_customer_frequency(clean_lines(spark, data_dir))


def rfm_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rfm_scaler(features.customer_rfm(clean_lines(spark, data_dir)))


def standardized_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardized_rfm(materialized_rfm(spark, data_dir))


def country_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign sizing by market: customers and mean RFM per customer's main country."""
    clean = clean_lines(spark, data_dir)
    return features.country_rfm_summary(features.customer_rfm(clean), features.customer_main_country(clean))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention programmes: the share of each month's new customers who still buy later."""
    return retention.cohort_retention(clean_lines(spark, data_dir))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rhythm per customer, which does not grow with the length of their history."""
    return retention.repeat_purchase_interval(clean_lines(spark, data_dir))
