"""Sales summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators import forecast, sales
from retailscope.operators.cancellations import trace_cancellations
from retailscope.plans.common import clean_lines
from retailscope.sources.storage import work_root
from retailscope.sources.tables import read_invoice_lines


def top_countries_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_countries_by_lines(clean_lines(spark, data_dir))


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_by_units(clean_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_revenue(clean_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_totals(clean_lines(spark, data_dir))


def invoice_spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_spend_histogram(sales.invoice_totals(clean_lines(spark, data_dir)))


def product_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_monthly_demand(clean_lines(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each product should sell in the month after the last one with sales, which counts as a whole month."""
    work_root(spark)
    demand = sales.product_monthly_demand(clean_lines(spark, data_dir)).select("description", "month_end", "units")
    return forecast.product_demand_forecast(demand.checkpoint())


def trace_cancellations_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sales each cancellation takes back, to state revenue and demand net of them."""
    return trace_cancellations(read_invoice_lines(spark, data_dir), clean_lines(spark, data_dir))
