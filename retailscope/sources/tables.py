"""Typed access to the landed Parquet tables.

Every table lives as ``<data_dir>/<name>.parquet``.  Readers select only the
columns a job needs, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines as landed, including ``ingested_at``."""
    return read_table(spark, data_dir, "invoice_lines")


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def read_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_requests")


def read_segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_actions")


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_exports")
