"""Jobs over raw lines: cleaning, quality reports, profiling and CSV ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators import clean as ops
from retailscope.operators import profile
from retailscope.operators.recommend import item_customer_matrix, popular_items
from retailscope.plans.common import clean_lines
from retailscope.sources import csv_exports
from retailscope.sources.storage import SavedTable, new_run_dir
from retailscope.sources.tables import read_csv_exports, read_invoice_lines


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and save them as a table; returns the saved table."""
    table = SavedTable(spark, f"{new_run_dir(spark, 'clean_invoice_lines')}/clean_lines")
    table.commit(clean_lines(spark, data_dir))
    return table.read()


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cleaning_rule_counts(read_invoice_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_line_report(read_invoice_lines(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_invoice_lines(spark, data_dir)
    clean = ops.clean_invoice_lines(raw)
    matrix = item_customer_matrix(clean, popular_items(clean))
    return profile.table_shape(raw, clean, matrix)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_rows(clean_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(read_invoice_lines(spark, data_dir))


def detect_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_exports.detect_file_encoding(read_csv_exports(spark, data_dir))


def ingest_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export file and save the typed lines as a table; returns the saved table."""
    table = SavedTable(spark, f"{new_run_dir(spark, 'ingest_invoice_csv')}/typed_lines")
    table.commit(csv_exports.ingest_invoice_csv(read_csv_exports(spark, data_dir)))
    return table.read()
