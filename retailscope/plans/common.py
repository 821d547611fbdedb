"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators.clean import clean_invoice_lines
from retailscope.sources.tables import read_invoice_lines


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales lines of ``data_dir``'s invoice lines (lazy; fused with the scan)."""
    return clean_invoice_lines(read_invoice_lines(spark, data_dir))
