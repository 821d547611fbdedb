"""Streaming readers over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retailscope.sources.storage import is_folder


def landing_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files matching ``pattern`` in ``folder`` as they land.

    The schema is fixed up front (from ``schema`` or from the files already
    present), as streaming sources require.  If ``pattern`` names a table that
    is itself a folder of part files, those are streamed.
    """
    if is_folder(spark, f"{folder}/{pattern}"):
        folder, pattern = f"{folder}/{pattern}", "*.parquet"
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
