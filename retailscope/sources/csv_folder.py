"""Loading a folder of CSV export files into the clean lines table, each file once.

The names of imported files are saved in the same commit as their lines, so a
run that stops half-way leaves neither, and a later run takes up only files
that are new.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators.clean import clean_invoice_lines
from retailscope.operators.joins import join_small
from retailscope.sources.csv_exports import ingest_invoice_csv
from retailscope.sources.storage import SavedTable, list_files, new_run_dir


def read_export_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(file_name, line_no, content)`` of real files; ``line_no`` is 1 for a file's first line, else 2.

    Large files are read in parts by several tasks.  The raw lines are written
    once, because a line's place is only known within one reading.
    """
    plain = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]
    lines = spark.read.option("lineSep", "\n").text(plain).select(
        F.regexp_extract("_metadata.file_path", "[^/]*$", 0).alias("address"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("content"),
    ).withColumn("file_name", F.url_decode(F.replace("address", F.lit("+"), F.lit("%2B")))).drop("address")
    folder = f"{new_run_dir(spark, 'csv_lines')}/lines"
    lines.write.parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)
    first = lines.filter("part = 0").groupBy("file_name").agg(F.min("place").alias("first"))
    return join_small(lines, first, "file_name").select("file_name", F.when(F.col("place") == F.col("first"), 1).otherwise(2).alias("line_no"), "content")


def import_csv_folder(spark: SparkSession, folder: str, table: SavedTable) -> DataFrame:
    """Add the clean lines of files in ``folder`` that ``table`` does not have yet; returns all its lines.

    Lines have the columns of the clean lines table and ``file_name``.  A file
    with an unexpected header, or a kept line with an unreadable date, fails the
    run and nothing is added.  Files are told apart by name; hidden ones (``.``
    or ``_`` in front) are passed over.  Lines repeated within or across files all stay.
    """
    known = {r.file_name for r in table.read("files").collect()} if table.exists() else set()
    new = sorted(set(list_files(spark, folder)) - known)
    if new:
        lines = clean_invoice_lines(ingest_invoice_csv(read_export_files(spark, [f"{folder}/{name}" for name in new])), also=("file_name",))
        table.commit_parts({"lines": lines, "files": spark.createDataFrame([(name,) for name in new], "file_name string")}, append=True)
    elif not known:
        raise FileNotFoundError(f"no files in {folder}")
    return table.read("lines")
