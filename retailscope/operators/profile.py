"""Quick looks at a table: shapes, a first-rows preview and a column listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.operators.clean import CLEAN_LINES_CTE

PREVIEW_ORDER = ("invoice_date", "invoice_no", "stock_code", "description", "quantity", "unit_price", "customer_id", "country")


def shape_row(name: str, df: DataFrame) -> DataFrame:
    """``(name, n_rows, n_columns)`` of a table, counted by Spark."""
    return df.agg(
        F.lit(name).alias("name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
    )


def table_shape(raw: DataFrame, clean: DataFrame, matrix: DataFrame) -> DataFrame:
    """Rows and columns of the raw lines, clean lines and both recommendation matrices.

    ``matrix`` is the long-form item x customer matrix; its dense shape is
    (distinct items, distinct customers) and the item x item matrix is square.
    """
    dims = matrix.agg(
        F.count_distinct("description").alias("items"), F.count_distinct("customer_id").alias("customers")
    )
    dense = dims.select(
        F.inline(
            F.array(
                F.struct(F.lit("item_customer").alias("name"), F.col("items").alias("n_rows"),
                         F.col("customers").alias("n_columns")),
                F.struct(F.lit("item_item").alias("name"), F.col("items").alias("n_rows"),
                         F.col("items").alias("n_columns")),
            )
        )
    )
    return shape_row("raw", raw).unionByName(shape_row("clean", clean)).unionByName(dense)


def preview_rows(clean: DataFrame, n: int = 5, order=PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` clean lines in a stated order (ascending, nulls first), with position."""
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = clean.orderBy(*keys).limit(n)
    cols = [c for c in clean.columns]
    return top.select(F.row_number().over(Window.orderBy(*keys)).alias("position"), *cols)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column in stored order: position, name, Spark type name, non-null count and row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col("__rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


# Reference SQL (DuckDB) for the queries of this module.
PREVIEW_ROWS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY invoice_date NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST,
         description NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST,
         country NULLS FIRST) AS INTEGER) AS position, *
FROM clean_lines
ORDER BY invoice_date NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
         quantity NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST
LIMIT 5"""

COLUMN_PROFILE_SQL = """
SELECT CAST(p AS INTEGER) AS position, c AS "column", t AS data_type, nn AS non_null, r AS rows FROM (
  SELECT 1 AS p, 'invoice_no' AS c, 'string' AS t, count(invoice_no) AS nn, count(*) AS r FROM invoice_lines
  UNION ALL SELECT 2, 'stock_code', 'string', count(stock_code), count(*) FROM invoice_lines
  UNION ALL SELECT 3, 'description', 'string', count(description), count(*) FROM invoice_lines
  UNION ALL SELECT 4, 'quantity', 'bigint', count(quantity), count(*) FROM invoice_lines
  UNION ALL SELECT 5, 'invoice_date', 'string', count(invoice_date), count(*) FROM invoice_lines
  UNION ALL SELECT 6, 'unit_price', 'decimal(18,4)', count(unit_price), count(*) FROM invoice_lines
  UNION ALL SELECT 7, 'customer_id', 'string', count(customer_id), count(*) FROM invoice_lines
  UNION ALL SELECT 8, 'country', 'string', count(country), count(*) FROM invoice_lines
  UNION ALL SELECT 9, 'ingested_at', 'timestamp', count(ingested_at), count(*) FROM invoice_lines
) ORDER BY position"""
