"""Cleaning raw invoice lines into sales lines, and data-quality reports.

A raw line is kept when it has a customer, is not a cancellation (invoice
number starting with upper-case ``C``; a null invoice number is kept) and has
a positive quantity and a positive unit price.  Cancellations are dropped,
not netted.  Kept lines get a normalised customer id, a parsed date and a line
total; a kept line whose date text cannot be parsed fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.functions.dates import INVOICE_DATE_FORMATS, is_bad_date, parse_local_datetime
from retailscope.functions.ids import customer_key
from retailscope.operators.joins import join_small
from retailscope.sources.storage import work_root
from retailscope.sources.tables import INVOICE_COLUMNS

CANCELLED_PREFIX = "C"
# Hashes of repeated lines that are sent to every task; more are joined.
BROADCAST_HASHES = 5_000_000

CLEAN_COLUMNS = INVOICE_COLUMNS + ("total_price",)


def has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def is_cancelled(prefix: str = CANCELLED_PREFIX) -> Column:
    """Invoice number starts with the prefix (case-sensitive); null means not cancelled."""
    return F.coalesce(F.col("invoice_no").startswith(prefix), F.lit(False))


def is_positive_line() -> Column:
    """Quantity and unit price both present and above zero."""
    return F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))


def keep_condition(prefix: str = CANCELLED_PREFIX) -> Column:
    return has_customer() & ~is_cancelled(prefix) & is_positive_line()


def clean_invoice_lines(raw: DataFrame, formats=INVOICE_DATE_FORMATS, prefix: str = CANCELLED_PREFIX, also: tuple[str, ...] = ()) -> DataFrame:
    """Clean sales lines: the columns ``also`` as they are, then the nine of :data:`CLEAN_COLUMNS`.

    The filters reach the Parquet scan as pushed filters.  The optimizer may
    also move later filters on the parsed date below the cleaning filter, so
    the failure on unparseable text carries the keep condition itself: junk
    dates on dropped lines can never fail the job, whatever order the
    predicates run in.
    """
    keep = keep_condition(prefix)
    text = F.col("invoice_date")
    parsed = F.col("__parsed")
    checked = F.when(
        keep & text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable invoice_date: "), text)),
    ).otherwise(parsed)
    kept = raw.filter(keep).withColumn("__parsed", parse_local_datetime(text, formats))
    return kept.select(
        *also,
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        checked.alias("invoice_date"),
        "unit_price",
        customer_key(F.col("customer_id")).alias("customer_id"),
        "country",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("total_price"),
    )


def cleaning_rule_counts(raw: DataFrame, formats=INVOICE_DATE_FORMATS, prefix: str = CANCELLED_PREFIX) -> DataFrame:
    """Lines each cleaning rule removes, each rule counted on all raw lines (counts overlap).

    One pass with conditional counts, then unpivoted to ``(rule, lines)``.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~has_customer()).alias("no_customer"),
        F.count_if(is_cancelled(prefix)).alias("cancelled"),
        F.count_if(~is_positive_line()).alias("non_positive"),
        F.count_if(is_bad_date(F.col("invoice_date"), formats)).alias("bad_date"),
        F.count_if(keep_condition(prefix)).alias("kept"),
    )
    rules = ["raw", "no_customer", "cancelled", "non_positive", "bad_date", "kept"]
    return counts.unpivot([], rules, "rule", "lines").select("rule", F.col("lines").cast("bigint").alias("lines"))


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Business-identical lines that occur more than once, with copies and distinct deliveries.

    Nulls group with nulls.  Lines are first counted by a hash of their
    values, so only those whose hash comes again are moved whole and compared.
    """
    work_root(raw.sparkSession)
    keys = list(INVOICE_COLUMNS)
    hashed = raw.select(*keys, "ingested_at", F.xxhash64(*keys).alias("__hash"))
    again = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("__hash").checkpoint()
    return (
        join_small(hashed, again, "__hash", "left_semi", max_rows=BROADCAST_HASHES)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("ingested_at").alias("deliveries"))
        .filter(F.col("copies") > 1)
    )


# Reference SQL (DuckDB) for the cleaning step, shared by every query over clean lines.
CLEAN_LINES_CTE = """clean_lines AS (
  SELECT invoice_no, stock_code, description, quantity,
         CASE
           WHEN invoice_date IS NULL THEN NULL
           WHEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
             THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
           WHEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') IS NOT NULL
             THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
           ELSE error('unparseable invoice_date: ' || invoice_date)
         END AS invoice_date,
         unit_price,
         CAST(CAST(trunc(CAST(customer_id AS DECIMAL(38,6))) AS BIGINT) AS VARCHAR) AS customer_id,
         country,
         CAST(quantity * unit_price AS DECIMAL(38,4)) AS total_price
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
    AND (invoice_no IS NULL OR NOT starts_with(invoice_no, 'C'))
    AND quantity > 0 AND unit_price > 0
)"""

CLEAN_INVOICE_LINES_SQL = f"WITH {CLEAN_LINES_CTE}\nSELECT * FROM clean_lines"

CLEANING_RULE_COUNTS_SQL = """
WITH flags AS (
  SELECT customer_id IS NULL AS no_customer,
         coalesce(starts_with(invoice_no, 'C'), false) AS cancelled,
         NOT coalesce(quantity > 0 AND unit_price > 0, false) AS non_positive,
         invoice_date IS NOT NULL
           AND try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') IS NULL
           AND try_strptime(invoice_date, '%m/%d/%Y %H:%M') IS NULL AS bad_date
  FROM invoice_lines
)
SELECT rule, lines FROM (
  SELECT 1 AS o, 'raw' AS rule, count(*) AS lines FROM flags
  UNION ALL SELECT 2, 'no_customer', count(*) FILTER (WHERE no_customer) FROM flags
  UNION ALL SELECT 3, 'cancelled', count(*) FILTER (WHERE cancelled) FROM flags
  UNION ALL SELECT 4, 'non_positive', count(*) FILTER (WHERE non_positive) FROM flags
  UNION ALL SELECT 5, 'bad_date', count(*) FILTER (WHERE bad_date) FROM flags
  UNION ALL SELECT 6, 'kept', count(*) FILTER (WHERE NOT no_customer AND NOT cancelled AND NOT non_positive) FROM flags
) ORDER BY o
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       count(*) AS copies, count(DISTINCT ingested_at) AS deliveries
FROM invoice_lines
GROUP BY ALL
HAVING count(*) > 1
"""
