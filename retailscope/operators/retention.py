"""How customers come back: retention by cohort and days between purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import whole_days_between
from retailscope.operators.clean import CLEAN_LINES_CTE


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers won in each month and how many of them buy in that and every later month.

    A customer keeps only the months they bought in, so no step holds more
    than one entry per calendar month of anybody's history.
    """
    month = F.trunc(F.to_date("invoice_date"), "month")
    customers = clean.filter(F.col("invoice_date").isNotNull()).groupBy("customer_id").agg(
        F.min(month).alias("cohort"), F.collect_set(month).alias("months")
    )
    active = customers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("by_month"), F.max("month").alias("latest")
    )
    # One row per calendar month is left, so the window over all of them is small.
    latest = F.max("latest").over(Window.partitionBy())
    spine = cohorts.withColumn("latest", latest).select(
        "cohort", "by_month", F.explode(F.sequence("cohort", "latest", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return spine.select(
        F.last_day("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        F.col("by_month")[F.col("cohort")].alias("cohort_customers"),
        F.coalesce(F.col("by_month")[F.col("month")], F.lit(0)).cast("bigint").alias("active_customers"),
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))


def repeat_purchase_interval(clean: DataFrame) -> DataFrame:
    """Number and median of the whole days between a customer's consecutive invoices.

    Invoices of one calendar day are less than a day apart, so they are only
    counted; the window sees one row per customer and day, however many
    invoices a customer has.
    """
    invoices = clean.groupBy("customer_id", "invoice_no").agg(F.min("invoice_date").alias("at"))
    at = F.when(F.col("invoice_no").isNotNull(), F.col("at"))
    days = invoices.groupBy("customer_id", F.to_date(at).alias("day")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(at).alias("invoices")
    )
    before = F.lag("last").over(Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("day")))
    gap = whole_days_between(F.col("first"), F.col("before"))
    gaps = days.withColumn("before", before).select("customer_id", F.inline(F.array(
        F.struct(gap.alias("days"), F.when(gap.isNotNull(), 1).otherwise(0).cast("bigint").alias("times")),
        F.struct(F.lit(0).cast("bigint").alias("days"), F.greatest(F.col("invoices") - 1, F.lit(0)).alias("times")),
    )))
    return gaps.groupBy("customer_id").agg(F.sum("times").alias("intervals"), F.percentile("days", 0.5, F.col("times")).alias("median_days"))


# Reference SQL (DuckDB) for the queries of this module.
COHORT_RETENTION_SQL = f"""WITH {CLEAN_LINES_CTE},
bought AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS month FROM clean_lines WHERE invoice_date IS NOT NULL),
won AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM won GROUP BY 1),
spine AS (
  SELECT cohort, customers, unnest(generate_series(cohort, (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS month FROM sizes
),
active AS (SELECT cohort, month, count(*) AS customers FROM bought JOIN won USING (customer_id) GROUP BY 1, 2)
SELECT CAST(last_day(s.cohort) AS DATE) AS cohort_month, CAST(date_diff('month', s.cohort, s.month) AS INTEGER) AS months_since,
       s.customers AS cohort_customers, coalesce(a.customers, 0) AS active_customers,
       coalesce(a.customers, 0) / s.customers AS retention
FROM spine s LEFT JOIN active a ON a.cohort = s.cohort AND a.month = s.month"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""WITH {CLEAN_LINES_CTE},
invoices AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS bought_at FROM clean_lines
  WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
),
gaps AS (
  SELECT customer_id, (epoch_us(bought_at) - epoch_us(lag(bought_at) OVER (PARTITION BY customer_id ORDER BY bought_at))) // 86400000000 AS days FROM invoices
)
SELECT c.customer_id, count(g.days) AS intervals, CAST(median(g.days) AS DOUBLE) AS median_days
FROM (SELECT DISTINCT customer_id FROM clean_lines) c LEFT JOIN gaps g USING (customer_id) GROUP BY 1"""
