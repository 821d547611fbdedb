"""Sales summaries over clean lines: rankings, calendar series and spend per invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.binning import bin_lower, bin_upper, equal_width_bin, widened_bounds
from retailscope.functions.dates import month_end
from retailscope.operators.clean import CLEAN_LINES_CTE


def _ranked_top(totals: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """Top ``n`` rows by ``value`` descending, ties by ``key`` ascending, with rank 1..n.

    ``orderBy + limit`` plans as a per-partition top-n and one small merge;
    the rank window then runs over at most ``n`` rows.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, value)


def top_countries_by_lines(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most clean lines (null country left out)."""
    totals = clean.filter(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    return _ranked_top(totals, "country", "lines", n)


def top_products_by_units(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` descriptions with the most units sold (null description left out)."""
    totals = (
        clean.filter(F.col("description").isNotNull())
        .groupBy("description")
        .agg(F.sum("quantity").alias("units"))
    )
    return _ranked_top(totals, "description", "units", n)


def monthly_totals(clean: DataFrame) -> DataFrame:
    """``(month_start, revenue)`` for months with dated clean lines."""
    return (
        clean.filter(F.col("invoice_date").isNotNull())
        .groupBy(F.trunc(F.to_date("invoice_date"), "month").alias("month_start"))
        .agg(F.sum("total_price").alias("revenue"))
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per calendar month labelled by month end, empty months as zero."""
    return fill_month_spine(monthly_totals(clean))


def fill_month_spine(monthly: DataFrame) -> DataFrame:
    """``(month_end, revenue)`` for every month between the first and last, zero where absent.

    The monthly totals (one row per calendar month, so bounded by the date
    span, not by the data) are packed into a single map; the spine steps
    through month starts from the first to the last month and looks each one
    up.  No second pass over the lines and no join is needed.
    """
    packed = monthly.agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "revenue"))).alias("by_month"),
        F.min("month_start").alias("lo"),
        F.max("month_start").alias("hi"),
    )
    spine = packed.select("by_month", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return spine.select(
        F.last_day("month_start").alias("month_end"),
        F.coalesce(F.col("by_month")[F.col("month_start")], F.lit(0)).cast("decimal(38,4)").alias("revenue"),
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Lines, revenue and distinct customers per invoice number (null invoice left out)."""
    return (
        clean.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("total_price").alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def histogram(values: DataFrame, value: str, bins: int = 30, group: str | None = None) -> DataFrame:
    """Equal-width histogram with every bin present, per group when ``group`` is given.

    Bounds are the minimum and maximum of each group (widened by 0.5 when
    equal).  Counting is a partial aggregate on ``(group, bin)``; the bounds
    table has one row per group and is joined back as a broadcast.
    """
    keys = [group] if group else []
    x = F.col(value).cast("double")
    stats = values.groupBy(*keys).agg(F.min(x).alias("lo0"), F.max(x).alias("hi0"))
    lo, hi = widened_bounds(F.col("lo0"), F.col("hi0"))
    stats = stats.select(*keys, lo.alias("lo"), hi.alias("hi"))
    if keys:
        # One bounds row per group, joined by the group key.
        binned = values.join(F.broadcast(stats), keys, "inner")
    else:
        # A single pair of bounds enters as a scalar subquery.
        bounds = stats.select(F.struct("lo", "hi").alias("b")).scalar()
        binned = values.withColumn("lo", bounds["lo"]).withColumn("hi", bounds["hi"])
    counts = binned.groupBy(*keys, equal_width_bin(x, F.col("lo"), F.col("hi"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spine = stats.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = spine.join(counts, keys + ["bin"], "left")
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        bin_lower(F.col("bin"), F.col("lo"), F.col("hi"), bins).alias("lower"),
        bin_upper(F.col("bin"), F.col("lo"), F.col("hi"), bins).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def invoice_spend_histogram(totals: DataFrame, bins: int = 30) -> DataFrame:
    """Thirty-bin histogram of spend per invoice."""
    return histogram(totals.select("revenue"), "revenue", bins).withColumnRenamed("n", "invoices")


def product_monthly_demand(clean: DataFrame) -> DataFrame:
    """Units, revenue and distinct customers per product and calendar month."""
    return (
        clean.filter(F.col("description").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("description", month_end(F.col("invoice_date")).alias("month_end"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


# Reference SQL (DuckDB) for the queries of this module.
TOP_COUNTRIES_BY_LINES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank, country, count(*) AS lines
FROM clean_lines WHERE country IS NOT NULL GROUP BY country
ORDER BY lines DESC, country LIMIT 10"""

TOP_PRODUCTS_BY_UNITS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, description) AS INTEGER) AS rank,
       description, CAST(sum(quantity) AS BIGINT) AS units
FROM clean_lines WHERE description IS NOT NULL GROUP BY description
ORDER BY units DESC, description LIMIT 10"""

MONTHLY_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE},
monthly AS (
  SELECT date_trunc('month', invoice_date)::DATE AS month_start, sum(total_price) AS revenue
  FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY 1
),
spine AS (
  SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM monthly
)
SELECT last_day(s.month_start) AS month_end, CAST(coalesce(m.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM spine s LEFT JOIN monthly m USING (month_start)
ORDER BY 1"""

INVOICE_TOTALS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT invoice_no, count(*) AS lines, CAST(sum(total_price) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM clean_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no"""


def histogram_sql(values_sql: str, bins: int = 30, group: str | None = None, count_name: str = "n") -> str:
    """DuckDB histogram over ``values_sql`` yielding ``(g, x)`` (or just ``x``), same bin rule as :func:`histogram`.

    The result columns are ``[group,] bin, lower, upper, count_name``.
    """
    g = "g, " if group else ""
    out_g = f"g AS {group}, " if group else ""
    gj = "USING (g, bin)" if group else "USING (bin)"
    gs = "USING (g)" if group else "ON true"
    return f"""vals AS ({values_sql}),
stats0 AS (SELECT {g}min(CAST(x AS DOUBLE)) AS lo0, max(CAST(x AS DOUBLE)) AS hi0 FROM vals {"GROUP BY g" if group else ""}),
stats AS (SELECT {g}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                 CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM stats0),
guess AS (SELECT {g}CAST(x AS DOUBLE) AS x, lo, hi, (hi - lo) / {float(bins)} AS w,
                 CAST(floor((CAST(x AS DOUBLE) - lo) / ((hi - lo) / {float(bins)})) AS INTEGER) AS b0
          FROM vals JOIN stats {gs}),
binned AS (SELECT {g}least(greatest(CASE WHEN x < lo + b0 * w THEN b0 - 1
                                          WHEN x >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END, 0), {bins - 1}) AS bin
           FROM guess),
counts AS (SELECT {g}bin, count(*) AS n FROM binned GROUP BY ALL),
spine AS (SELECT {g}lo, hi, unnest(range(0, {bins})) AS bin FROM stats)
SELECT {out_g}CAST(bin AS INTEGER) AS bin, lo + bin * ((hi - lo) / {float(bins)}) AS lower,
       lo + (bin + 1) * ((hi - lo) / {float(bins)}) AS upper, CAST(coalesce(n, 0) AS BIGINT) AS {count_name}
FROM spine LEFT JOIN counts {gj}"""


INVOICE_SPEND_HISTOGRAM_SQL = f"""WITH {CLEAN_LINES_CTE},
{histogram_sql("SELECT sum(total_price) AS x FROM clean_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no", count_name="invoices")}"""

PRODUCT_MONTHLY_DEMAND_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT description, last_day(invoice_date::DATE) AS month_end, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(38,4)) AS revenue, count(DISTINCT customer_id) AS customers
FROM clean_lines WHERE description IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2"""

COUNTRY_LINE_COUNTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT country, count(*) AS lines FROM clean_lines WHERE country IS NOT NULL GROUP BY country"""

PRODUCT_UNITS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT description, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM clean_lines WHERE description IS NOT NULL GROUP BY description"""
