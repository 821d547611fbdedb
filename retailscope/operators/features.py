"""Recency, Frequency and Monetary (RFM) customer features and their scaling.

recency   whole days from the customer's latest purchase to a snapshot
frequency distinct invoice numbers
monetary  exact (decimal) sum of line totals

The snapshot is the latest clean purchase plus one day.  It is used through a
scalar subquery, so Spark computes it once and inlines it into the per-customer
aggregate without any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import local_moment, whole_days_between
from retailscope.operators.clean import CLEAN_LINES_CTE
from retailscope.operators.sales import histogram, histogram_sql

FEATURES = ("recency", "frequency", "monetary")

# Precision of the distinct-count sketch: 2^14 registers, about 0.8% relative
# error once the sketch leaves its exact small-set mode.
FREQUENCY_SKETCH_LG_K = 14


def snapshot_date(clean: DataFrame, offset: str = "INTERVAL 24 HOURS") -> DataFrame:
    """One row: the greatest non-null clean invoice date plus exactly one day."""
    return clean.agg((F.max("invoice_date") + F.expr(offset)).alias("snapshot"))


def invoice_sums(clean: DataFrame) -> DataFrame:
    """One row per customer, invoice and date, with the sum of its lines.

    RFM tables of any moment come out the same from these rows as from the
    lines, so jobs that look at several moments save them and scan the lines once.
    """
    return clean.groupBy("customer_id", "invoice_no", "invoice_date").agg(
        F.sum("total_price").cast("decimal(38,4)").alias("total_price")
    )


def _per_customer(clean: DataFrame) -> DataFrame:
    return clean.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_price").cast("decimal(38,4)").alias("monetary"),
    )


def customer_rfm(clean: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """One row per customer: ``(customer_id, recency, frequency, monetary)``.

    ``snapshot`` defaults to :func:`snapshot_date` of the same lines.  Recency
    is null for a customer whose dates are all null.
    """
    per_customer = _per_customer(clean)
    if snapshot is None:
        snapshot = per_customer.agg((F.max("last_purchase") + F.expr("INTERVAL 24 HOURS")).alias("s")).scalar()
    return per_customer.select(
        "customer_id",
        whole_days_between(snapshot, F.col("last_purchase")).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def customer_rfm_as_of(clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """RFM as it stood at ``as_of`` (no zone): only dated lines strictly before it count."""
    cutoff = local_moment(as_of)
    history = clean.filter(F.col("invoice_date") < cutoff)
    return customer_rfm(history, snapshot=cutoff)


def rfm_histograms(rfm: DataFrame, bins: int = 30, max_frequency: int = 100, max_monetary: int = 10000) -> DataFrame:
    """Thirty-bin histograms of recency (all), frequency below 100 and monetary below 10,000."""
    values = (
        rfm.select(
            F.explode(
                F.array(
                    F.struct(F.lit("recency").alias("measure"), F.col("recency").cast("double").alias("x"),
                             F.col("recency").isNotNull().alias("keep")),
                    F.struct(F.lit("frequency").alias("measure"), F.col("frequency").cast("double").alias("x"),
                             (F.col("frequency") < max_frequency).alias("keep")),
                    F.struct(F.lit("monetary").alias("measure"), F.col("monetary").cast("double").alias("x"),
                             (F.col("monetary") < max_monetary).alias("keep")),
                )
            ).alias("v")
        )
        .filter(F.col("v.keep"))
        .select("v.measure", "v.x")
    )
    return histogram(values, "x", bins, group="measure").withColumnRenamed("n", "customers")


def approx_customer_frequency(clean: DataFrame, lg_k: int = FREQUENCY_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct invoices per customer from a mergeable HLL sketch.

    The sketch is exact for small sets and has a fixed size per customer, so
    the partial aggregate stays small however many lines a customer has; no
    shuffle of ``(customer, invoice)`` pairs is needed as for the exact count.
    """
    return clean.groupBy("customer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", lg_k)).cast("double").alias("frequency_estimate")
    )


def complete_rfm(rfm: DataFrame) -> DataFrame:
    """Customers whose three features are all present, monetary as double."""
    return rfm.filter(
        F.col("recency").isNotNull() & F.col("frequency").isNotNull() & F.col("monetary").isNotNull()
    ).select("customer_id", "recency", "frequency", F.col("monetary").cast("double").alias("monetary"))


def rfm_scaler(rfm: DataFrame) -> DataFrame:
    """Mean and population standard deviation (1 when it is 0) per feature, and n."""
    x = complete_rfm(rfm)
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_sd")]
    stats = x.agg(*aggs, F.count(F.lit(1)).alias("n"))
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"{f}_mean").alias("mean"),
            F.when(F.col(f"{f}_sd") == 0, F.lit(1.0)).otherwise(F.col(f"{f}_sd")).alias("scale"),
            F.col("n").alias("n"),
        )
        for f in FEATURES
    ]
    return stats.select(F.inline(F.array(*rows)))


def scaler_struct(scaler: DataFrame) -> Column:
    """The three (mean, scale) pairs of a scaler table as one struct-valued scalar subquery."""
    fields = []
    for f in FEATURES:
        fields += [
            F.max(F.when(F.col("feature") == f, F.col("mean"))).alias(f"{f}_mean"),
            F.max(F.when(F.col("feature") == f, F.col("scale"))).alias(f"{f}_scale"),
        ]
    return scaler.agg(F.struct(*fields).alias("s")).scalar()


def standardize(df: DataFrame, scaler: DataFrame, keep: list[str] | tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Append ``z_recency, z_frequency, z_monetary`` = (value - mean) / scale."""
    s = scaler_struct(scaler)
    zs = [((F.col(f).cast("double") - s[f"{f}_mean"]) / s[f"{f}_scale"]).alias(f"z_{f}") for f in FEATURES]
    return df.select(*keep, *zs)


def standardized_rfm(rfm: DataFrame, scaler: DataFrame | None = None) -> DataFrame:
    """Z-scores of customers with all three features present."""
    x = complete_rfm(rfm)
    return standardize(x, scaler if scaler is not None else rfm_scaler(rfm))


# Reference SQL (DuckDB) for the queries of this module.
_SNAPSHOT_CTE = "snap AS (SELECT max(invoice_date) + INTERVAL 24 HOURS AS snapshot FROM clean_lines)"

SNAPSHOT_DATE_SQL = f"WITH {CLEAN_LINES_CTE}, {_SNAPSHOT_CTE} SELECT snapshot FROM snap"

RFM_CTE = f"""{CLEAN_LINES_CTE}, {_SNAPSHOT_CTE},
rfm AS (
  SELECT customer_id,
         CAST((epoch_us((SELECT snapshot FROM snap)) - epoch_us(max(invoice_date))) // 86400000000 AS BIGINT) AS recency,
         count(DISTINCT invoice_no) AS frequency,
         CAST(sum(total_price) AS DECIMAL(38,4)) AS monetary
  FROM clean_lines GROUP BY customer_id
)"""

CUSTOMER_RFM_SQL = f"WITH {RFM_CTE} SELECT * FROM rfm"

CUSTOMER_RFM_AS_OF_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_id,
       CAST((epoch_us(TIMESTAMP '2023-07-01 00:00:00') - epoch_us(max(invoice_date))) // 86400000000 AS BIGINT) AS recency,
       count(DISTINCT invoice_no) AS frequency,
       CAST(sum(total_price) AS DECIMAL(38,4)) AS monetary
FROM clean_lines WHERE invoice_date < TIMESTAMP '2023-07-01 00:00:00' GROUP BY customer_id"""

RFM_HISTOGRAMS_SQL = f"""WITH {RFM_CTE},
{histogram_sql('''SELECT 'recency' AS g, recency AS x FROM rfm WHERE recency IS NOT NULL
  UNION ALL SELECT 'frequency', frequency FROM rfm WHERE frequency < 100
  UNION ALL SELECT 'monetary', monetary FROM rfm WHERE monetary < 10000''', group="measure", count_name="customers")}"""

APPROX_CUSTOMER_FREQUENCY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_id, CAST(count(DISTINCT invoice_no) AS DOUBLE) AS frequency_estimate
FROM clean_lines GROUP BY customer_id"""

SCALER_CTE = f"""{RFM_CTE},
complete AS (SELECT customer_id, recency, frequency, CAST(monetary AS DOUBLE) AS monetary FROM rfm
             WHERE recency IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL),
scaler AS (
  SELECT 'recency' AS feature, avg(recency) AS mean,
         CASE WHEN stddev_pop(recency) = 0 THEN 1.0 ELSE stddev_pop(recency) END AS scale, count(*) AS n FROM complete
  UNION ALL
  SELECT 'frequency', avg(frequency), CASE WHEN stddev_pop(frequency) = 0 THEN 1.0 ELSE stddev_pop(frequency) END,
         count(*) FROM complete
  UNION ALL
  SELECT 'monetary', avg(monetary), CASE WHEN stddev_pop(monetary) = 0 THEN 1.0 ELSE stddev_pop(monetary) END,
         count(*) FROM complete
)"""

RFM_SCALER_SQL = f"WITH {SCALER_CTE} SELECT * FROM scaler"

ZSCORES_CTE = f"""{SCALER_CTE},
z AS (
  SELECT c.customer_id,
         (c.recency - r.mean) / r.scale AS z_recency,
         (c.frequency - f.mean) / f.scale AS z_frequency,
         (c.monetary - m.mean) / m.scale AS z_monetary
  FROM complete c, (SELECT * FROM scaler WHERE feature = 'recency') r,
       (SELECT * FROM scaler WHERE feature = 'frequency') f, (SELECT * FROM scaler WHERE feature = 'monetary') m
)"""

STANDARDIZED_RFM_SQL = f"WITH {ZSCORES_CTE} SELECT * FROM z"


def customer_main_country(clean: DataFrame) -> DataFrame:
    """``(customer_id, country)``: the country of most of a customer's clean lines, ties by name.

    Lines are first counted per (customer, country), so the ranking window
    only sees a customer's few countries, never their lines.
    """
    per = (
        clean.filter(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    order = Window.partitionBy("customer_id").orderBy(F.col("lines").desc(), F.col("country").asc())
    return per.withColumn("r", F.row_number().over(order)).filter(F.col("r") == 1).select("customer_id", "country")


def country_rfm_summary(rfm: DataFrame, main_country: DataFrame) -> DataFrame:
    """Customers and their mean recency, frequency and monetary per main country."""
    return (
        rfm.join(main_country, "customer_id")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("recency").alias("recency"),
            F.avg("frequency").alias("frequency"),
            F.avg(F.col("monetary").cast("double")).alias("monetary"),
        )
    )


COUNTRY_RFM_SUMMARY_SQL = f"""WITH {RFM_CTE},
per AS (SELECT customer_id, country, count(*) AS lines FROM clean_lines WHERE country IS NOT NULL GROUP BY 1, 2),
main AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, country) AS r FROM per
  ) WHERE r = 1
)
SELECT m.country, count(*) AS customers, avg(r.recency) AS recency, avg(r.frequency) AS frequency,
       avg(CAST(r.monetary AS DOUBLE)) AS monetary
FROM rfm r JOIN main m USING (customer_id) GROUP BY m.country"""
