"""What a saved segment model says about customers at other moments than its training.

Nothing is fitted here: a model's scaler, centres and labels are applied as
they were saved, so differences come from the customers alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.operators import segment
from retailscope.operators.features import standardized_rfm


def placed_customers(rfm: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """``(customer_id, cluster, distance)`` of customers with all three features, by the saved centres."""
    return segment.assign_to_centres(standardized_rfm(rfm, model["scaler"]), model["centres"])


def cluster_fit(placed: DataFrame) -> DataFrame:
    """``(cluster, customers, inertia)``: members and their summed squared distance to the centre."""
    return placed.groupBy("cluster").agg(
        F.count("*").alias("customers"), F.sum(F.col("distance") * F.col("distance")).alias("inertia")
    )


def model_drift(model: dict[str, DataFrame], placed: DataFrame) -> DataFrame:
    """Each centre with how it fitted in training (the model's ``fit``) and how it fits the ``placed`` customers."""
    def named(fit: DataFrame, when: str) -> DataFrame:
        return fit.select("cluster", F.col("customers").alias(f"{when}_customers"), F.col("inertia").alias(f"{when}_inertia"))

    figures = ["trained_customers", "trained_inertia", "current_customers", "current_inertia"]
    return (
        model["centres"].join(model["labels"], "cluster", "left")
        .join(named(model["fit"], "trained"), "cluster", "left")
        .join(named(cluster_fit(placed), "current"), "cluster", "left")
        .fillna(0, figures)
        .select("segment", *segment.COORDS, *figures)
    )


def segment_migration(before: DataFrame, after: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Customers of both RFM tables whose segment differs: ``(customer_id, segment_before, segment_after)``."""
    def segments(rfm: DataFrame, name: str) -> DataFrame:
        placed = segment.attach_segments(placed_customers(rfm, model), model["labels"])
        return placed.select("customer_id", F.col("segment").alias(name))

    both = segments(before, "segment_before").join(segments(after, "segment_after"), "customer_id")
    return both.filter(F.col("segment_before") != F.col("segment_after"))


# Reference SQL (DuckDB): July 2023 against January 2024, with the stand-in centres.
SEGMENT_MIGRATION_SQL = f"""WITH {segment.STAND_IN_CTE},
moments AS (SELECT unnest([TIMESTAMP '2023-07-01 00:00:00', TIMESTAMP '2024-01-01 00:00:00']) AS moment),
rfm_at AS (
  SELECT m.moment, c.customer_id, (epoch_us(m.moment) - epoch_us(max(c.invoice_date))) // 86400000000 AS recency,
         count(DISTINCT c.invoice_no) AS frequency, CAST(sum(c.total_price) AS DOUBLE) AS monetary
  FROM clean_lines c JOIN moments m ON c.invoice_date < m.moment GROUP BY 1, 2
),
z_at AS (
  SELECT x.moment, x.customer_id, (x.recency - r.mean) / r.scale AS zr, (x.frequency - f.mean) / f.scale AS zf,
         (x.monetary - m.mean) / m.scale AS zm
  FROM rfm_at x, (SELECT * FROM scaler WHERE feature = 'recency') r,
       (SELECT * FROM scaler WHERE feature = 'frequency') f, (SELECT * FROM scaler WHERE feature = 'monetary') m
),
placed AS (
  SELECT moment, customer_id, CASE cluster WHEN 3 THEN 'High-Value' WHEN 2 THEN 'Regular' WHEN 0 THEN 'Occasional' ELSE 'At-Risk' END AS segment
  FROM (
    SELECT z_at.*, cluster, row_number() OVER (
      PARTITION BY moment, customer_id ORDER BY (zr - cr) * (zr - cr) + (zf - cf) * (zf - cf) + (zm - cm) * (zm - cm), cluster) AS nth
    FROM z_at, centres
  ) WHERE nth = 1
)
SELECT a.customer_id, a.segment AS segment_before, b.segment AS segment_after
FROM placed a JOIN placed b ON a.customer_id = b.customer_id AND a.moment < b.moment AND a.segment <> b.segment"""
