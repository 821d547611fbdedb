"""Customer segments: nearest-centre assignment, cluster profiles, labels and scoring.

A segment model is three small tables: the scaler ``(feature, mean, scale)``,
the centres ``(cluster, z_recency, z_frequency, z_monetary)`` and the label map
``(cluster, segment)``.  They enter customer-sized work as scalar subqueries
or broadcasts, so scoring any number of rows needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.vectors import nearest_centre
from retailscope.operators.features import ZSCORES_CTE, standardize
from retailscope.operators.joins import join_bounded, join_small

COORDS = ("z_recency", "z_frequency", "z_monetary")

# Segment names in order of mean spend, highest first.
SEGMENT_NAMES = ("High-Value", "Regular", "Occasional", "At-Risk")

# Rule-based names, used for comparison only.
RULE_HIGH_VALUE, RULE_AT_RISK, RULE_REGULAR, RULE_OCCASIONAL = "High-Value", "At-Risk", "Regular", "Occasional"


def centres_array(centres: DataFrame) -> Column:
    """All centres as one array-of-struct scalar subquery, ordered by cluster."""
    return centres.agg(
        F.array_sort(F.collect_list(F.struct(F.col("cluster").cast("int").alias("cluster"), *COORDS))).alias("c")
    ).scalar()


def _with_centres(df: DataFrame, centres: DataFrame) -> tuple[DataFrame, Column]:
    """Project the centre array as a column (a subquery cannot sit inside a lambda) and the nearest-centre struct."""
    df = df.withColumn("__centres", centres_array(centres))
    return df, nearest_centre([F.col(c) for c in COORDS], F.col("__centres"), list(COORDS))


def assign_to_centres(z: DataFrame, centres: DataFrame, keep=("customer_id",)) -> DataFrame:
    """Nearest centre per row (ties to the lower cluster) and the Euclidean distance to it."""
    z, best = _with_centres(z, centres)
    return z.select(*keep, best["cluster"].cast("int").alias("cluster"), F.sqrt(best["d2"]).alias("distance"))


def segment_features(rfm: DataFrame, scaler: DataFrame) -> DataFrame:
    """Complete customers with unscaled features kept beside their z-scores."""
    x = rfm.filter(
        F.col("recency").isNotNull() & F.col("frequency").isNotNull() & F.col("monetary").isNotNull()
    ).select(
        "customer_id", "recency", "frequency",
        F.col("monetary").cast("double").alias("monetary"), F.col("monetary").alias("monetary_exact"),
    )
    return standardize(x, scaler, keep=("customer_id", "recency", "frequency", "monetary", "monetary_exact"))


def cluster_profile(assigned: DataFrame) -> DataFrame:
    """Mean unscaled recency, frequency, monetary and member count per non-empty cluster."""
    return assigned.groupBy("cluster").agg(
        F.avg("recency").alias("recency"),
        F.avg("frequency").alias("frequency"),
        F.avg(F.col("monetary").cast("double")).alias("monetary"),
        F.count(F.lit(1)).alias("n_customers"),
    )


def profile_quantiles(profile: DataFrame) -> DataFrame:
    """Linear-interpolation percentiles over the cluster means, each cluster counted once."""
    return profile.agg(
        F.percentile("monetary", F.lit(0.75)).alias("q75_monetary"),
        F.percentile("frequency", F.lit(0.25)).alias("q25_frequency"),
        F.percentile("frequency", F.lit(0.5)).alias("q50_frequency"),
        F.percentile("recency", F.lit(0.5)).alias("q50_recency"),
    )


def label_clusters_by_rules(profile: DataFrame, quantiles: DataFrame | None = None) -> DataFrame:
    """First matching threshold rule per cluster; two clusters may share a name."""
    q = (quantiles if quantiles is not None else profile_quantiles(profile)).select(F.struct("*").alias("q")).scalar()
    m, f, r = F.col("monetary"), F.col("frequency"), F.col("recency")
    segment = (
        F.when((m > q["q75_monetary"]) & (f > q["q50_frequency"]), F.lit(RULE_HIGH_VALUE))
        .when((r > q["q50_recency"]) & (f < q["q50_frequency"]), F.lit(RULE_AT_RISK))
        .when(f >= q["q25_frequency"], F.lit(RULE_REGULAR))
        .otherwise(F.lit(RULE_OCCASIONAL))
    )
    return profile.select(F.col("cluster").cast("int").alias("cluster"), segment.alias("segment"))


def label_clusters_by_rank(profile: DataFrame, names=SEGMENT_NAMES) -> DataFrame:
    """Clusters ranked by mean spend (ties by cluster number) get the names in order, and their rank as name after the last."""
    rank = F.row_number().over(Window.orderBy(F.col("monetary").desc(), F.col("cluster").asc()))
    labelled = profile.select(F.col("cluster").cast("int").alias("cluster"), rank.alias("rank"))
    return labelled.select(
        "cluster", "rank",
        F.coalesce(F.try_element_at(F.array(*[F.lit(n) for n in names]), F.col("rank")), F.concat(F.lit("Spend rank "), F.col("rank"))).alias("segment"),
    )


def attach_segments(df: DataFrame, labels: DataFrame, k_bound: int | None = 64) -> DataFrame:
    """Left-join the segment name by cluster; the label map has one row per cluster."""
    return join_bounded(df, labels.select("cluster", "segment"), "cluster", "left", k_bound)


def validate_requests(requests: DataFrame) -> DataFrame:
    """``is_valid`` and the first failed check as ``reason`` for every request row."""
    r, f, m = F.col("recency"), F.col("frequency"), F.col("monetary")
    reason = (
        F.when(r.isNull(), F.lit("recency is missing"))
        .when(r < 0, F.lit("recency is negative"))
        .when(f.isNull(), F.lit("frequency is missing"))
        .when(f < 1, F.lit("frequency is below 1"))
        .when(m.isNull(), F.lit("monetary is missing"))
        .when(F.isnan(m), F.lit("monetary is not a number"))
        .when(m < 0, F.lit("monetary is negative"))
    )
    return requests.select("request_id", "recency", "frequency", "monetary", reason.isNull().alias("is_valid"), reason.alias("reason"))


def score_requests(requests: DataFrame, scaler: DataFrame, centres: DataFrame, labels: DataFrame) -> DataFrame:
    """Validate, standardise, assign and label each request row; invalid rows get nulls."""
    checked = validate_requests(requests)
    z = standardize(checked, scaler, keep=("request_id", "is_valid"))
    z, best = _with_centres(z, centres)
    valid = F.col("is_valid")
    scored = z.select(
        "request_id",
        *[F.when(valid, F.col(c)).alias(c) for c in COORDS],
        F.when(valid, best["cluster"]).cast("int").alias("cluster"),
    )
    return attach_segments(scored, labels).select("request_id", *COORDS, "cluster", "segment")


def add_action_notes(df: DataFrame, actions: DataFrame) -> DataFrame:
    """Append the note of the exactly equal segment name, '' when none."""
    notes = actions.select("segment", F.col("note").alias("__note"))
    joined = join_small(df, notes, "segment", "left")
    return joined.withColumn("note", F.coalesce(F.col("__note"), F.lit(""))).drop("__note")


def unscaled_columns() -> list[Column]:
    return [F.col("recency"), F.col("frequency"), F.col("monetary_exact").alias("monetary")]


def customer_segments(assigned: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers with unscaled RFM, cluster and segment name."""
    return attach_segments(assigned, labels).select("customer_id", *unscaled_columns(), "cluster", "segment")


__all__ = [
    "COORDS", "SEGMENT_NAMES", "centres_array", "assign_to_centres", "segment_features",
    "cluster_profile", "profile_quantiles", "label_clusters_by_rules", "label_clusters_by_rank",
    "attach_segments", "validate_requests", "score_requests", "add_action_notes", "customer_segments",
]


# Reference SQL (DuckDB) for the stand-in model queries.  The centre values
# are the stand-in centres of the segmentation jobs.

STAND_IN_CTE = f"""{ZSCORES_CTE},
centres AS (
  SELECT * FROM (VALUES (0, -0.5, -0.3, -0.2), (1, 1.5, -0.5, -0.3), (2, -0.7, 1.5, 1.0), (3, -0.9, 5.0, 6.0))
    t(cluster, cr, cf, cm)
),
dists AS (
  SELECT z.customer_id, c.cluster,
         (z.z_recency - c.cr) * (z.z_recency - c.cr) + (z.z_frequency - c.cf) * (z.z_frequency - c.cf)
         + (z.z_monetary - c.cm) * (z.z_monetary - c.cm) AS d2
  FROM z, centres c
),
assigned AS (
  SELECT customer_id, CAST(cluster AS INTEGER) AS cluster, sqrt(d2) AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY d2, cluster) AS rn FROM dists
  ) WHERE rn = 1
),
profile AS (
  SELECT a.cluster, avg(c.recency) AS recency, avg(c.frequency) AS frequency, avg(c.monetary) AS monetary,
         count(*) AS n_customers
  FROM assigned a JOIN complete c USING (customer_id) GROUP BY a.cluster
),
quantiles AS (
  SELECT quantile_cont(monetary, 0.75) AS q75_monetary, quantile_cont(frequency, 0.25) AS q25_frequency,
         quantile_cont(frequency, 0.5) AS q50_frequency, quantile_cont(recency, 0.5) AS q50_recency
  FROM profile
),
rank_labels AS (
  SELECT cluster, CAST(rank AS INTEGER) AS rank,
         CASE rank WHEN 1 THEN 'High-Value' WHEN 2 THEN 'Regular' WHEN 3 THEN 'Occasional' WHEN 4 THEN 'At-Risk' END
           AS segment
  FROM (SELECT cluster, row_number() OVER (ORDER BY monetary DESC, cluster) AS rank FROM profile)
),
segments AS (
  SELECT a.customer_id, r.recency, r.frequency, r.monetary, a.cluster, l.segment
  FROM assigned a JOIN rfm r USING (customer_id) LEFT JOIN rank_labels l USING (cluster)
),
checked AS (
  SELECT request_id, recency, frequency, monetary,
         CASE WHEN recency IS NULL THEN 'recency is missing'
              WHEN recency < 0 THEN 'recency is negative'
              WHEN frequency IS NULL THEN 'frequency is missing'
              WHEN frequency < 1 THEN 'frequency is below 1'
              WHEN monetary IS NULL THEN 'monetary is missing'
              WHEN isnan(monetary) THEN 'monetary is not a number'
              WHEN monetary < 0 THEN 'monetary is negative' END AS reason
  FROM score_requests
),
request_z AS (
  SELECT q.request_id,
         CASE WHEN q.reason IS NULL THEN (q.recency - r.mean) / r.scale END AS z_recency,
         CASE WHEN q.reason IS NULL THEN (q.frequency - f.mean) / f.scale END AS z_frequency,
         CASE WHEN q.reason IS NULL THEN (q.monetary - m.mean) / m.scale END AS z_monetary,
         row_number() OVER () AS row_id
  FROM checked q, (SELECT * FROM scaler WHERE feature = 'recency') r,
       (SELECT * FROM scaler WHERE feature = 'frequency') f, (SELECT * FROM scaler WHERE feature = 'monetary') m
),
request_cluster AS (
  SELECT row_id, cluster FROM (
    SELECT q.row_id, c.cluster, row_number() OVER (PARTITION BY q.row_id ORDER BY
             (q.z_recency - c.cr) * (q.z_recency - c.cr) + (q.z_frequency - c.cf) * (q.z_frequency - c.cf)
             + (q.z_monetary - c.cm) * (q.z_monetary - c.cm), c.cluster) AS rn
    FROM request_z q, centres c WHERE q.z_recency IS NOT NULL
  ) WHERE rn = 1
),
scored AS (
  SELECT q.request_id, q.z_recency, q.z_frequency, q.z_monetary, CAST(c.cluster AS INTEGER) AS cluster, l.segment
  FROM request_z q LEFT JOIN request_cluster c USING (row_id) LEFT JOIN rank_labels l ON l.cluster = c.cluster
)"""

ASSIGN_CUSTOMERS_TO_CENTRES_SQL = f"WITH {STAND_IN_CTE} SELECT customer_id, cluster, distance FROM assigned"
CLUSTER_PROFILE_SQL = f"WITH {STAND_IN_CTE} SELECT * FROM profile"
PROFILE_QUANTILES_SQL = f"WITH {STAND_IN_CTE} SELECT * FROM quantiles"
LABEL_CLUSTERS_BY_RULES_SQL = f"""WITH {STAND_IN_CTE}
SELECT p.cluster,
       CASE WHEN p.monetary > q.q75_monetary AND p.frequency > q.q50_frequency THEN 'High-Value'
            WHEN p.recency > q.q50_recency AND p.frequency < q.q50_frequency THEN 'At-Risk'
            WHEN p.frequency >= q.q25_frequency THEN 'Regular'
            ELSE 'Occasional' END AS segment
FROM profile p, quantiles q"""
LABEL_CLUSTERS_BY_RANK_SQL = f"WITH {STAND_IN_CTE} SELECT * FROM rank_labels"
CUSTOMER_SEGMENTS_SQL = f"WITH {STAND_IN_CTE} SELECT * FROM segments"
SEGMENT_SCATTER_POINTS_SQL = f"""WITH {STAND_IN_CTE}
SELECT customer_id, recency, CAST(monetary AS DOUBLE) AS monetary, segment FROM segments"""
AT_RISK_CUSTOMERS_SQL = f"""WITH {STAND_IN_CTE}
SELECT customer_id, recency, frequency, monetary FROM segments WHERE segment = 'At-Risk'"""
SEGMENT_CAMPAIGN_LIST_SQL = f"""WITH {STAND_IN_CTE}
SELECT s.customer_id, s.segment, coalesce(a.note, '') AS note FROM segments s LEFT JOIN segment_actions a USING (segment)"""
VALIDATE_SCORE_REQUESTS_SQL = """
SELECT request_id, recency, frequency, monetary, reason IS NULL AS is_valid, reason FROM (
  SELECT *, CASE WHEN recency IS NULL THEN 'recency is missing'
                 WHEN recency < 0 THEN 'recency is negative'
                 WHEN frequency IS NULL THEN 'frequency is missing'
                 WHEN frequency < 1 THEN 'frequency is below 1'
                 WHEN monetary IS NULL THEN 'monetary is missing'
                 WHEN isnan(monetary) THEN 'monetary is not a number'
                 WHEN monetary < 0 THEN 'monetary is negative' END AS reason
  FROM score_requests
)"""
SCORE_REQUESTS_WITH_GIVEN_MODEL_SQL = f"WITH {STAND_IN_CTE} SELECT * FROM scored"
SEGMENT_ACTION_NOTES_SQL = f"""WITH {STAND_IN_CTE}
SELECT s.request_id, s.segment, coalesce(a.note, '') AS note FROM scored s LEFT JOIN segment_actions a USING (segment)"""
SILHOUETTE_EXACT_SQL = f"""WITH {STAND_IN_CTE},
pts AS (SELECT a.customer_id, a.cluster, z.z_recency, z.z_frequency, z.z_monetary FROM assigned a JOIN z USING (customer_id)),
sizes AS (SELECT cluster, count(*) AS size FROM pts GROUP BY 1),
sums AS (
  SELECT p.customer_id, p.cluster, q.cluster AS target,
         sum(sqrt((p.z_recency - q.z_recency) ^ 2 + (p.z_frequency - q.z_frequency) ^ 2 + (p.z_monetary - q.z_monetary) ^ 2)) AS s
  FROM pts p, pts q GROUP BY 1, 2, 3
),
per AS (
  SELECT customer_id, max(CASE WHEN target = sums.cluster THEN size END) AS own_size,
         sum(CASE WHEN target = sums.cluster THEN s END) AS a_sum,
         min(CASE WHEN target <> sums.cluster THEN s / size END) AS b
  FROM sums JOIN sizes ON sizes.cluster = sums.target GROUP BY customer_id
),
sc AS (
  SELECT CASE WHEN own_size <= 1 THEN 0.0
              WHEN greatest(a_sum / (own_size - 1), b) = 0 THEN 0.0
              ELSE (b - a_sum / (own_size - 1)) / greatest(a_sum / (own_size - 1), b) END AS s
  FROM per
)
SELECT avg(s) AS silhouette, count(*) AS n FROM sc"""
