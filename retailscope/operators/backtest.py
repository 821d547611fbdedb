"""How often customers later buy what lists built on earlier sales would have offered them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.dates import local_moment
from retailscope.operators import recommend as rec
from retailscope.operators.clean import CLEAN_LINES_CTE
from retailscope.operators.joins import join_bounded


def split_purchases(clean: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``(description, customer_id, lines, units, later)`` per product and customer.

    ``lines`` and ``units`` count sales before the cutoff only; ``later``
    tells whether the customer bought the product at or after it.  Lines
    without a description or a date are left out.
    """
    early = F.col("invoice_date") < local_moment(cutoff)
    return (
        clean.filter(F.col("description").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("description", "customer_id")
        .agg(
            F.count_if(early).alias("lines"),
            F.coalesce(F.sum(F.when(early, F.col("quantity"))), F.lit(0)).alias("units"),
            F.bool_or(~early).alias("later"),
        )
    )


def earlier_lists(purchases: DataFrame, top_n: int = rec.TOP_N) -> DataFrame:
    """The saved recommendation lists as they would have been at the cutoff."""
    model = rec.recommendation_model_from_interactions(purchases.filter("lines > 0").select("description", "customer_id", "lines", "units"))
    return rec.top_similar_items(model["edges"], model["ids"], top_n)


def recommendation_backtest(purchases: DataFrame, lists: DataFrame, top_n: int = rec.TOP_N) -> DataFrame:
    """``(rank, offers, hits, hit_rate)`` for every rank up to ``top_n``.

    Customers count who bought both before and after the cutoff.  Offers and
    purchases meet in one aggregate per customer and product, which keeps an
    offer's best rank and drops what the customer already had.
    """
    bought = purchases.filter("lines > 0").select("customer_id", F.col("description").alias("item"))
    lists = lists.select("item", "recommended", "rank")
    offers = join_bounded(bought, lists, "item", "inner", rec.POPULAR_ITEM_CAP * top_n).select(
        "customer_id", F.col("recommended").alias("item"), "rank", F.lit(False).alias("had"), F.lit(False).alias("later")
    )
    known = purchases.select(
        "customer_id", F.col("description").alias("item"), F.lit(None).cast("int").alias("rank"), (F.col("lines") > 0).alias("had"), "later"
    )
    returned = purchases.filter("later").select("customer_id").distinct()
    offered = (
        offers.unionByName(known)
        .groupBy("customer_id", "item")
        .agg(F.min("rank").alias("rank"), F.bool_or("had").alias("had"), F.bool_or("later").alias("later"))
        .filter(F.col("rank").isNotNull() & ~F.col("had"))
        .join(returned, "customer_id", "left_semi")
    )
    per_rank = offered.groupBy("rank").agg(F.count("*").alias("offers"), F.count_if("later").alias("hits"))
    ranks = purchases.sparkSession.range(1, top_n + 1).select(F.col("id").cast("int").alias("rank"))
    counts = ranks.join(per_rank, "rank", "left").fillna(0, ["offers", "hits"])
    return counts.select("rank", "offers", "hits", F.try_divide("hits", "offers").alias("hit_rate"))


# Reference SQL (DuckDB): lists from the lines before July 2023.
RECOMMENDATION_BACKTEST_SQL = f"""WITH dated AS (
  WITH {CLEAN_LINES_CTE}
  SELECT * FROM clean_lines WHERE description IS NOT NULL AND invoice_date IS NOT NULL
),
clean_lines AS (SELECT * FROM dated WHERE invoice_date < TIMESTAMP '2023-07-01 00:00:00'),
later AS (SELECT DISTINCT customer_id, description FROM dated WHERE invoice_date >= TIMESTAMP '2023-07-01 00:00:00'),
{rec.LISTS_CTE},
had AS (SELECT DISTINCT customer_id, description FROM clean_lines),
offers AS (
  SELECT h.customer_id, r.recommended AS description, min(r.rank) AS rank
  FROM had h JOIN recs r ON r.item = h.description
  WHERE h.customer_id IN (SELECT customer_id FROM later)
    AND (h.customer_id, r.recommended) NOT IN (SELECT (customer_id, description) FROM had)
  GROUP BY 1, 2
)
SELECT CAST(k.rank AS INTEGER) AS rank, count(o.rank) AS offers, count(l.description) AS hits,
       count(l.description) / nullif(count(o.rank), 0) AS hit_rate
FROM range(1, 6) k(rank)
LEFT JOIN offers o ON o.rank = k.rank
LEFT JOIN later l ON l.customer_id = o.customer_id AND l.description = o.description
GROUP BY k.rank"""
