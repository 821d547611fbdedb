"""Similar products for just the products asked for, out of everything ever sold.

No list is saved and no item set is capped.  Only pairs with a requested
product are counted, so the work follows the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.operators.clean import CLEAN_LINES_CTE
from retailscope.operators.cooccurrence import common_buyers
from retailscope.operators.joins import join_small
from retailscope.sources.storage import work_root

TOP_N = 5
# Products whose common buyers one task counts against as many others.
BLOCK_ITEMS = 1500


def item_buyers(clean: DataFrame) -> DataFrame:
    """``(item, customer_id)``: who bought what, once each."""
    return clean.filter(F.col("description").isNotNull()).select(F.col("description").alias("item"), "customer_id").distinct()


def closeness(co: Column, buyers: Column) -> list[Column]:
    """Whole-number keys that order candidates of one item by cosine similarity exactly.

    For one item the order is that of co^2 / buyers.  The quotient is written
    out in digits of 31 bits, so that fractions differ whenever they are not
    equal, for up to two billion buyers.
    """
    square = co * co
    first = (square % buyers) * F.lit(2**31)
    return [F.call_function("div", square, buyers), F.call_function("div", first, buyers), F.call_function("div", (first % buyers) * F.lit(2**31), buyers)]


def numbered_items(buyers: DataFrame, names: DataFrame, block_items: int = BLOCK_ITEMS) -> tuple[DataFrame, int, int, int]:
    """``(item, buyers, number)`` of every product, then the numbers per block, the blocks and those with requested products.

    Requested products are in the first blocks and all others in the rest.
    """
    known = join_small(buyers, names.withColumn("asked", F.lit(True)), "item", "left").withColumn("asked", F.col("asked").isNotNull())
    n_asked, n = known.agg(F.count_if("asked"), F.count("*")).first()
    first, rest = -(-n_asked // block_items), -(-(n - n_asked) // block_items)
    spread = F.xxhash64("item")
    block = F.when(F.col("asked"), F.pmod(spread, F.lit(max(first, 1)))).otherwise(F.pmod(spread, F.lit(max(rest, 1))) + first)
    placed = known.withColumn("block", block).withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1).checkpoint()
    side = (placed.agg(F.max("place")).first()[0] or 0) + 1
    return placed.select("item", "buyers", (F.col("block") * side + F.col("place")).cast("int").alias("number")), side, first + rest, first


def similar_items_on_demand(sold: DataFrame, requests: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """``(item, rank, recommended, similarity, co_buyers)`` for every requested product.

    ``sold`` is :func:`item_buyers` (read several times, so best saved),
    ``requests`` has ``item``.  A request is answered if it is exactly a
    product's name; null, empty and unknown names give no rows and repeated
    ones change nothing.  All other products are candidates, also those
    without a common buyer, which score 0 and come in name order.
    """
    work_root(sold.sparkSession)
    names = requests.select("item").filter(F.col("item") != "").distinct()
    items, side, blocks, wanted = numbered_items(sold.groupBy("item").agg(F.count("*").alias("buyers")), names)
    asked = items.filter(F.col("number") < wanted * side)
    baskets = join_small(sold, items.select("item", "number"), "item").groupBy("customer_id").agg(F.collect_list("number").alias("items"))
    pairs = common_buyers(baskets.withColumn("sign", F.lit(1)), side, blocks, wanted).filter("x <> y")
    both = F.array(F.struct(F.col("x").alias("number"), F.col("y").alias("second")), F.struct(F.col("y").alias("number"), F.col("x").alias("second")))
    shared = pairs.select(F.inline(both), F.col("co").alias("co_buyers")).filter(F.col("number") < wanted * side)
    # The first names in order complete any list: at most top_n of them are real neighbours or the item itself, or the list is full.
    fill = items.select("item").orderBy("item").limit(top_n + 1).agg(F.collect_list("item")).scalar()
    fillers = asked.select("number", "item", F.explode(fill).alias("other")).filter("item <> other").withColumn("co_buyers", F.lit(0).cast("long"))
    keys = ["k0", "k1", "k2"]
    best = Window.partitionBy("number").orderBy(*[F.col(k).desc() for k in keys], "other")
    weighed = join_small(shared, items.select(F.col("number").alias("second"), F.col("item").alias("other"), "buyers"), "second")
    weighed = weighed.select("number", "other", "co_buyers", "buyers", *[k.alias(n) for k, n in zip(closeness(F.col("co_buyers"), F.col("buyers")), keys)])
    near = weighed.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= top_n).drop("r")
    zeros = fillers.select("number", "other", "co_buyers", F.lit(1).cast("long").alias("buyers"), *[F.lit(0).cast("long").alias(k) for k in keys])
    listed = near.unionByName(zeros).groupBy("number", "other").agg(*[F.max(c).alias(c) for c in ("co_buyers", "buyers", *keys)])
    ranked = listed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_n)
    ranked = ranked.join(asked.withColumnRenamed("buyers", "own"), "number")
    similarity = F.col("co_buyers") / F.sqrt(F.col("own").cast("double") * F.col("buyers"))
    return ranked.select("item", "rank", F.col("other").alias("recommended"), similarity.alias("similarity"), "co_buyers")


SIMILAR_ITEMS_ON_DEMAND_SQL = f"""WITH {CLEAN_LINES_CTE},
sold AS (SELECT DISTINCT description AS item, customer_id FROM clean_lines WHERE description IS NOT NULL),
buyers AS (SELECT item, CAST(count(*) AS HUGEINT) AS n FROM sold GROUP BY item),
asked AS (SELECT item, n FROM buyers WHERE item <> '' AND item IN (SELECT item FROM product_requests)),
shared AS (
  SELECT a.item, b.item AS other, CAST(count(*) AS HUGEINT) AS co FROM sold a JOIN sold b USING (customer_id)
  WHERE a.item <> b.item AND a.item IN (SELECT item FROM asked) GROUP BY ALL
),
scored AS (
  SELECT a.item, a.n AS own, b.item AS other, b.n, coalesce(s.co, 0) AS co
  FROM asked a JOIN buyers b ON a.item <> b.item LEFT JOIN shared s ON s.item = a.item AND s.other = b.item
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY co * co // n DESC, (co * co % n) * 1000000000000000000 // n DESC, other) AS rank FROM scored
)
SELECT item, rank, other AS recommended, co / sqrt(CAST(own * n AS DOUBLE)) AS similarity, CAST(co AS BIGINT) AS co_buyers FROM ranked WHERE rank <= 5"""
