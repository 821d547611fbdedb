"""Item-to-item recommendations from who bought what.

popular items -> item x customer matrix (long form) -> binary buyer pairs
-> co-occurrence (B^T B, see :mod:`retailscope.operators.cooccurrence`)
-> cosine / Jaccard similarity -> top-n similar items per item.

Items are exact description texts.  Every table over items is bounded by the
popular-item cap, which is what allows the few broadcasts below.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.operators.clean import CLEAN_LINES_CTE
from retailscope.operators.cooccurrence import item_cooccurrence
from retailscope.operators.joins import join_bounded

POPULAR_ITEM_CAP = 2000
TOP_N = 5
HEATMAP_ITEMS = 20


def popular_items(clean: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> DataFrame:
    """``(rank, description, lines)``: items with the most clean lines, ties by name."""
    totals = clean.filter(F.col("description").isNotNull()).groupBy("description").agg(F.count(F.lit(1)).alias("lines"))
    return rank_popular(totals, max_items)


def rank_popular(totals: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> DataFrame:
    """Rank ``(description, lines)`` totals; keep the ``max_items`` best."""
    order = [F.col("lines").desc(), F.col("description").asc()]
    if max_items is not None:
        totals = totals.orderBy(*order).limit(max_items)
    return totals.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "description", "lines")


def item_customer_matrix(clean: DataFrame, popular: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> DataFrame:
    """Mean quantity and line count per (popular item, customer); absent pairs are zeros."""
    items = popular.select("description")
    lines = join_bounded(clean.filter(F.col("description").isNotNull()), items, "description", "left_semi", max_items)
    return lines.groupBy("description", "customer_id").agg(
        F.avg("quantity").alias("mean_quantity"), F.count(F.lit(1)).alias("lines")
    )


def item_buyer_pairs(matrix: DataFrame) -> DataFrame:
    """Binarised matrix: the (item, customer) cells above zero."""
    return matrix.filter(F.col("mean_quantity") > 0).select("description", "customer_id")


def item_ids(popular: DataFrame) -> DataFrame:
    """``(item, description, position)``: dense id from the popularity rank, position in name order."""
    return popular.select(
        (F.col("rank") - 1).alias("item"),
        "description",
        F.row_number().over(Window.orderBy(F.col("description").asc())).alias("position"),
    )


def coded_pairs(pairs: DataFrame, ids: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> DataFrame:
    """Buyer pairs with integer item ids: ``(customer_id, item)``."""
    return join_bounded(pairs, ids.select("description", "item"), "description", "inner", max_items).select(
        "customer_id", "item"
    )


def _bounded(df: DataFrame, bound: int | None) -> DataFrame:
    return F.broadcast(df) if bound is not None else df


def similarity_edges(cooc: DataFrame, buyers: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> DataFrame:
    """Directed edges between items sharing a buyer, by id.

    Columns: item, other, co_buyers, buyers_item, buyers_other, similarity
    (cosine), jaccard, and the exact ordering key of ``other`` among the
    candidates of ``item``: cosine^2 * buyers_item = co^2 / buyers_other, split
    into an integer quotient and a remainder fraction so that values equal in
    exact arithmetic compare equal.

    ``buyers`` is ``(id, b)``, the buyer count per item; it is taken from the
    buyer pairs directly so that the co-occurrence kernel feeds only one
    branch of the plan and runs once.
    """
    bx = _bounded(buyers.select(F.col("id").alias("x"), F.col("b").alias("bx")), max_items)
    by = _bounded(buyers.select(F.col("id").alias("y"), F.col("b").alias("by")), max_items)
    upper = cooc.filter(F.col("x") < F.col("y")).join(bx, "x").join(by, "y")
    both = upper.select(
        F.explode(
            F.array(
                F.struct(F.col("x").alias("item"), F.col("y").alias("other"), F.col("co"),
                         F.col("bx").alias("buyers_item"), F.col("by").alias("buyers_other")),
                F.struct(F.col("y").alias("item"), F.col("x").alias("other"), F.col("co"),
                         F.col("by").alias("buyers_item"), F.col("bx").alias("buyers_other")),
            )
        ).alias("e")
    ).select("e.*")
    co2 = F.col("co") * F.col("co")
    return both.select(
        "item",
        "other",
        F.col("co").alias("co_buyers"),
        "buyers_item",
        "buyers_other",
        (F.col("co") / F.sqrt((F.col("buyers_item") * F.col("buyers_other")).cast("double"))).alias("similarity"),
        (F.col("co") / (F.col("buyers_item") + F.col("buyers_other") - F.col("co")).cast("double")).alias("jaccard"),
        (co2 / F.col("buyers_other")).cast("bigint").alias("key_whole"),
        ((co2 % F.col("buyers_other")) / F.col("buyers_other").cast("double")).alias("key_fraction"),
    )


def _named(edges: DataFrame, ids: DataFrame, max_items: int | None) -> DataFrame:
    names_item = _bounded(ids.select("item", F.col("description").alias("item_name")), max_items)
    names_other = _bounded(ids.select(F.col("item").alias("other"), F.col("description").alias("other_name")), max_items)
    return edges.join(names_item, "item").join(names_other, "other")


def item_cosine_similarity(edges: DataFrame, ids: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> DataFrame:
    """``(item, other, co_buyers, similarity)`` for ordered pairs of items sharing a buyer."""
    return _named(edges, ids, max_items).select(
        F.col("item_name").alias("item"), F.col("other_name").alias("other"), "co_buyers", "similarity"
    )


def jaccard_item_similarity(edges: DataFrame, ids: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> DataFrame:
    """``(item, other, co_buyers, jaccard)`` for ordered pairs of items sharing a buyer."""
    return _named(edges, ids, max_items).select(
        F.col("item_name").alias("item"), F.col("other_name").alias("other"), "co_buyers", "jaccard"
    )


def similarity_heatmap(edges: DataFrame, ids: DataFrame, top: int = HEATMAP_ITEMS) -> DataFrame:
    """Full cosine matrix of the ``top`` most popular items, diagonal 1, unshared pairs 0."""
    head = ids.filter(F.col("item") < top)
    grid = head.select(
        F.col("item"), F.col("description").alias("item_name"), F.explode(F.sequence(F.lit(0), F.lit(top - 1))).alias("other")
    )
    grid = grid.join(F.broadcast(head.select(F.col("item").alias("other"), F.col("description").alias("other_name"))), "other")
    sims = edges.filter((F.col("item") < top) & (F.col("other") < top)).select("item", "other", "similarity")
    out = grid.join(sims, ["item", "other"], "left")
    value = F.when(F.col("item") == F.col("other"), F.lit(1.0)).otherwise(F.coalesce(F.col("similarity"), F.lit(0.0)))
    return out.select(F.col("item_name").alias("item"), F.col("other_name").alias("other"), value.alias("similarity"))


def top_similar_items(edges: DataFrame, ids: DataFrame, top_n: int = TOP_N, max_items: int | None = POPULAR_ITEM_CAP) -> DataFrame:
    """``(item, rank, recommended, similarity, co_buyers)``: the ``top_n`` best candidates per item.

    Candidates are all other items; one without a shared buyer scores 0.
    Real neighbours are ranked first with ``row_number() <= top_n``, which
    Spark evaluates as a partial per-partition group limit before the shuffle,
    so only ``top_n`` edges per item and task move.  The sparse edges hold only
    shared-buyer pairs, so the first ``top_n + 1`` items in name order are
    then added as zero candidates: after removing the item itself and its real
    neighbours they always complete any list shorter than ``top_n`` exactly as
    a dense ranking would.
    """
    positions = _bounded(ids.select(F.col("item").alias("other"), F.col("position").alias("other_position")), max_items)
    order = [F.col("key_whole").desc(), F.col("key_fraction").desc(), F.col("other_position").asc()]
    real = (
        edges.select("item", "other", "co_buyers", "similarity", "key_whole", "key_fraction")
        .join(positions, "other")
        .withColumn("r", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
        .filter(F.col("r") <= top_n)
        .drop("r")
    )
    pad_ids = ids.filter(F.col("position") <= top_n + 1).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "item"))), lambda s: s["item"]).alias("p")
    ).scalar()
    pads = (
        ids.select("item", F.explode(pad_ids).alias("other"))
        .filter(F.col("item") != F.col("other"))
        .select(
            "item", "other", F.lit(0).cast("bigint").alias("co_buyers"), F.lit(0.0).alias("similarity"),
            F.lit(0).cast("bigint").alias("key_whole"), F.lit(0.0).alias("key_fraction"),
        )
        .join(positions, "other")
    )
    candidates = real.unionByName(pads).groupBy("item", "other").agg(
        F.max("co_buyers").alias("co_buyers"), F.max("similarity").alias("similarity"),
        F.max("key_whole").alias("key_whole"), F.max("key_fraction").alias("key_fraction"),
        F.first("other_position").alias("other_position"),
    )
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(
        F.col("rank") <= top_n
    )
    return _named(ranked, ids, max_items).select(
        F.col("item_name").alias("item"), "rank", F.col("other_name").alias("recommended"), "similarity", "co_buyers"
    )


def product_catalogue(popular: DataFrame) -> DataFrame:
    """``(position, item)`` in ascending code-point order of the name."""
    return popular.select(
        F.row_number().over(Window.orderBy(F.col("description").asc())).alias("position"), F.col("description").alias("item")
    )


def similar_items_for(recommendations: DataFrame, item: Column) -> DataFrame:
    """The saved list of one item: ``(rank, recommended, similarity)``; unknown or blank names give nothing."""
    return recommendations.filter(F.col("item") == item).select("rank", "recommended", "similarity")


def lookup_recommendations(requests: DataFrame, recommendations: DataFrame, bound: int | None = POPULAR_ITEM_CAP * TOP_N) -> DataFrame:
    """Answer requests from saved lists by exact name.

    A hit yields one row per saved rank; a null, blank or unknown name yields
    one row with null rank and recommended.  Only a join happens at request
    time; the saved lists are bounded by cap x top-n rows.
    """
    req = requests.select(
        "request_id", "item", F.when(F.trim(F.col("item")) != "", F.col("item")).alias("lookup_key")
    )
    lists = recommendations.select(F.col("item").alias("lookup_key"), "rank", "recommended")
    return join_bounded(req, lists, "lookup_key", "left", bound).select("request_id", "item", "rank", "recommended")


def _basket_kernel(sim: np.ndarray, top_n: int):
    """Per task: scores = B @ S for blocks of whole customers, bought items masked, best ``top_n`` kept."""
    n = sim.shape[0]

    def score_block(customers, items, owner):
        b = np.zeros((len(customers), n))
        b[owner, items] = 1.0
        scores = b @ sim
        scores[b > 0] = 0.0
        out = []
        for row, cust in enumerate(customers):
            s = scores[row]
            cand = np.flatnonzero(s > 0)
            if len(cand) == 0:
                continue
            # Ties on the rounded score are broken by item id order, which the caller maps to name order.
            key = np.round(s[cand], 9)
            order = np.lexsort((cand, -key))[:top_n]
            for rank, j in enumerate(order, start=1):
                out.append((cust, rank, int(cand[j]), float(s[cand[j]])))
        return out

    def run(batches):
        carry = pd.DataFrame(columns=["customer_id", "item"])
        rows = []
        for pdf in batches:
            pdf = pd.concat([carry, pdf], ignore_index=True) if len(carry) else pdf
            if len(pdf) == 0:
                continue
            last = pdf["customer_id"].iloc[-1]
            done = pdf[pdf["customer_id"] != last]
            carry = pdf[pdf["customer_id"] == last]
            rows += _score_frame(done, score_block)
        rows += _score_frame(carry, score_block)
        yield pd.DataFrame(rows, columns=["customer_id", "rank", "cand", "score"])

    return run


def _score_frame(pdf: pd.DataFrame, score_block, block: int = 1024) -> list:
    if len(pdf) == 0:
        return []
    codes, customers = pd.factorize(pdf["customer_id"], sort=False)
    items = pdf["item"].to_numpy(np.int64)
    out = []
    for lo in range(0, len(customers), block):
        sel = (codes >= lo) & (codes < lo + block)
        out += score_block(list(customers[lo:lo + block]), items[sel], codes[sel] - lo)
    return out


def customer_basket_recommendations(
    pairs: DataFrame, edges: DataFrame, ids: DataFrame, top_n: int = TOP_N, max_items: int | None = POPULAR_ITEM_CAP
) -> DataFrame:
    """Per customer, the ``top_n`` unbought items with the highest summed similarity to their basket.

    The item similarity matrix is bounded by the popular-item cap (at most
    cap x cap values), so it is gathered once and broadcast; every task then
    scores blocks of whole customers with one matrix product, masks what they
    bought and keeps the best ``top_n``.  Only result rows are shuffled.  Item
    ids are re-numbered in name order first so that ties resolve by name.
    """
    if max_items is None:
        raise ValueError("basket scoring needs the popular-item cap to bound the similarity matrix")
    by_name = ids.select("item", (F.col("position") - 1).alias("slot"), "description")
    slot_rows = by_name.select("item", "slot").collect()
    slot_of = {r["item"]: r["slot"] for r in slot_rows}
    n = len(slot_rows)
    sim = np.zeros((n, n))
    table = edges.select("item", "other", "similarity").toArrow()
    if table.num_rows:
        lookup = np.full(max(slot_of) + 1, -1, dtype=np.int64)
        lookup[list(slot_of)] = list(slot_of.values())
        rows = lookup[table.column("item").to_numpy()]
        cols = lookup[table.column("other").to_numpy()]
        sim[rows, cols] = table.column("similarity").to_numpy()
    spark = pairs.sparkSession
    shared = spark.sparkContext.broadcast(sim)

    def kernel(batches):
        yield from _basket_kernel(shared.value, top_n)(batches)

    slots = F.broadcast(by_name.select("item", "slot"))
    basket = (
        pairs.join(slots, "item").select("customer_id", F.col("slot").alias("item"))
        .repartition("customer_id").sortWithinPartitions("customer_id")
    )
    scored = basket.mapInPandas(kernel, "customer_id string, rank int, cand int, score double")
    names = F.broadcast(by_name.select(F.col("slot").alias("cand"), F.col("description").alias("item")))
    return scored.join(names, "cand").select("customer_id", "rank", "item", "score")


def _model_from(popular: DataFrame, matrix: DataFrame, max_items: int | None) -> dict[str, DataFrame]:
    pairs = item_buyer_pairs(matrix)
    ids = item_ids(popular)
    coded = coded_pairs(pairs, ids, max_items)
    n_items = max_items if max_items is not None else popular.count()
    cooc = item_cooccurrence(coded, n_items)
    buyers = coded.groupBy(F.col("item").alias("id")).agg(F.count(F.lit(1)).alias("b"))
    edges = similarity_edges(cooc, buyers, max_items)
    return {
        "popular": popular, "matrix": matrix, "pairs": pairs, "ids": ids,
        "coded": coded, "cooccurrence": cooc, "edges": edges,
    }


def interactions(clean: DataFrame) -> DataFrame:
    """``(description, customer_id, lines, units)`` per purchased cell, null descriptions left out.

    One partial aggregate over the lines; every recommender table follows
    from it, so the lines are scanned once.
    """
    return (
        clean.filter(F.col("description").isNotNull())
        .groupBy("description", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )


def recommendation_model(clean: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> dict[str, DataFrame]:
    """All intermediate tables of the recommender, lazily defined from clean lines."""
    return recommendation_model_from_interactions(interactions(clean), max_items)


def edges_from_counts(co_buyers: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> DataFrame:
    """:func:`similarity_edges` from kept ``(x, y, co)``, in which an item's count with itself is its number of buyers."""
    return similarity_edges(co_buyers, co_buyers.filter("x = y").select(F.col("x").alias("id"), F.col("co").alias("b")), max_items)


def recommendation_model_from_interactions(interactions: DataFrame, max_items: int | None = POPULAR_ITEM_CAP) -> dict[str, DataFrame]:
    """The same tables from a maintained ``(description, customer_id, lines, units)`` interaction table.

    Line counts per item and mean quantities per cell follow from the
    per-cell sums, so a refresh never has to rescan the raw lines.
    """
    totals = interactions.groupBy("description").agg(F.sum("lines").alias("lines"))
    popular = rank_popular(totals, max_items)
    cells = join_bounded(interactions, popular.select("description"), "description", "left_semi", max_items)
    matrix = cells.select(
        "description", "customer_id", (F.col("units") / F.col("lines")).alias("mean_quantity"), "lines"
    )
    return _model_from(popular, matrix, max_items)


# Reference SQL (DuckDB) for the queries of this module.
LISTS_CTE = """pop AS (
  SELECT description, count(*) AS lines FROM clean_lines WHERE description IS NOT NULL
  GROUP BY 1 ORDER BY lines DESC, description LIMIT 2000
),
popular AS (SELECT CAST(row_number() OVER (ORDER BY lines DESC, description) AS INTEGER) AS rank, description, lines FROM pop),
matrix AS (
  SELECT description, customer_id, avg(quantity) AS mean_quantity, count(*) AS lines
  FROM clean_lines WHERE description IN (SELECT description FROM pop) GROUP BY 1, 2
),
pairs AS (SELECT description, customer_id FROM matrix WHERE mean_quantity > 0),
buyers AS (SELECT description, count(*) AS b FROM pairs GROUP BY 1),
co AS (
  SELECT a.description AS item, b.description AS other, count(*) AS co_buyers
  FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.description <> b.description GROUP BY 1, 2
),
edges AS (
  SELECT item, other, co_buyers, bi.b AS buyers_item, bo.b AS buyers_other,
         co_buyers / sqrt(CAST(bi.b * bo.b AS DOUBLE)) AS similarity,
         co_buyers / CAST(bi.b + bo.b - co_buyers AS DOUBLE) AS jaccard
  FROM co JOIN buyers bi ON bi.description = item JOIN buyers bo ON bo.description = other
),
catalogue AS (SELECT CAST(row_number() OVER (ORDER BY description) AS INTEGER) AS position, description AS item FROM popular),
candidates AS (
  SELECT a.item, b.item AS other, b.position AS other_position,
         coalesce(e.co_buyers, 0) AS co_buyers, coalesce(e.similarity, 0.0) AS similarity,
         coalesce(e.co_buyers * e.co_buyers // e.buyers_other, 0) AS key_whole,
         coalesce((e.co_buyers * e.co_buyers % e.buyers_other) / CAST(e.buyers_other AS DOUBLE), 0.0) AS key_fraction
  FROM catalogue a JOIN catalogue b ON a.item <> b.item
  LEFT JOIN edges e ON e.item = a.item AND e.other = b.item
),
recs AS (
  SELECT item, CAST(rank AS INTEGER) AS rank, other AS recommended, similarity, co_buyers FROM (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY key_whole DESC, key_fraction DESC, other_position) AS rank
    FROM candidates
  ) WHERE rank <= 5
)"""
RECOMMENDER_CTE = f"{CLEAN_LINES_CTE},\n{LISTS_CTE}"

POPULAR_ITEMS_SQL = f"WITH {RECOMMENDER_CTE} SELECT rank, description, lines FROM popular"
ITEM_CUSTOMER_MATRIX_SQL = f"WITH {RECOMMENDER_CTE} SELECT * FROM matrix"
ITEM_BUYER_PAIRS_SQL = f"WITH {RECOMMENDER_CTE} SELECT * FROM pairs"
ITEM_COSINE_SIMILARITY_SQL = f"WITH {RECOMMENDER_CTE} SELECT item, other, co_buyers, similarity FROM edges"
JACCARD_ITEM_SIMILARITY_SQL = f"WITH {RECOMMENDER_CTE} SELECT item, other, co_buyers, jaccard FROM edges"
SIMILARITY_HEATMAP_TOP_ITEMS_SQL = f"""WITH {RECOMMENDER_CTE},
head AS (SELECT description FROM popular WHERE rank <= 20)
SELECT a.description AS item, b.description AS other,
       CASE WHEN a.description = b.description THEN 1.0 ELSE coalesce(e.similarity, 0.0) END AS similarity
FROM head a JOIN head b ON true LEFT JOIN edges e ON e.item = a.description AND e.other = b.description"""
BUILD_ITEM_RECOMMENDATIONS_SQL = f"WITH {RECOMMENDER_CTE} SELECT * FROM recs"
SIMILAR_ITEMS_FOR_TOP_ITEM_SQL = f"""WITH {RECOMMENDER_CTE}
SELECT rank, recommended, similarity FROM recs WHERE item = (SELECT description FROM popular WHERE rank = 1)"""
PRODUCT_CATALOGUE_SQL = f"WITH {RECOMMENDER_CTE} SELECT position, item FROM catalogue"
SERVE_RECOMMENDATION_REQUESTS_SQL = f"""WITH {RECOMMENDER_CTE}
SELECT q.request_id, q.item, r.rank, r.recommended
FROM product_requests q
LEFT JOIN recs r ON r.item = (CASE WHEN trim(q.item, ' ') <> '' THEN q.item END)"""
CUSTOMER_BASKET_RECOMMENDATIONS_SQL = f"""WITH {RECOMMENDER_CTE},
scores AS (
  SELECT p.customer_id, e.other AS item, sum(e.similarity) AS score
  FROM pairs p JOIN edges e ON e.item = p.description
  WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.customer_id = p.customer_id AND q.description = e.other)
  GROUP BY 1, 2 HAVING sum(e.similarity) > 0
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, item, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, item) AS rank FROM scores
) WHERE rank <= 5"""
