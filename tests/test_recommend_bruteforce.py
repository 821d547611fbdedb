"""Recommender results against a dense brute-force computation with exact fractions."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from retailscope.operators import recommend as rec
from retailscope.operators.clean import clean_invoice_lines
from tests.builders import baskets_frame


def dense(baskets):
    items = sorted({i for b in baskets.values() for i in b})
    buyers = {i: {c for c, b in baskets.items() if i in b} for i in items}
    return items, buyers


def brute_force_lists(baskets, top_n=5):
    items, buyers = dense(baskets)
    lists = {}
    for x in items:
        cands = []
        for y in items:
            if y == x:
                continue
            co = len(buyers[x] & buyers[y])
            cands.append((-Fraction(co * co, len(buyers[y])), y, co))
        cands.sort()
        lists[x] = [(y, co) for _, y, co in cands[:top_n]]
    return lists


def random_baskets(seed, customers=25, catalogue="ABCDEFGHIJKL"):
    rnd = random.Random(seed)
    out = {}
    for c in range(customers):
        k = rnd.choice([1, 1, 2, 3, 5])
        out[str(20000 + c)] = rnd.sample(catalogue, k)
    return out


def test_top_lists_match_dense_ranking_with_padding(spark):
    for seed in range(3):
        baskets = random_baskets(seed)
        baskets["30000"] = ["Z"]  # an item nobody else buys: its list is all zero-similarity padding
        model = rec.recommendation_model(clean_invoice_lines(baskets_frame(spark, baskets)))
        got = {}
        for r in rec.top_similar_items(model["edges"], model["ids"]).collect():
            got.setdefault(r["item"], []).append((r["rank"], r["recommended"], r["co_buyers"]))
        want = brute_force_lists(baskets)
        assert set(got) == set(want)
        for item, lst in want.items():
            assert [(y, co) for _, y, co in sorted(got[item])] == lst, (seed, item)


def test_similarity_laws(spark):
    baskets = random_baskets(7)
    model = rec.recommendation_model(clean_invoice_lines(baskets_frame(spark, baskets)))
    sims = {(r["item"], r["other"]): r["similarity"] for r in rec.item_cosine_similarity(model["edges"], model["ids"]).collect()}
    items, buyers = dense(baskets)
    for (x, y), s in sims.items():
        assert 0 < s <= 1 and x != y
        assert sims[(y, x)] == s
        co = len(buyers[x] & buyers[y])
        assert abs(s - co / (len(buyers[x]) * len(buyers[y])) ** 0.5) < 1e-12


def test_basket_scores_match_brute_force(spark):
    baskets = random_baskets(11)
    model = rec.recommendation_model(clean_invoice_lines(baskets_frame(spark, baskets)))
    out = rec.customer_basket_recommendations(model["coded"], model["edges"], model["ids"]).collect()
    items, buyers = dense(baskets)

    def sim(x, y):
        co = len(buyers[x] & buyers[y])
        return co / (len(buyers[x]) * len(buyers[y])) ** 0.5

    got = {}
    for r in out:
        got.setdefault(r["customer_id"], []).append((r["rank"], r["item"], r["score"]))
    for c, basket in baskets.items():
        scores = [(-round(sum(sim(x, y) for x in set(basket)), 9), y) for y in items if y not in basket]
        scores = [s for s in sorted(scores) if s[0] < 0][:5]
        assert [y for _, y in scores] == [y for _, y, _ in sorted(got.get(c, []))], c


def test_lookup_hits_misses_and_blanks(spark):
    recs = spark.createDataFrame(
        [("MUG", 1, "JAR", 0.5, 1), ("MUG", 2, "CUP", 0.0, 0)], "item string, rank int, recommended string, similarity double, co_buyers bigint"
    )
    requests = spark.createDataFrame([(1, "MUG"), (2, "mug"), (3, "  "), (4, None), (1, "MUG")], "request_id long, item string")
    out = rec.lookup_recommendations(requests, recs).orderBy("request_id", F.col("rank").asc_nulls_first()).collect()
    assert [(r["request_id"], r["rank"], r["recommended"]) for r in out] == [
        (1, 1, "JAR"), (1, 1, "JAR"), (1, 2, "CUP"), (1, 2, "CUP"), (2, None, None), (3, None, None), (4, None, None),
    ]
