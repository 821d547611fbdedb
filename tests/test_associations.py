"""Association rules and similar items on demand against brute force."""

import random
import time
from fractions import Fraction
from itertools import combinations

from retailscope.operators.associations import association_rules, invoice_baskets
from retailscope.operators.clean import clean_invoice_lines
from retailscope.operators.on_demand import item_buyers, similar_items_on_demand
from tests.builders import raw_frame, raw_line


def test_every_rule_that_reaches_the_limits(spark):
    pick = random.Random(4)
    bundles = [["CUP", "JUG", "MUG", "Pot"], ["JUG", "LID"], ["é", "CUP"]]
    baskets = [set(pick.choice(bundles)) - {pick.choice(["CUP", "LID"])} | {pick.choice("ABCDEFGH")} for _ in range(150)]
    rows = [raw_line(invoice=str(i), desc=item) for i, basket in enumerate(baskets) for item in [*basket, *basket]]
    rows += [raw_line(invoice=None, desc="CUP"), raw_line(invoice="1", desc=None), raw_line(invoice="C9", desc="CUP")]
    found = association_rules(invoice_baskets(clean_invoice_lines(raw_frame(spark, rows))).repartition(3))
    got = {(*r.antecedent, r.consequent): (r.baskets, r.support, r.confidence, r.lift) for r in found.collect()}
    assert len(got) == found.count()

    def count(items):
        return sum(set(items) <= basket for basket in baskets)

    expected = {}
    for size in range(2, 6):
        for items in combinations(sorted(set().union(*baskets)), size):
            if Fraction(together := count(items), len(baskets)) < Fraction(1, 50):
                continue
            for last in items:
                rest = tuple(i for i in items if i != last)
                if Fraction(together, count(rest)) >= Fraction(3, 10):
                    sure = together / count(rest)
                    expected[*rest, last] = (together, together / len(baskets), sure, sure / (count([last]) / len(baskets)))
    assert set(got) == set(expected) and any(len(rule) > 3 for rule in got) and any(v[0] == 3 for v in got.values())
    assert all(abs(a - b) < 1e-9 for rule in got for a, b in zip(got[rule], expected[rule]))
    assert association_rules(invoice_baskets(clean_invoice_lines(raw_frame(spark, rows[:0])))).count() == 0


def test_time_hardly_grows_with_how_baskets_differ(spark):
    taken = "transform(sequence(0, 79), i -> if(xxhash64(id, i) % 2 = 0, concat('ITEM ', i), null))"
    baskets = spark.range(0, 100_000, 1, 8).selectExpr(f"array_compact({taken}) AS items").localCheckpoint()
    started = time.perf_counter()
    assert association_rules(baskets, Fraction(2, 5)).count() == 0
    assert association_rules(baskets, Fraction(1, 5)).count() == 80 * 79
    assert time.perf_counter() - started < 30


def test_requested_items_only(spark):
    pick = random.Random(6)
    names = [f"{c}{n}" for c in "AaÉ" for n in range(6)] + ["ALONE"]
    sales = [(str(c), name) for c in range(40) for name in pick.sample(names[:-1], pick.choice([1, 2, 5]))] + [("99", "ALONE")]
    clean = clean_invoice_lines(raw_frame(spark, [raw_line(customer=f"{c}.0", desc=name) for c, name in sales * 2]))
    asked = ["A1", "A1", "É2", "ALONE", "a1 ", "", None, "unknown"]
    requests = spark.createDataFrame([(i, item) for i, item in enumerate(asked)], "request_id long, item string")
    got = similar_items_on_demand(item_buyers(clean), requests).collect()
    buyers = {name: {c for c, n in sales if n == name} for name in names}
    buyers = {name: who for name, who in buyers.items() if who}
    expected = []
    for item in ("A1", "É2", "ALONE"):
        def key(other):
            return -Fraction(len(buyers[item] & buyers[other]) ** 2, len(buyers[other])), other
        best = sorted(buyers.keys() - {item}, key=key)[:5]
        expected += [(item, i + 1, other, len(buyers[item] & buyers[other])) for i, other in enumerate(best)]
    assert sorted((r.item, r.rank, r.recommended, r.co_buyers) for r in got) == sorted(expected)
    assert all(abs(r.similarity - r.co_buyers / (len(buyers[r.item]) * len(buyers[r.recommended])) ** 0.5) < 1e-12 for r in got)


def test_purchases_are_not_joined_with_each_other(spark, capsys):
    sold = spark.range(300).selectExpr("concat('ITEM ', id) AS item", "'1' AS customer_id")
    similar_items_on_demand(sold, sold.select("item").limit(1)).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("customer_id" in line for line in joins)
