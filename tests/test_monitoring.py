"""Jobs that look back: lists and models from earlier sales against what came later."""

import datetime as dt
import os
import random

import pytest

from retailscope.operators import backtest, segment
from retailscope.operators.clean import clean_invoice_lines
from retailscope.plans import monitoring
from tests.builders import raw_frame, raw_line
from tests.test_recommend_bruteforce import brute_force_lists

EARLY, CUTOFF, LATE = "2023-06-30 23:59:59", "2023-07-01 00:00:00", "2023-09-01 08:00:00"


@pytest.fixture
def data(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_backtest_counts_offers_and_hits_by_rank(spark):
    pick = random.Random(8)
    early = {str(c): set(pick.sample("ABCDEFGHIJK", pick.choice([1, 2, 4]))) for c in range(30)}
    late = {str(c): set(pick.sample("ABCDEFGHIJKZ", 3)) for c in range(15, 40)}

    def lines(sales, date):
        return [raw_line(customer=c, desc=item, date=date) for c, items in sales.items() for item in items]

    odd = [raw_line(customer="3", desc=None, date=LATE), raw_line(customer="3", desc="A", date=None)]
    rows = lines(early, EARLY) * 2 + lines(late, CUTOFF) + lines(late, LATE) + odd
    purchases = backtest.split_purchases(clean_invoice_lines(raw_frame(spark, rows)), monitoring.CUTOFF)
    lists = backtest.earlier_lists(purchases)
    got = {r.rank: (r.offers, r.hits, r.hit_rate) for r in backtest.recommendation_backtest(purchases, lists).collect()}

    expected = {rank: [0, 0] for rank in range(1, 6)}
    recommended = brute_force_lists(early)
    for customer in early.keys() & late.keys():
        best = {}
        for item in early[customer]:
            for rank, (other, _) in enumerate(recommended[item], start=1):
                if other not in early[customer]:
                    best[other] = min(rank, best.get(other, 9))
        for other, rank in best.items():
            expected[rank][0] += 1
            expected[rank][1] += other in late[customer]
    assert got == {rank: (n, hits, hits / n if n else None) for rank, (n, hits) in expected.items()}
    assert sum(hits for _, hits, _ in got.values()) > 0

    only_early = backtest.split_purchases(clean_invoice_lines(raw_frame(spark, lines(early, EARLY) * 2)), monitoring.CUTOFF)
    assert sorted(backtest.earlier_lists(only_early).collect()) == sorted(lists.collect())


def test_backtest_without_sales_has_every_rank(spark):
    purchases = backtest.split_purchases(clean_invoice_lines(raw_frame(spark, [])), monitoring.CUTOFF)
    rows = backtest.recommendation_backtest(purchases, backtest.earlier_lists(purchases)).collect()
    assert sorted(tuple(r) for r in rows) == [(rank, 0, 0, None) for rank in range(1, 6)]


def test_exchanged_moments_exchange_the_segments(spark, data):
    there = monitoring.segment_migration(spark, data).collect()
    back = monitoring.segment_migration(spark, data, moments=monitoring.MOMENTS[::-1]).collect()
    assert there and sorted(there) == sorted((c, after, before) for c, before, after in back)
