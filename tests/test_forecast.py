"""Demand forecasts against a plain computation and on a held-out month."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from retailscope.operators import forecast, sales
from retailscope.plans.common import clean_lines
from retailscope.sources.storage import work_root

MONTHS = [dt.date(2023, 10, 31), dt.date(2023, 11, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]  # nothing was sold in December


def plain_forecast(units):
    best = []
    for pace in forecast.PACES:
        missed, level = 0.0, math.log1p(units[0])
        for sold in units[1:]:
            missed += abs(math.expm1(level) - sold)
            level += pace * (math.log1p(sold) - level)
        best.append((missed, pace, level))
    missed, _, level = min(best)
    return math.expm1(level), missed / (len(units) - 1) if len(units) > 1 else None


def test_forecast_follows_each_products_own_history(spark):
    sold = {"STEADY": [10, 12, 9, 11], "GONE": [50, 40, 0, 0], "NEW": [7], "RISING": [1, 10, 100, 1000], "ONE HUGE ORDER": [5, 80_000, 5, 6]}
    rows = [(name, month, n) for name, units in sold.items() for month, n in zip(MONTHS[-len(units):], units) if n]
    demand = spark.createDataFrame(rows, "description string, month_end date, units long")
    got = {r.description: r for r in forecast.product_demand_forecast(demand).collect()}
    assert got.keys() == sold.keys() and {r.month_end for r in got.values()} == {dt.date(2024, 3, 31)}
    for name, units in sold.items():
        expected, missed = plain_forecast(units)
        assert math.isclose(got[name].units, expected, rel_tol=1e-9, abs_tol=1e-9) and got[name].months == len(units)
        assert got[name].usual_miss is None if missed is None else math.isclose(got[name].usual_miss, missed, rel_tol=1e-9)
    assert got["ONE HUGE ORDER"].units < 1000
    assert forecast.product_demand_forecast(demand.limit(0)).count() == 0


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    work_root(spark)
    lines = clean_lines(spark, os.path.join(data_root, "sf0.01"))
    demand = sales.product_monthly_demand(lines).select("description", "month_end", "units").checkpoint()
    last = demand.agg(F.max("month_end")).first()[0]
    before = demand.where(F.col("month_end") < last)
    newest = before.agg(F.max("month_end")).first()[0]
    actual = demand.where(F.col("month_end") == last).select("description", F.col("units").alias("actual"))
    repeated = before.where(F.col("month_end") == newest).select("description", F.col("units").alias("repeated"))
    both = forecast.product_demand_forecast(before).join(actual, "description", "left").join(repeated, "description", "left").fillna(0)
    missed = both.agg(*[F.sum(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in ("units", "repeated")]).first()
    assert missed.units < missed.repeated
