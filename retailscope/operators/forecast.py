"""Next month's units per product, for stock planning.

Each product is forecast by exponential smoothing of its monthly units on a
log scale, where one huge order does not drown the usual months.  How fast old
months are forgotten is chosen per product: the pace that would have missed its
own past months by the fewest units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of the newest month; 1 repeats it.
PACES = (0.05, 0.1, 0.2, 0.4, 0.7, 1.0)


def _smoothed(units: Column, pace: float) -> Column:
    """``(missed, pace, level)``: units missed by month-ahead forecasts so far, and the last smoothed level."""
    start = F.struct(F.lit(0.0).alias("missed"), F.log1p(units[0]).alias("level"))

    def step(state: Column, sold: Column) -> Column:
        return F.struct(
            (state["missed"] + F.abs(F.expm1(state["level"]) - sold)).alias("missed"),
            (state["level"] + pace * (F.log1p(sold) - state["level"])).alias("level"),
        )

    return F.aggregate(
        F.slice(units, 2, F.size(units)), start, step, lambda s: F.struct(s["missed"].alias("missed"), F.lit(pace).alias("pace"), s["level"].alias("level"))
    )


def product_demand_forecast(demand: DataFrame, paces: tuple[float, ...] = PACES) -> DataFrame:
    """``(description, month_end, units, usual_miss, months)`` for the month after the last one in ``demand``.

    ``demand`` has ``description``, ``month_end`` and ``units`` of whole months.  A product's history
    starts with its first sale; later months without its sales count as zero,
    except months in which nothing at all was sold.  ``usual_miss`` is the
    mean number of units by which past forecasts were off, null after one month.
    Months are few, so one product's history fits in one row.
    """
    calendar = demand.agg(F.array_sort(F.collect_set("month_end")).alias("c")).scalar()
    sold = F.map_from_entries(F.collect_list(F.struct("month_end", F.col("units").cast("double").alias("units"))))
    products = demand.groupBy("description").agg(sold.alias("sold"), F.min("month_end").alias("first")).withColumn("calendar", calendar)
    history = F.transform(
        F.filter("calendar", lambda month: month >= F.col("first")), lambda month: F.coalesce(F.try_element_at("sold", month), F.lit(0.0))
    )
    series = products.select("description", F.last_day(F.add_months(F.array_max("calendar"), 1)).alias("month_end"), history.alias("history"))
    best = series.withColumn("best", F.array_min(F.array(*[_smoothed(F.col("history"), pace) for pace in paces])))
    months = F.size("history")
    return best.select(
        "description",
        "month_end",
        F.expm1("best.level").alias("units"),
        F.try_divide(F.col("best.missed"), months - 1).alias("usual_miss"),
        months.cast("bigint").alias("months"),
    )
