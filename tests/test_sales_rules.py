import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailscope.operators.clean import clean_invoice_lines
from retailscope.operators.sales import histogram, monthly_revenue, top_countries_by_lines
from tests.builders import raw_frame, raw_line


def test_month_spine_fills_empty_months(spark):
    rows = [raw_line(date="2023-01-31 23:59:00", price="2"), raw_line(invoice="2", date="3/1/2023 0:00", price="3")]
    out = monthly_revenue(clean_invoice_lines(raw_frame(spark, rows))).orderBy("month_end").collect()
    assert [(r["month_end"], r["revenue"]) for r in out] == [
        (dt.date(2023, 1, 31), Decimal("2.0000")), (dt.date(2023, 2, 28), Decimal("0.0000")),
        (dt.date(2023, 3, 31), Decimal("3.0000")),
    ]


def test_histogram_edges_and_constant_column(spark):
    values = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,)], "x double")
    bins = {r["bin"]: r["n"] for r in histogram(values, "x", 3).collect()}
    assert bins == {0: 1, 1: 1, 2: 2}
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = sorted(histogram(const, "x", 30).collect(), key=lambda r: r["bin"])
    assert len(rows) == 30 and sum(r["n"] for r in rows) == 2
    hit = [r for r in rows if r["n"]][0]
    assert hit["lower"] <= 5.0 < hit["upper"]
    assert rows[0]["lower"] == 4.5


def test_top_countries_ties_by_name_and_null_left_out(spark):
    rows = [raw_line(invoice=str(i), country=c) for i, c in enumerate(["b", "a", "b", "a", None, None, None, "C"])]
    out = top_countries_by_lines(clean_invoice_lines(raw_frame(spark, rows)), 2).collect()
    assert [(r["rank"], r["country"], r["lines"]) for r in out] == [(1, "a", 2), (2, "b", 2)]


def test_histogram_counts_sum_to_input(spark):
    df = spark.range(0, 997).select((F.col("id") * 1.37 % 101).alias("x"))
    assert sum(r["n"] for r in histogram(df, "x", 30).collect()) == 997
