"""Laws that must hold whatever the data: partitioning independence and conservation of totals."""

import os

from pyspark.sql import functions as F

from retailscope.operators import features, recommend, sales
from retailscope.operators.clean import clean_invoice_lines
from retailscope.sources.tables import read_invoice_lines


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_input_partitioning(spark, data_root):
    raw = read_invoice_lines(spark, os.path.join(data_root, "sf0.001"))
    one, many = clean_invoice_lines(raw.coalesce(1)), clean_invoice_lines(raw.repartition(7))
    assert sorted_rows(features.customer_rfm(one)) == sorted_rows(features.customer_rfm(many))
    assert sorted_rows(sales.monthly_revenue(one)) == sorted_rows(sales.monthly_revenue(many))
    m1, m7 = recommend.recommendation_model(one), recommend.recommendation_model(many)
    assert sorted_rows(recommend.top_similar_items(m1["edges"], m1["ids"]).drop("similarity")) == sorted_rows(
        recommend.top_similar_items(m7["edges"], m7["ids"]).drop("similarity")
    )


def test_revenue_and_histogram_totals_are_conserved(spark, data_root):
    clean = clean_invoice_lines(read_invoice_lines(spark, os.path.join(data_root, "odd")))
    dated = clean.filter(F.col("invoice_date").isNotNull())
    total = dated.agg(F.sum("total_price")).collect()[0][0]
    assert sales.monthly_revenue(clean).agg(F.sum("revenue")).collect()[0][0] == total
    rfm = features.customer_rfm(clean)
    hist = features.rfm_histograms(rfm)
    counts = {r["measure"]: r["n"] for r in hist.groupBy("measure").agg(F.sum("customers").alias("n")).collect()}
    assert counts["recency"] == rfm.filter(F.col("recency").isNotNull()).count()
    assert counts["frequency"] == rfm.filter(F.col("frequency") < 100).count()
    assert counts["monetary"] == rfm.filter(F.col("monetary") < 10000).count()
    invoices = sales.invoice_totals(clean)
    spend = sales.invoice_spend_histogram(invoices)
    assert spend.agg(F.sum("invoices")).collect()[0][0] == invoices.count()
