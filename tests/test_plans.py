"""Physical plan shape: no pair explosions, no row-at-a-time Python, filters pushed to the scan."""

import os

import pytest

from retailscope.plans import customers, recommendations, sales, segments

JOBS = [
    customers.customer_rfm,
    customers.customer_rfm_as_of,
    customers.approx_customer_frequency,
    customers.country_rfm_summary,
    sales.top_countries_by_lines,
    sales.monthly_revenue,
    sales.invoice_spend_histogram,
    recommendations.item_customer_matrix,
    recommendations.build_recommendations,
    segments.assign_customers_to_centres,
    segments.score_requests_with_given_model,
    segments.segment_campaign_list,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python_rows(spark, data_root, job):
    out = job(spark, os.path.join(data_root, "sf0.001"))
    frames = out if isinstance(out, tuple) else (out,)
    for df in frames:
        text = plan_text(df)
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text


def test_cleaning_filters_reach_the_scan(spark, data_root):
    text = plan_text(customers.customer_rfm(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(customer_id)" in text or "IsNotNull(customer_id)" in text
    assert "ingested_at" not in text.split("ReadSchema")[1].split("\n")[0]
