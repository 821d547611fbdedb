"""Each job against its DuckDB reference SQL over the same Parquet tables."""

import os

import pytest

from retailscope.operators import  segment
from retailscope.plans import cleaning, customers
from tests.oracle import duck

# The smallest tables, plus the odd copy (nulls, repeated rows, repeated keys)
# for the jobs whose rules those rows exercise.
FOLDERS = ["sf0.001", "odd"]
ODD_CASES = [
    "clean_invoice_lines", "cleaning_rule_counts", "duplicate_line_report", "column_profile", "customer_rfm",
    "rfm_histograms", "rfm_scaler", "popular_items", "item_cosine_similarity", "build_item_recommendations",
    "serve_recommendation_requests", "monthly_revenue", "invoice_spend_histogram", "validate_score_requests",
    "score_requests_with_given_model", "segment_campaign_list", "cohort_retention", "repeat_purchase_interval", "similar_items_on_demand",
    "recommendation_backtest", "segment_migration",
]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


def test_schema_types(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rfm = customers.customer_rfm(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in rfm.schema.fields] == [
        ("customer_id", "string"), ("recency", "bigint"), ("frequency", "bigint"), ("monetary", "decimal(38,4)"),
    ]
    lines = cleaning.clean_invoice_lines(spark, folder)
    assert lines.schema["invoice_date"].dataType.simpleString() == "timestamp_ntz"
    assert lines.schema["total_price"].dataType.simpleString() == "decimal(38,4)"
