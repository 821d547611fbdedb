"""Small made-up tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

RAW_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, invoice_date string, "
    "unit_price decimal(18,4), customer_id string, country string, ingested_at timestamp"
)

LANDED_AT = dt.datetime(2023, 1, 1, 12, 0, 0)


def raw_line(invoice="1000", code="10001", desc="MUG", qty=1, date="2023-01-05 10:00:00", price="1.50",
             customer="12345.0", country="United Kingdom", ingested=LANDED_AT):
    return (invoice, code, desc, qty, date, None if price is None else Decimal(price), customer, country, ingested)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def baskets_frame(spark, baskets: dict[str, list[str]]):
    """Made-up clean-looking lines: one line per (customer, item) with quantity 1."""
    rows = []
    n = 0
    for customer, items in baskets.items():
        for item in items:
            n += 1
            rows.append(raw_line(invoice=str(5000 + n), desc=item, customer=customer))
    return raw_frame(spark, rows)
