"""Tracing cancelled units back to the sales they undo.

A cancellation takes back the latest units that its customer bought of the
product, so a customer's open units of a product form a stack: sales put units
on it and cancellations take them off.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import INVOICE_DATE_FORMATS, parse_local_datetime
from retailscope.functions.ids import customer_key
from retailscope.operators.clean import has_customer, is_cancelled

TRACED = "customer_id string, description string, cancelled_by string, sale_invoice string, units long"


def _invoices(lines: DataFrame, cancelled: bool) -> DataFrame:
    """Units and earliest date per customer, product and invoice; lines without one of them are left out."""
    keys = ["customer_id", "description", "invoice_no"]
    known = lines.dropna(subset=[*keys, "invoice_date"])
    return known.groupBy(*keys).agg(
        F.min("invoice_date").alias("at"), F.lit(cancelled).alias("cancelled"), F.sum(F.abs("quantity")).cast("long").alias("units")
    )


def _take_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match invoices that arrive by customer and product in order of time; only one product's open sales are held."""
    product, open_sales = None, []
    for batch in batches:
        traced = []
        for customer, description, invoice, cancelled, units in zip(*(column.to_pylist() for column in batch.columns)):
            if product != (customer, description):
                product, open_sales = (customer, description), []
            if not cancelled:
                open_sales.append([invoice, units])
                continue
            while units and open_sales:
                sale = open_sales[-1]
                taken = min(units, sale[1])
                traced.append((customer, description, invoice, sale[0], taken))
                units -= taken
                sale[1] -= taken
                if not sale[1]:
                    open_sales.pop()
            if units:
                traced.append((customer, description, invoice, None, units))
        columns = list(zip(*traced)) or [()] * 5
        kinds = [pa.string()] * 4 + [pa.int64()]
        names = ["customer_id", "description", "cancelled_by", "sale_invoice", "units"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def trace_cancellations(raw: DataFrame, clean: DataFrame, formats=INVOICE_DATE_FORMATS) -> DataFrame:
    """One row per cancellation and sale that it takes units from.

    Cancellations are handled by date, then invoice number.  Each takes units
    that earlier ones left, from sales of the same customer and exact
    description dated no later than itself, the latest first.  Units that no
    sale covers form a row with a null ``sale_invoice``.

    Lines are added up per invoice before they are gathered by customer and
    product; products that a customer never returned stay out of Python.
    """
    returned = raw.where(has_customer() & is_cancelled() & (F.col("quantity") < 0)).select(
        customer_key(F.col("customer_id")).alias("customer_id"), "description", "invoice_no", "quantity",
        parse_local_datetime(F.col("invoice_date"), formats).alias("invoice_date"),
    )
    keys = ["customer_id", "description"]
    invoices = _invoices(clean, False).unionByName(_invoices(returned, True)).repartition(*keys)
    ever_returned = F.max("cancelled").over(Window.partitionBy(*keys))
    ordered = invoices.withColumn("returned", ever_returned).where("returned").sortWithinPartitions(*keys, "at", "cancelled", "invoice_no")
    return ordered.select(*keys, "invoice_no", "cancelled", "units").mapInArrow(_take_back, TRACED)
