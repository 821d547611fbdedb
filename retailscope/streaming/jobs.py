"""Streaming forms of cleaning, sales counters, scoring and recommendation lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailscope.operators import recommend, segment
from retailscope.operators.clean import clean_invoice_lines
from retailscope.operators.sales import fill_month_spine, monthly_totals
from retailscope.sources.storage import SavedTable


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_clean_lines(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append clean lines to a Parquet table exactly once per landed line.

    Stateless, so late lines are never dropped; an unparseable date on a kept
    line fails the query, as in batch.
    """
    writer = clean_invoice_lines(lines).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now).start(sink)


def _read_again(batch: DataFrame) -> None:
    """Run a batch whose result is already saved: Spark still has to bring its own state up to date."""
    batch.write.format("noop").mode("overwrite").save()


def _replace_each_batch(table: SavedTable, shape):
    """foreachBatch body that publishes ``shape(batch)`` as the table's next version once per batch id."""

    def run(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if table.is_committed(key):
            return _read_again(batch)
        table.commit(shape(batch), batch=key)

    return run


def start_monthly_revenue(lines: DataFrame, table: SavedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep monthly revenue current, late lines included.

    Running totals per month live in the state store (one row per calendar
    month, so state stays tiny) and no watermark ever drops a late line; each
    micro-batch republishes the full month table with empty months as zero.
    """
    totals = monthly_totals(clean_invoice_lines(lines))
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_replace_each_batch(table, fill_month_spine))
    return _trigger(writer, available_now).start()


def _merge_updates(table: SavedTable, keys: list[str]):
    """foreachBatch body for update-mode aggregates: upsert the changed keys' new totals."""

    def run(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if table.is_committed(key):
            return _read_again(batch)
        base = table.before(key)
        if base is None:
            merged = batch
        else:
            old = table.read(commit=base)
            merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        table.commit(merged, batch=key)

    return run


def start_country_line_counts(lines: DataFrame, table: SavedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running clean-line count per country (all countries)."""
    counts = (
        clean_invoice_lines(lines).filter(F.col("country").isNotNull())
        .groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(_merge_updates(table, ["country"])), available_now).start()


def start_product_units(lines: DataFrame, table: SavedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running units and clean-line count per product."""
    totals = (
        clean_invoice_lines(lines).filter(F.col("description").isNotNull())
        .groupBy("description").agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(_merge_updates(table, ["description"])), available_now).start()


def start_score_requests(requests: DataFrame, model: dict[str, DataFrame], sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Score segment requests as they arrive against a loaded model (stateless, exactly-once sink)."""
    scored = segment.score_requests(requests, model["scaler"], model["centres"], model["labels"])
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(sink)


def start_recommendation_lookups(requests: DataFrame, recommendations: DataFrame, sink: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Answer recommendation requests as they arrive from saved lists (stream-static join)."""
    answers = recommend.lookup_recommendations(requests, recommendations)
    writer = answers.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(sink)
