"""The whole analysis run, saving everything the application reads.

raw lines (and CSV exports) -> clean lines -> sales summaries -> RFM ->
segment model -> recommendation lists.  Intermediate tables that several
steps reuse are written once and read back, which also cuts their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import clean, features, recommend, sales, segment
from retailscope.plans.segments import train_model
from retailscope.sources import artifacts, csv_exports
from retailscope.sources.storage import SavedTable, new_run_dir
from retailscope.sources.tables import INVOICE_COLUMNS, read_csv_exports, read_invoice_lines


def refresh(spark: SparkSession, raw: DataFrame, exports: DataFrame | None, folder: str) -> DataFrame:
    """Run every step over ``raw`` (plus typed ``exports`` lines when given); returns one row per saved table."""
    saved: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        table = SavedTable(spark, f"{folder}/{name}")
        table.commit(df)
        saved.append((name, table.path))
        return table.read()

    lines = raw.select(*INVOICE_COLUMNS)
    if exports is not None:
        typed = save("ingested_exports", csv_exports.ingest_invoice_csv(exports))
        lines = lines.unionByName(typed.select(*INVOICE_COLUMNS))
    clean_lines = save("clean_lines", clean.clean_invoice_lines(lines))

    save("top_countries", sales.top_countries_by_lines(clean_lines))
    save("top_products", sales.top_products_by_units(clean_lines))
    save("monthly_revenue", sales.monthly_revenue(clean_lines))

    rfm = save("customer_rfm", features.customer_rfm(clean_lines))
    scaler = features.rfm_scaler(rfm)
    z = save("segment_features", segment.segment_features(rfm, scaler))
    assigned, centres, labels = train_model(spark, z, scaler)
    artifacts.save_segment_model(spark, f"{folder}/segment_model", scaler, centres, labels)
    saved.append(("segment_model", f"{folder}/segment_model"))
    save("customer_segments", segment.customer_segments(assigned, labels))

    model = recommend.recommendation_model(clean_lines)
    recs = recommend.top_similar_items(model["edges"], model["ids"])
    artifacts.save_recommendations(spark, f"{folder}/recommendation_lists", recs, recommend.product_catalogue(model["popular"]))
    saved.append(("recommendation_lists", f"{folder}/recommendation_lists"))

    return spark.createDataFrame(saved, "artifact string, path string").select(
        "artifact", "path", F.lit(folder).alias("run_folder")
    )


def retail_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh over the landed invoice lines and CSV exports of ``data_dir``."""
    folder = new_run_dir(spark, "retail_batch_refresh")
    return refresh(spark, read_invoice_lines(spark, data_dir), read_csv_exports(spark, data_dir), folder)
