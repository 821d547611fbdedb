"""Saved tables, incremental batches and streams survive stops and restarts without loss or repeats."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from retailscope.operators.clean import clean_invoice_lines
from retailscope.operators.features import customer_rfm
from retailscope.operators.sales import monthly_revenue
from retailscope.plans import segments, streams
from retailscope.sources.storage import SavedTable
from retailscope.sources.tables import read_invoice_lines
from retailscope.streaming import jobs
from retailscope.streaming.sources import landing_stream


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_saved_table_versions_and_bundles(spark, tmp_path):
    t = SavedTable(spark, str(tmp_path / "t"))
    assert not t.exists()
    t.commit(spark.range(3), batch="2023-01-01")
    t.commit(spark.range(5), batch="2023-02-01")
    assert t.read().count() == 5
    assert t.read(commit=t.before("2023-02-01")).count() == 3
    t.commit(spark.range(2), batch="2023-03-01", append=True)
    assert t.read().count() == 7
    b = SavedTable(spark, str(tmp_path / "b"))
    b.commit_parts({"lists": spark.range(4), "catalogue": spark.range(2)})
    assert b.read("lists").count() == 4 and b.read("catalogue").count() == 2


def test_crashed_commit_leaves_previous_version(spark, tmp_path):
    t = SavedTable(spark, str(tmp_path / "t"))
    t.commit(spark.range(3))
    (tmp_path / "t" / "_commits" / f"{2:012d}.json").write_text("")  # a writer that stopped while committing
    assert t.read().count() == 3
    assert t.commit(spark.range(5)) == 3
    assert t.read().count() == 5


def test_scoring_loads_the_saved_model(spark, data_root, tmp_path):
    data, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "model")
    with pytest.raises(FileNotFoundError, match="scaler"):
        segments.score_segment_requests(spark, data, folder)
    segments.train_segment_model(spark, data, folder)
    assert segments.score_segment_requests(spark, data, folder).count() > 0
    assert len(list((tmp_path / "model" / "_commits").glob("*.json"))) == 1  # scoring trained nothing


def test_stream_reads_file_and_folder_alike(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    read_invoice_lines(spark, data).repartition(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    counts = [rows(streams.stream_country_line_counts(spark, d), ["country"]) for d in (data, str(tmp_path))]
    assert counts[0] == counts[1]


def _land(spark, df, folder, name):
    df.write.mode("overwrite").parquet(os.path.join(folder, name))


def test_streams_resume_without_loss_or_repeats(spark, data_root, tmp_path):
    raw = read_invoice_lines(spark, os.path.join(data_root, "sf0.001"))
    landing = str(tmp_path / "landing")
    cut = F.lit(dt.datetime(2022, 9, 1))
    first, second = raw.filter(F.col("ingested_at") < cut), raw.filter(F.col("ingested_at") >= cut)
    schema = raw.schema
    _land(spark, first, landing, "part1")
    sink, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt_clean")
    month_table, month_ckpt = SavedTable(spark, str(tmp_path / "months")), str(tmp_path / "ckpt_months")

    def run_all():
        lines = landing_stream(spark, landing + "/*", "*.parquet", schema=schema)
        jobs.start_clean_lines(lines, sink, ckpt).awaitTermination()
        lines = landing_stream(spark, landing + "/*", "*.parquet", schema=schema)
        jobs.start_monthly_revenue(lines, month_table, month_ckpt).awaitTermination()

    run_all()
    run_all()  # restart with nothing new: nothing is repeated
    _land(spark, second, landing, "part2")
    run_all()  # restart after more files landed: resumes where it stopped
    order = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]
    want = clean_invoice_lines(raw)
    assert spark.read.parquet(sink).count() == want.count()
    assert rows(spark.read.parquet(sink), order) == rows(want, order)
    assert rows(month_table.read(), ["month_end"]) == rows(monthly_revenue(want), ["month_end"])


STREAMS = {
    "stream_clean_lines": None, "stream_monthly_revenue": "monthly_revenue", "stream_country_line_counts": "country_lines",
    "stream_product_units": "product_units", "stream_score_requests": None, "stream_recommendation_lookups": None,
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_jobs_go_on_in_their_folder(spark, data_root, tmp_path, name):
    data, job = os.path.join(data_root, "sf0.001"), getattr(streams, name)
    landing, folder = tmp_path / "landing", tmp_path / "kept"
    table = {"stream_score_requests": "score_requests", "stream_recommendation_lookups": "product_requests"}.get(name, "invoice_lines")
    if table != "invoice_lines":
        read_invoice_lines(spark, data).write.parquet(str(landing / "invoice_lines.parquet"))
    first, second = spark.read.parquet(f"{data}/{table}.parquet").randomSplit([0.5, 0.5], 1)
    first.coalesce(1).write.parquet(str(landing / f"{table}.parquet"))
    job(spark, str(landing), str(folder))
    second.coalesce(1).write.mode("append").parquet(str(landing / f"{table}.parquet"))
    got = job(spark, str(landing), str(folder)).collect()
    if STREAMS[name]:
        # The run stopped after saving its table but before Spark noted the batch.
        notes = sorted((folder / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
        notes[-1].unlink()
        (notes[-1].parent / f".{notes[-1].name}.crc").unlink(missing_ok=True)
    again = job(spark, str(landing), str(folder)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got)) == sorted(map(str, job(spark, data).collect()))
