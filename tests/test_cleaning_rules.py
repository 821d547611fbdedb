import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailscope.operators.clean import clean_invoice_lines, cleaning_rule_counts, duplicate_line_report
from tests.builders import LANDED_AT, raw_frame, raw_line


def test_keep_rules_and_normalisation(spark):
    # Made-up invoice lines covering each cleaning rule.
    rows = [
        raw_line(invoice="1001", customer="12345.0"),
        raw_line(invoice="1002", customer="12345", date="3/26/2023 1:30"),
        raw_line(invoice="C1003"),
        raw_line(invoice="c1004"),
        raw_line(invoice=None),
        raw_line(invoice="1005", qty=0),
        raw_line(invoice="1006", price=None),
        raw_line(invoice="1007", price="0"),
        raw_line(invoice="1008", customer=None, date="2023-02-30 10:00:00"),
        raw_line(invoice="C1009", date="pending"),
        raw_line(invoice="1010", qty=-3, date="N/A"),
        raw_line(invoice="1011", date=None),
    ]
    clean = clean_invoice_lines(raw_frame(spark, rows))
    got = {r["invoice_no"]: r for r in clean.collect()}
    assert set(got) == {"1001", "1002", "c1004", None, "1011"}
    assert got["1001"]["customer_id"] == "12345" and got["1002"]["customer_id"] == "12345"
    assert got["1002"]["invoice_date"] == dt.datetime(2023, 3, 26, 1, 30)
    assert got["1011"]["invoice_date"] is None
    assert str(got["1001"]["total_price"]) == "1.5000"
    counts = {r["rule"]: r["lines"] for r in cleaning_rule_counts(raw_frame(spark, rows)).collect()}
    assert counts == {"raw": 12, "no_customer": 1, "cancelled": 2, "non_positive": 4, "bad_date": 3, "kept": 5}


def test_daylight_saving_gap_keeps_wall_clock(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = [raw_line(date="2023-03-26 01:30:00"), raw_line(invoice="2", date="3/26/2023 1:30")]
        dates = [r["invoice_date"] for r in clean_invoice_lines(raw_frame(spark, rows)).collect()]
        assert dates == [dt.datetime(2023, 3, 26, 1, 30)] * 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_unparseable_date_on_kept_line_fails(spark):
    # Made-up corrupt date on a line that cleaning keeps.
    rows = [raw_line(), raw_line(invoice="2", date="13/45/2023 9:99")]
    with pytest.raises(Exception, match="unparseable invoice_date"):
        clean_invoice_lines(raw_frame(spark, rows)).collect()


def test_later_date_filter_does_not_parse_dropped_junk(spark):
    rows = [raw_line(), raw_line(invoice="C2", date="pending"), raw_line(invoice="3", customer=None, date="nope")]
    clean = clean_invoice_lines(raw_frame(spark, rows))
    assert clean.filter(F.col("invoice_date").isNotNull()).count() == 1


def test_duplicates_are_found_by_hash_and_compared_whole(spark, capsys):
    later = LANDED_AT + dt.timedelta(days=3)
    rows = [raw_line(desc="CUP"), raw_line(desc="CUP"), raw_line(desc="CUP", ingested=later), raw_line(desc="JUG")]
    # One value in neighbouring columns: equal hashes, other lines.
    rows += [raw_line(customer="7", country=None), raw_line(customer=None, country="7")] + [raw_line(invoice=None, desc=None)] * 2
    found = duplicate_line_report(raw_frame(spark, rows))
    assert sorted((r.description or "", r.copies, r.deliveries) for r in found.collect()) == [("", 2, 1), ("CUP", 3, 2)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out  # single lines are left out before lines are moved
