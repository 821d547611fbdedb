import pytest

from retailscope.sources.csv_exports import CSV_HEADER, detect_file_encoding, ingest_invoice_csv

SCHEMA = "file_name string, line_no bigint, content binary"


def frame(spark, files: dict[str, list[bytes]]):
    rows = [(name, i + 1, bytearray(line)) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


def test_decoding_quoting_and_missing_tokens(spark):
    header = CSV_HEADER.encode()
    # Made-up export files: one UTF-8, one Latin-1 with carriage returns, one header only.
    files = {
        "utf8.csv": [
            header,
            '1001,85123A,"7"" FRAME, RED",6,2023-01-05 10:00:00,2.55,12345.0,United Kingdom'.encode(),
            "1002,22,CRÈME JAR,2,1/5/2023 9:00,3.7,NA,".encode("utf-8"),
        ],
        "latin1.csv": [
            b",".join(b'"' + name + b'"' for name in header.split(b",")) + b"\r",
            "1003,21,CAFÉ SIGN,1,2023-01-06 10:00:00,1.0,12346.0, Spain \r".encode("latin-1"),
            b"1004,21,#N/A,1,2023-01-06 10:00:00,1.0,null,\"\"\r",
        ],
        "empty.csv": [header],
    }
    df = frame(spark, files)
    enc = {r["file_name"]: (r["encoding"], r["lines"]) for r in detect_file_encoding(df).collect()}
    assert enc == {"utf8.csv": ("UTF-8", 3), "latin1.csv": ("ISO-8859-1", 3), "empty.csv": ("UTF-8", 1)}
    rows = {(r["file_name"], r["line_no"]): r for r in ingest_invoice_csv(df).collect()}
    assert set(rows) == {("utf8.csv", 2), ("utf8.csv", 3), ("latin1.csv", 2), ("latin1.csv", 3)}
    assert rows[("utf8.csv", 2)]["description"] == '7" FRAME, RED'
    assert str(rows[("utf8.csv", 2)]["unit_price"]) == "2.5500"
    assert rows[("utf8.csv", 3)]["customer_id"] is None and rows[("utf8.csv", 3)]["country"] is None
    assert rows[("utf8.csv", 3)]["description"] == "CRÈME JAR"
    assert rows[("latin1.csv", 2)]["description"] == "CAFÉ SIGN"
    assert rows[("latin1.csv", 2)]["country"] == " Spain "
    assert rows[("latin1.csv", 3)]["description"] is None and rows[("latin1.csv", 3)]["country"] is None


@pytest.mark.parametrize("header", [
    b"Invoice,Stock", CSV_HEADER.encode() + b",Note", CSV_HEADER.encode() + b",", CSV_HEADER.encode().replace(b"InvoiceNo,StockCode", b'"InvoiceNo,StockCode"'),
    CSV_HEADER.encode().lower(), b"",
])
def test_bad_header_fails_naming_the_file(spark, header):
    df = frame(spark, {"broken.csv": [header, b"1,2,3,4,5,6,7,8"]})
    with pytest.raises(Exception, match="broken.csv"):
        ingest_invoice_csv(df).collect()
