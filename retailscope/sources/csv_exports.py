"""Raw CSV export files, landed one text line per row.

``csv_exports`` holds ``(file_name, line_no, content)`` where ``content`` is
the line's bytes.  A file is UTF-8 when every one of its lines is valid
UTF-8, otherwise the whole file is Latin-1; this mirrors a loader that tries
UTF-8 first and rereads the file as Latin-1 on any decode error.

Detection is a partial aggregate per file (tiny), joined back to the lines,
which broadcasts it while it is small, so a large file's lines stay spread.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.operators.joins import join_small

# The header every export file must start with.
CSV_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# Field texts that mean "missing" (the common data-frame CSV reader defaults);
# an empty field is missing too.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_FIELDS = ("invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country")
_CSV_SCHEMA = ", ".join(f"{name} STRING" for name in _FIELDS)
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def detect_file_encoding(exports: DataFrame) -> DataFrame:
    """One row per file: ``encoding`` ('UTF-8' or 'ISO-8859-1') and ``lines`` (header included)."""
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    return exports.groupBy("file_name").agg(
        F.when(F.bool_and(valid), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        F.count(F.lit(1)).alias("lines"),
    )


def _decoded(content: Column, encoding: Column) -> Column:
    text = F.when(encoding == "UTF-8", F.decode(content, "UTF-8")).otherwise(F.decode(content, "ISO-8859-1"))
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def _missing_to_null(field: Column) -> Column:
    return F.when((field == "") | field.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(field)


def decode_export_lines(exports: DataFrame) -> DataFrame:
    """``(file_name, line_no, text)`` with each file decoded in its detected encoding."""
    encodings = detect_file_encoding(exports).select("file_name", "encoding")
    return join_small(exports, encodings, "file_name").select(
        "file_name", "line_no", _decoded(F.col("content"), F.col("encoding")).alias("text")
    )


def _is_header(text: Column) -> Column:
    """Whether a line holds exactly the expected names, each in a field of its own, quoted or not."""
    # The parser keeps a line in this column if it has more or fewer fields than expected.
    fields = F.from_csv(text, f"{_CSV_SCHEMA}, broken STRING", {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "broken"})
    same = [F.coalesce(fields[name] == expected, F.lit(False)) for name, expected in zip(_FIELDS, CSV_HEADER.split(","))]
    return reduce(and_, same) & fields["broken"].isNull()


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed invoice lines from decoded export lines; the header line is checked and dropped.

    A file whose first line is not the expected header fails the job with the
    file's name.  Fields keep their spaces and case; quoted fields lose their
    outer quotes and doubled quotes become one; missing-value tokens become null.
    """
    header_ok = F.when(
        F.col("line_no") == 1,
        F.when(_is_header(F.col("text")), F.lit(False)).otherwise(
            F.raise_error(F.concat(F.lit("unexpected CSV header in file "), F.col("file_name")))
        ),
    ).otherwise(F.lit(True))
    body = lines.filter(header_ok)
    parsed = body.select(
        "file_name", "line_no", F.from_csv(F.col("text"), _CSV_SCHEMA, _CSV_OPTIONS).alias("f")
    )
    cleaned = {name: _missing_to_null(F.col("f")[name]) for name in _FIELDS}
    return parsed.select(
        "file_name",
        "line_no",
        cleaned["invoice_no"].alias("invoice_no"),
        cleaned["stock_code"].alias("stock_code"),
        cleaned["description"].alias("description"),
        cleaned["quantity"].cast("bigint").alias("quantity"),
        cleaned["invoice_date"].alias("invoice_date"),
        cleaned["unit_price"].cast("decimal(18,4)").alias("unit_price"),
        cleaned["customer_id"].alias("customer_id"),
        cleaned["country"].alias("country"),
    )


def ingest_invoice_csv(exports: DataFrame) -> DataFrame:
    """Decode every export file in its own encoding and parse it into typed lines."""
    return parse_export_lines(decode_export_lines(exports))
