"""Real export files are imported once each, however often the job runs."""

import pytest

from retailscope.sources.csv_exports import CSV_HEADER
from retailscope.sources.csv_folder import import_csv_folder
from retailscope.sources.storage import SavedTable


def write(folder, name: str, lines: list[str], encoding: str = "utf-8", end: str = "\n"):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("".join(line + end for line in [CSV_HEADER, *lines]).encode(encoding))


def line(invoice: int, name: str, date: str = "2023-01-05 10:00:00") -> str:
    return f'{invoice},10001,"{name}",2,{date},1.50,12345.0,Spain'


def test_files_are_imported_once(spark, tmp_path):
    # Made-up exports.
    exports, table = tmp_path / "exports", SavedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        exports.mkdir()
        import_csv_folder(spark, str(exports), table)
    write(exports, "a b+%41[1].csv", [line(1, "CAFÉ, RED"), line(1, "CAFÉ, RED"), "C2,1,X,1,pending,1,1.0,Spain"])
    write(exports, "latin.csv", [line(3, "CRÈME")], "latin-1", "\r\n")
    write(exports, "header only.csv", [])

    def imported():
        return sorted((r.file_name, r.invoice_no, r.description, r.country) for r in import_csv_folder(spark, str(exports), table).collect())

    first = [("a b+%41[1].csv", "1", "CAFÉ, RED", "Spain")] * 2 + [("latin.csv", "3", "CRÈME", "Spain")]
    assert imported() == imported() == first
    write(exports, "later.csv", [line(n, "MUG") for n in range(4, 2004)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")  # the file is read by several tasks
    try:
        assert len(imported()) == len(imported()) == 2003
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_bad_file_adds_nothing(spark, tmp_path):
    exports, table = tmp_path / "exports", SavedTable(spark, str(tmp_path / "table"))
    write(exports, "good.csv", [line(1, "MUG")])
    import_csv_folder(spark, str(exports), table)
    write(exports, "more.csv", [line(2, "MUG")])
    write(exports, "bad date.csv", [line(3, "MUG", "soon")])
    with pytest.raises(Exception, match="unparseable"):
        import_csv_folder(spark, str(exports), table)
    assert table.read("lines").count() == 1
    (exports / "bad date.csv").write_text("Invoice\n1\n")
    with pytest.raises(Exception, match="bad date.csv"):
        import_csv_folder(spark, str(exports), table)
    assert table.read("lines").count() == 1
