"""Births loaded from text files with differing headers. Names and counts are made up for the tests."""

from __future__ import annotations

import pytest

from tallyloft.operators.quality import IntegrityError
from tallyloft.plans.birth_files import load_birth_files, numbered_lines, scan_lines

PLACES = ("id long, city string, city_ascii string, latitude double, longitude double, country string, iso2 string, "
          "iso3 string, admin_name string, capital string, population long")


@pytest.fixture
def delivery(spark, tmp_path):
    """A function that writes sheets (name to text) and loads them."""
    rows = [(k, name, name, 0.0, 0.0, "Maravia", "MV", "MAR", None, None, 1) for k, name in enumerate(["Alo", "Bex", "Cor Bay"], 1)]
    spark.createDataFrame(rows, PLACES).write.parquet(f"{tmp_path}/raw/places.parquet")

    def load(sheets, listed=None):
        (tmp_path / "sheets").mkdir()
        for name, text in sheets.items():
            (tmp_path / "sheets" / name).write_text(text)
        lines = [f"{name},Maravia,2025-01-0{day} 00:00:00\n" for day, name in enumerate(listed or sheets, 1)]
        (tmp_path / "list.csv").write_text("source_file,country,received_at\n" + "".join(lines))
        return load_birth_files(spark, f"{tmp_path}/sheets", f"{tmp_path}/list.csv", f"{tmp_path}/raw", f"{tmp_path}/wh")

    return load


def test_files_are_read_by_their_own_headers(spark, delivery, tmp_path):
    births = delivery({
        "first.csv": "Time_id,Alo,Bex (to 2000),Bex (from 2001)\n2000Q4,1,2,\n2001Q1,,,3\n",
        "other+order é%20.csv": "TIME_ID,Nowhere,Cor Bay,Alo\n2001Q1,9,4,5\n2001Q2,9,,6",
        "first_r2.csv": "time_id,Bex\n2001Q1,30\n",
    })
    assert sorted(tuple(r) for r in births.collect()) == [
        ("2000Q4", 1, 1, "first.csv"), ("2000Q4", 2, 2, "first.csv"), ("2001Q1", 1, 5, "other+order é%20.csv"),
        ("2001Q1", 2, 30, "first_r2.csv"), ("2001Q1", 3, 4, "other+order é%20.csv"), ("2001Q2", 1, 6, "other+order é%20.csv"),
        ("2001Q2", 3, None, "other+order é%20.csv")]
    left_out = [(r.source_file, r.area, r.cells) for r in spark.read.parquet(f"{tmp_path}/wh/quarantine_births/*").collect()]
    assert left_out == [("other+order é%20.csv", "Nowhere", 2)]


@pytest.mark.parametrize("line", ["2000Q1,1", "2000Q1,1,2,3", "2000Q1,1,x"])
def test_lines_that_do_not_fit_their_header_fail(delivery, line):
    with pytest.raises(Exception, match="in b.csv line 3"):
        delivery({"a.csv": "Time_id,Alo\n2000Q1,1\n", "b.csv": f"Time_id,Alo,Bex\n1999Q4,1,2\n{line}\n"})


@pytest.mark.parametrize("listed", [["a.csv"], ["a.csv", "b.csv", "b.csv"], ["a.csv", "b.csv", "c.csv"]])
def test_files_and_delivery_list_must_agree(delivery, listed):
    with pytest.raises(IntegrityError):
        delivery({"a.csv": "Time_id,Alo\n2000Q1,1\n", "b.csv": "Time_id,Alo\n2000Q2,1\n"}, listed)


def test_lines_keep_their_numbers_when_a_file_is_read_in_parts(spark, tmp_path):
    texts = {"long.csv": [f"line {k} " + "x" * (k % 50) for k in range(2000)], "short.csv": ["one", "", "three"]}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scan_lines(spark, str(tmp_path)).write.parquet(f"{tmp_path}/_scanned")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    scanned = spark.read.parquet(f"{tmp_path}/_scanned")
    assert scanned.select("source_file", "part").distinct().count() > 10
    got = {(r.source_file, r.line_no): r.line for r in numbered_lines(scanned).collect()}
    assert got == {(name, k): line for name, lines in texts.items() for k, line in enumerate(lines, 1)}
