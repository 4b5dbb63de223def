"""Reading an export folder of CSV files, cleaning it, and saving it.

The files are made up for the test: invented quotes in the layout a quote
site exports (one folder per series, newest day first).
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import random
import tempfile

import pytest

from tidemark.operators.exports import clean_exports
from tidemark.sources.exports import ExportRoot, read_records, read_series_lines, scan_export_root
from tidemark.sources.tables import read_saved, save_table

HEADER = '"Date","Price","Open","High","Low","Vol.","Change %"\n'
FILES = {
    "Gold/a.csv": HEADER
    + '"01/05/2024","140.00","111.00","141.00","109.00","1.5M","27.27%"\n'
    + '"01/02/2024","110.00","100.00","112.00","99.00","123.45K","10.00%"\n'
    + '"01/01/2024","100.00","98.00","101.00","97.00","","-0.52%"\n'
    + '"not a date","1.00","1.00","1.00","1.00","1K","0.00%"\n',
    "Gold/b.CSV": "\ufeff" + HEADER
    + '"01/06/2024","126.00","140.00","140.00","125.00","2,000","-10.00%"\n'
    + '"1/5/2024","999.00","999.00","999.00","999.00","9K","0.00%"\n'
    + '"02/30/2024","2.00","2.00","2.00","2.00","2K","0.00%"\n',
    "Gold/notes.txt": "not an export\n",
    "Gold/old/c.csv": HEADER + '"01/09/2024","5.00","5.00","5.00","5.00","1K","0.00%"\n',
    "US 5% Corn+/a.csv": '"Date","Open","High","Low","Price","Change %"\n'
    + '"01/07/2024","60.00","67.00","59.00","66.00","10.00%"\n'
    + '"01/05/2024","41.00","61.00","40.00","60.00","50.00%"\n',
    "Header Only/x.csv": HEADER,
    "Marked/in quotes.csv": '"\ufeffDate","Price"\n"01/09/2024","5.00"\n',
    "Narrow/large.csv": '"Date","Price"\n' + "".join(f'"01/{d:02d}/2024","{d}.00"\n' for d in range(1, 29)) * 40,
    "Narrow/wide.csv": HEADER + '"02/05/2024","7.00","1.00","8.00","1.00","1K","5,0\n""x"""\n',
    "_Silver/a.csv": '"Date","Price"\n"01/09/2024","5.00"\n',
    ".Tin/_b.csv": '"Date","Price"\r\n"01/09/2024","6.00"\r\n\r\n"01/10/2024","7.00"',
    "Iron %20+/_x.csv": '"Date","Price"\n"01/09/2024","8.00"\n',
    "Iron %20+/.y.CSV": '"Date","Price"\n"01/09/2024","9.00"\n',
    "top.csv": HEADER + '"01/09/2024","5.00","5.00","5.00","5.00","1K","0.00%"\n',
}


@pytest.fixture(scope="module")
def export_root():
    root = tempfile.mkdtemp(prefix="exports-")
    os.makedirs(os.path.join(root, "Empty"))
    for rel, text in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    return root


def test_listing_and_lines(spark, export_root):
    lines, files = scan_export_root(spark, export_root)
    listing = {(r["folder"], r["file_name"]): r for r in files.collect()}
    assert ("Gold/old", "c.csv") in listing and ("", "top.csv") in listing
    assert listing[("Gold", "b.CSV")]["header"][0].endswith("Date")
    assert listing[("Gold", "notes.txt")]["header"] is None
    gold_a = sorted((r["line_no"], r["trade_date"], r["volume"]) for r in lines.collect() if r["file_name"] == "a.csv" and r["folder"] == "Gold")
    assert gold_a[0] == (1, "01/05/2024", "1.5M") and gold_a[3][1] == "not a date"
    corn = [r for r in lines.collect() if r["folder"] == "US 5% Corn+"]
    assert {r["price"] for r in corn} == {"66.00", "60.00"} and all(r["volume"] is None for r in corn)


def test_every_file_keeps_all_its_columns(spark, export_root):
    lines, _ = scan_export_root(spark, export_root)
    rows = [r for r in lines.collect() if r["folder"] == "Narrow"]
    wide = [r for r in rows if r["file_name"] == "wide.csv"]
    assert len(rows) == 28 * 40 + 1
    assert [(r["line_no"], r["volume"], r["change_pct"]) for r in wide] == [(1, "1K", '5,0\n"x"')]


def test_lines_of_series_folders(spark, export_root):
    rows = read_series_lines(spark, export_root).collect()
    assert {r.series for r in rows} == {"Gold", "US 5% Corn+", "Narrow", "Marked", "_Silver", ".Tin", "Iron %20+"}
    hidden = {(r.series, r.file_name, r.position, r.price) for r in rows if r.series in ("_Silver", ".Tin", "Iron %20+")}
    assert hidden == {
        ("_Silver", "a.csv", 1, "5.00"), (".Tin", "_b.csv", 1, "6.00"), (".Tin", "_b.csv", 2, "7.00"),
        ("Iron %20+", "_x.csv", 1, "8.00"), ("Iron %20+", ".y.CSV", 1, "9.00"),
    }
    assert [(r.position, r.trade_date, r.price) for r in rows if r.series == "Marked"] == [(1, "01/09/2024", "5.00")]


@pytest.mark.parametrize("part_chars", [1, 40, 1 << 20])
def test_a_file_is_read_by_ranges_that_begin_inside_cells(spark, part_chars):
    rng = random.Random(part_chars)
    texts = ["", "a", 'say "x"', "two\nlines", "\n\n", "comma, here", '"\n"', "long " * 40, "cr\r\nlf", "é"]
    rows = [[rng.choice(texts) for _ in range(3)] for _ in range(300)]
    root = tempfile.mkdtemp(prefix="exports-")
    for name, end in (("a.csv", "\n"), ("_b.csv", "\r\n")):
        os.makedirs(f"{root}/Gold", exist_ok=True)
        with open(f"{root}/Gold/{name}", "w", encoding="utf-8", newline="") as out:
            csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=end).writerows([["Date", "over\ntwo", "Price"], *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        found = read_records(ExportRoot(spark, root), most_chars=part_chars).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    for name in ("a.csv", "_b.csv"):
        got = sorted((r.record, r.cells) for r in found if r.path.endswith(f"/{name}"))
        assert got == list(enumerate([["Date", "over\ntwo", "Price"], *rows]))


def test_cleaned_rows(spark, export_root):
    lines, files = scan_export_root(spark, export_root)
    rows = {(r["series"], r["trade_date"]): r for r in clean_exports(lines, files).collect()}
    gold = {d: r for (s, d), r in rows.items() if s == "Gold"}
    assert sorted(d for d in gold if d is not None) == [dt.date(2024, 1, d) for d in (1, 2, 5, 6)]
    assert gold[None]["price"] == 1.0
    assert gold[dt.date(2024, 1, 5)]["price"] == 140.0 and gold[dt.date(2024, 1, 5)]["volume"] == 1.5e6
    assert gold[dt.date(2024, 1, 2)]["volume"] == 123450.0 and gold[dt.date(2024, 1, 1)]["volume"] is None
    assert gold[dt.date(2024, 1, 6)]["change_pct"] == -10.0
    corn = {d: r for (s, d), r in rows.items() if s == "US 5% Corn+"}
    assert corn[dt.date(2024, 1, 7)]["price"] == 66.0 and corn[dt.date(2024, 1, 7)]["volume"] is None
    assert not any(s in ("Empty", "Narrow", "Header Only", "Gold/old", "") for s, _ in rows)


def test_parquet_round_trip(spark, export_root, tmp_path):
    lines, files = scan_export_root(spark, export_root)
    cleaned = clean_exports(lines, files, keep_change=False)
    out = str(tmp_path / "cleaned")
    save_table(cleaned, out)
    save_table(cleaned, out)
    back = read_saved(spark, out)
    assert back.schema == cleaned.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, cleaned.collect()), key=str)


def test_missing_root_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        scan_export_root(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError):
        scan_export_root(spark, __file__)
