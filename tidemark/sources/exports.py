"""Reading an export root: a folder of series folders holding CSV exports.

:func:`scan_export_root` lists every file under the root and reads every CSV
data line, producing the two tables the cleaning operators take
(:mod:`tidemark.operators.exports`):

* files: ``file_id, folder, file_name, header, size_bytes, modified_at``;
* lines: ``file_id, line_no, folder, file_name, trade_date, price, open,
  high, low, volume, change_pct``, every cell as text.

Files are listed with the ``binaryFile`` source without reading their bytes. CSV
files are read by ranges, so one large file keeps many tasks busy. A range may
begin inside a quoted cell: quotes are counted first, which tells for every part
of a file whether it does and which line it begins with. Each file is then parsed by
its own header, whatever columns other files have, and cells may hold commas,
quotes and line breaks. Lines end with a line feed, with or without a carriage
return, and quotes stand as in RFC 4180: around a cell, doubled inside it. A
byte-order mark at the start of a file is no part of its header.

Spark passes over names that begin with ``_`` or ``.``. Such files and folders are
read through links of a view file system, which gives them other names.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.exports import BOM

# Export column names and the line field each one fills.
EXPORT_COLUMNS = {
    "Date": "trade_date",
    "Price": "price",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Vol.": "volume",
    "Change %": "change_pct",
}
LINE_FIELDS = ("trade_date", "price", "open", "high", "low", "volume", "change_pct")
# About how much text is handed on at once.
PART_CHARS = 1 << 20


def _qualified_root(spark: SparkSession, root: str) -> str:
    """The full name of the export root, which must be a folder that Spark can read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    try:
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    except Exception as reason:
        raise ValueError(f"no readable export folder at {root}") from reason
    if status.isDirectory():
        return status.getPath().toString().rstrip("/")
    raise ValueError(f"the export root {root} is a file")


def _passed_over(name: str) -> bool:
    """Whether Spark's file sources leave out a file or folder because of its name."""
    return name.startswith(".") or name.startswith("_") and "=" not in name and not name.startswith(("_metadata", "_common_metadata"))


class ExportRoot:
    """All files below a folder, for Spark's file sources, whatever their names are.

    ``paths`` and ``options`` go to a reader. Only the names that Spark passes over come
    to the driver; each gets a link in a view file system that exists for this reader.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, _qualified_root(spark, root)
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        files = hadoop.Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found, level = [], "".join(f"\\{c}" if c in "\\*?[]{}" else c for c in self.root)
        while True:
            found += [s.getPath() for s in files.globStatus(hadoop.Path(f"{level}/[_.]*"))]
            level += "/*"
            if not len(files.globStatus(hadoop.Path(level))):
                break
        view = f"exports-{uuid.uuid4().hex}"
        self.names, self.options = {}, {}
        for number, path in enumerate(p for p in found if _passed_over(p.getName())):
            link = f"/{number}{'.csv' if path.getName().lower().endswith('.csv') else ''}"
            self.names[f"viewfs://{view}{link}"] = path.toString()
            self.options[f"fs.viewfs.mounttable.{view}.link.{link}"] = path.toUri().toString()
        self.paths = [self.root, *self.names]

    def path_of(self, found: Column) -> Column:
        """The path below the root of a file that a reader found."""
        if not self.names:
            return found
        links = F.create_map(*[F.lit(x) for pair in self.names.items() for x in pair])
        link = F.regexp_extract(found, r"^viewfs://exports-[0-9a-f]{32}/[^/]*", 0)
        known = F.try_element_at(links, link)
        return F.when(known.isNotNull(), F.concat(known, F.substring(found, F.length(link) + 1, F.lit(1 << 30)))).otherwise(found)


def list_export_files(spark: SparkSession, root: str | ExportRoot) -> DataFrame:
    """Every file under ``root``: ``file_id, folder, file_name, path, size_bytes, modified_at``.

    ``folder`` is the file's directory relative to the root (``""`` at the
    root), ``path`` the absolute path.
    """
    place = root if isinstance(root, ExportRoot) else ExportRoot(spark, root)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .options(**place.options)
        .load(place.paths)
        .select(place.path_of(F.col("path")).alias("path"), "length", "modificationTime")
    )
    rel = F.substring(F.col("path"), len(place.root) + 2, 1 << 30)
    parts = F.split(rel, "/")
    return listing.select(
        F.xxhash64("path").alias("file_id"),
        F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def _in_parts(rows: Iterator[pa.RecordBatch], most_chars: int) -> Iterator[tuple[str, int, int, list[str]]]:
    """The lines of each range of a file in parts of about ``most_chars``: path, start of the range, number of the part, lines."""
    here, number, lines, size = None, 0, [], 0
    for batch in rows:
        # Lines of one range stand together, so its path and start are looked at once.
        runs = pc.run_end_encode(batch.column("start")), pc.run_end_encode(batch.column("path"))
        ends = sorted({end for run in runs for end in run.run_ends.to_pylist()})
        for first, end in zip([0, *ends], ends):
            found = (batch.column("path")[first].as_py(), batch.column("start")[first].as_py())
            for line in batch.column("value").slice(first, end - first).to_pylist():
                if here != found or size >= most_chars:
                    if lines:
                        yield *here, number, lines
                    number = number + 1 if here == found else 0
                    here, lines, size = found, [], 0
                lines.append(line)
                size += len(line) + 1
    if lines:
        yield *here, number, lines


def _begins(lines: list[str], inside: bool) -> tuple[list[int], bool]:
    """Places of the lines that begin a record, if the first one stands inside a cell or not, and whether the next one does."""
    found = []
    for place, line in enumerate(lines):
        if not inside and line not in ("", "\r", BOM):
            found.append(place)
        inside ^= line.count('"') % 2 == 1
    return found, inside


def _cells(text: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def read_records(place: ExportRoot, most_chars: int = PART_CHARS) -> DataFrame:
    """``path, record, cells`` of every record of the CSV files below a root; record 0 is the header.

    The files are read twice: once to count quotes and records by part, once to parse.
    A record that reaches over the end of a part is put together from its pieces.
    """
    reader = place.spark.read.options(**place.options, lineSep="\n", recursiveFileLookup="true", pathGlobFilter="*.[cC][sS][vV]")
    lines = reader.text(place.paths).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")
    # This column escapes special characters, unlike the listing's; a plus sign stands for itself.
    listed = place.path_of(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))))

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, part, text in _in_parts(rows, most_chars):
            outside, turned = _begins(text, False)
            row = {"path": path, "start": start, "part": part, "turned": int(turned), "outside": len(outside), "inside": len(_begins(text, True)[0])}
            yield pa.RecordBatch.from_pylist([row])

    def text_parts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, part, text in _in_parts(rows, most_chars):
            yield pa.RecordBatch.from_pylist([{"path": path, "start": start, "part": part, "text": "\n".join(text)}])

    earlier = Window.partitionBy("path").orderBy("start", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.mapInArrow(count, "path string, start long, part long, turned long, outside long, inside long")
    counts = counts.withColumn("within", F.coalesce(F.sum("turned").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.when(F.col("within"), F.col("inside")).otherwise(F.col("outside"))
    places = counts.withColumn("begun", begun).select("path", "start", "part", "within", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("first"))

    schema = pa.schema([("path", pa.string()), ("record", pa.int64()), ("cells", pa.list_(pa.string())), ("start", pa.int64()), ("part", pa.int64()), ("piece", pa.string())])

    def parse(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in rows:
            for row in batch.to_pylist():
                text = row["text"].split("\n")
                begins, open_end = _begins(text, row["within"])
                whole = text[begins[0] : begins[-1] if open_end else None] if begins else []
                pieces = [(row["first"] - 1, text[: begins[0] if begins else None])] if row["within"] else []
                if open_end and begins:
                    pieces.append((row["first"] + len(begins) - 1, text[begins[-1] :]))
                key = {k: row[k] for k in ("path", "start", "part")}
                found = [{"path": row["path"], "record": row["first"] + i, "cells": r} for i, r in enumerate(_cells("\n".join(whole).removeprefix(BOM)))]
                found += [key | {"record": number, "piece": "\n".join(lines)} for number, lines in pieces]
                yield pa.RecordBatch.from_pylist(found, schema)

    kind = "path string, record long, cells array<string>, start long, part long, piece string"
    texts = lines.mapInArrow(text_parts, "path string, start long, part long, text string").join(places, ["path", "start", "part"])
    parsed = texts.withColumn("path", listed).mapInArrow(parse, kind)
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("start", "part", "piece"))), lambda p: p["piece"])
    broken = parsed.where("piece is not null").groupBy("path", "record").agg(F.array_join(pieces, "\n").alias("text"))

    def join_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in rows:
            cells = [_cells(t.removeprefix(BOM))[0] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("record"), pa.array(cells, pa.list_(pa.string()))], names=["path", "record", "cells"])

    return parsed.where("piece is null").select("path", "record", "cells").unionByName(broken.mapInArrow(join_up, "path string, record long, cells array<string>"))


def scan_export_root(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return ``(lines, files)`` for an export root (see the module docstring)."""
    place = ExportRoot(spark, root)
    listing, records = list_export_files(spark, place), read_records(place)
    headers = records.where("record = 0").select("path", F.col("cells").alias("header"))
    files = listing.join(headers, "path", "left").select("file_id", "folder", "file_name", "header", "size_bytes", "modified_at")
    # A mark may also stand within the quotes of the first name.
    names = F.transform("header", lambda name: F.regexp_replace(name, f"^{BOM}", ""))
    cells = {field: F.nullif(F.get("cells", F.array_position("names", name).cast("int") - 1), F.lit("")) for name, field in EXPORT_COLUMNS.items()}
    places = listing.select("path", "file_id", "folder", "file_name").join(headers.select("path", names.alias("names")), "path")
    found = {field: F.when(F.array_contains("names", name), cells[field]) for name, field in EXPORT_COLUMNS.items()}
    lines = records.where("record > 0").join(places, "path").select(
        "file_id", F.col("record").cast("int").alias("line_no"), "folder", "file_name", *[c.alias(f) for f, c in found.items()]
    )
    return lines, files


def read_series_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of the series' CSV files: ``series, file_name, position`` and the seven cells as text.

    A series is a folder directly under the root; files elsewhere are left out.
    Cells are those under the file's own header, null where it lacks a column.
    """
    lines, _ = scan_export_root(spark, root)
    of_series = lines.where((F.col("folder") != "") & ~F.col("folder").contains("/"))
    return of_series.select(F.col("folder").alias("series"), "file_name", F.col("line_no").alias("position"), *LINE_FIELDS)
