"""Cleaning of raw CSV export lines into daily bars.

Inputs are two tables in the shape the export reader produces
(:mod:`tidemark.sources.exports`):

* *lines*: one row per data line, ``file_id, line_no, folder, file_name,
  trade_date, price, open, high, low, volume, change_pct``, all text;
* *files*: one row per file under the export root, ``file_id, folder,
  file_name, header, size_bytes, modified_at``.

A file is read when its folder is a single non-empty path segment and its name
ends in ``.csv`` in any letter case; the folder is the series name. Repeated
deliveries of a line (same ``file_id`` and ``line_no``) count once.

For each series and parsed date the first line wins whole: first by file name
in code-point order, then by line number. Both are packed into one integer, the
line's place, and measures are parsed before lines are compared. So the winner
comes from a hash aggregation over numbers alone, which Spark combines map-side: no
text is sorted, and a series or date holding a large share of the lines never
lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_formatted_number, parse_mdy_date

MEASURE_FIELDS = ("price", "open", "high", "low", "volume")
SOURCE_FIELDS = ("source_file_name", "source_line_no", "source_file_id")
BOM = "\ufeff"
DATE_HEADER = "Date"
CHANGE_HEADER = "Change %"
VOLUME_HEADER = "Vol."
#: Bits of a line's place that hold its number; the order of its file is above them.
LINE_BITS = 40


def read_files(files: DataFrame) -> DataFrame:
    """Files the folder loader reads: ``file_id, series, file_name, file_order, header, modified_at``.

    ``file_order`` is the 1-based rank of the file name within its series in
    code-point order; ``header`` has one leading byte-order mark removed.
    """
    chosen = files.where(
        (F.col("folder") != "") & ~F.col("folder").contains("/") & F.lower(F.col("file_name")).endswith(".csv")
    )
    first = F.element_at(F.col("header"), 1)
    clean_first = F.when(first.startswith(BOM), F.substring(first, 2, 1 << 30)).otherwise(first)
    header = F.when(
        F.col("header").isNotNull() & (F.size("header") > 0),
        F.concat(F.array(clean_first), F.slice(F.col("header"), 2, 1 << 30)),
    ).otherwise(F.col("header"))
    order = Window.partitionBy("folder").orderBy(F.col("file_name"), F.col("file_id"))
    return chosen.select(
        F.col("file_id"),
        F.col("folder").alias("series"),
        F.col("file_name"),
        F.row_number().over(order).cast("int").alias("file_order"),
        header.alias("header"),
        F.col("modified_at"),
    )


def header_check(read: DataFrame) -> DataFrame:
    """Per series: file and distinct-header counts, Date and Change % presence, and a status.

    Distinct headers are counted among the known (non-null) ones.
    ``status`` is ``mixed_headers`` when the files' headers differ, else
    ``no_date`` when a header lacks ``Date``, else ``ok``. ``has_volume`` tells
    whether every header holds ``Vol.``.
    """
    return read.groupBy("series").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct(F.col("header")).alias("n_headers"),
        F.coalesce(F.min(F.array_contains(F.col("header"), DATE_HEADER)), F.lit(False)).alias("has_date"),
        F.coalesce(F.min(F.array_contains(F.col("header"), CHANGE_HEADER)), F.lit(False)).alias("has_change"),
        F.coalesce(F.min(F.array_contains(F.col("header"), VOLUME_HEADER)), F.lit(False)).alias("has_volume"),
    ).withColumn(
        "status",
        F.when(F.col("n_headers") > 1, F.lit("mixed_headers"))
        .when(~F.col("has_date"), F.lit("no_date"))
        .otherwise(F.lit("ok")),
    )


def attach_lines(lines: DataFrame, read: DataFrame) -> DataFrame:
    """Lines of files the loader reads, with their series, parsed date and ``__place``, which orders a series' lines.

    The file table has one row per file (far fewer than lines), so the runtime
    planner broadcasts it and the join does not move the lines.
    """
    files = read.select("file_id", "series", F.shiftleft(F.col("file_order").cast("bigint"), LINE_BITS).alias("__file_place"))
    joined = lines.join(files, on="file_id", how="inner").withColumn("__place", F.col("__file_place") + F.col("line_no"))
    return joined.drop("__file_place").withColumn("parsed_date", parse_mdy_date(F.col("trade_date")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``; repeated deliveries are exact copies."""
    return lines.dropDuplicates(["file_id", "line_no"])


def first_wins(attached: DataFrame, measures: Sequence[str] = (), count_candidates: bool = False) -> DataFrame:
    """The winning line per series and parsed date (null date is one key).

    Returns ``series, parsed_date, file_id, line_no``, the winner's ``measures`` as
    doubles and, with ``count_candidates``, ``n_candidates``: distinct lines sharing the key.
    """
    rows = attached.select(
        "series", "parsed_date", "__place", "file_id", "line_no", *[parse_formatted_number(F.col(m)).alias(m) for m in measures]
    )
    aggs = [F.min_by(c, "__place").alias(c) for c in ("file_id", "line_no", *measures)]
    if count_candidates:
        aggs.append(F.count_distinct("__place").alias("n_candidates"))
    return rows.groupBy("series", "parsed_date").agg(*aggs)


def with_source(winners: DataFrame, read: DataFrame) -> DataFrame:
    """Name the winning line's origin: ``source_file_name, source_line_no, source_file_id``."""
    named = winners.withColumnsRenamed({"file_id": "source_file_id", "line_no": "source_line_no"})
    return named.join(read.select(F.col("file_id").alias("source_file_id"), F.col("file_name").alias("source_file_name")), "source_file_id")


def clean_measures(winners: DataFrame, checks: DataFrame) -> DataFrame:
    """Winning lines of series with consistent headers; columns that a series' headers lack are null."""
    good = checks.where(F.col("status") == "ok").select("series", "has_volume", "has_change")
    present = {"volume": F.when(F.col("has_volume"), F.col("volume"))}
    if "change_pct" in winners.columns:
        present["change_pct"] = F.when(F.col("has_change"), F.col("change_pct"))
    kept = winners.join(good, on="series", how="inner").withColumns(present)
    return kept.withColumnRenamed("parsed_date", "trade_date")


def clean_exports(lines: DataFrame, files: DataFrame, keep_change: bool = True) -> DataFrame:
    """Cleaned daily rows, one per series and parsed date (null date included).

    Series whose CSV headers disagree, or lack ``Date``, give no rows; series
    without ``Vol.`` have null volume.
    """
    read = read_files(files)
    checks = header_check(read)
    measures = [*MEASURE_FIELDS, *(["change_pct"] if keep_change else [])]
    return clean_measures(first_wins(attach_lines(lines, read), measures), checks).select("series", "trade_date", *measures)


def clean_exports_with_source(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Cleaned rows plus the winning line's ``source_file_name, source_line_no, source_file_id``.

    This is the form kept by incremental and merging ingest, which must know
    whether a newly arrived line beats the saved one.
    """
    read = read_files(files)
    checks = header_check(read)
    winners = with_source(first_wins(attach_lines(lines, read), MEASURE_FIELDS), read)
    return clean_measures(winners, checks).select("series", "trade_date", *MEASURE_FIELDS, *SOURCE_FIELDS)


def quality_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per series with lines: files, lines, unreadable dates, repeated-date lines, null and junk prices, date range."""
    read = read_files(files)
    attached = distinct_lines(attach_lines(lines, read))
    price = F.col("price")
    return attached.groupBy("series").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("parsed_date").isNull(), 1)).alias("bad_dates"),
        (F.count("parsed_date") - F.count_distinct("parsed_date")).alias("dup_date_lines"),
        F.count(F.when(price.isNull(), 1)).alias("null_prices"),
        F.count(F.when(price.isNotNull() & parse_formatted_number(price).isNull(), 1)).alias("bad_prices"),
        F.min("parsed_date").alias("first_date"),
        F.max("parsed_date").alias("last_date"),
    )


def conflicting_dates(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Series dates exported with two or more distinct raw versions, and the winning line."""
    read = read_files(files)
    attached = attach_lines(lines, read).where(F.col("parsed_date").isNotNull())
    version = F.struct(*[F.col(m) for m in MEASURE_FIELDS])
    grouped = attached.groupBy("series", "parsed_date").agg(
        F.count_distinct("__place").alias("n_lines"),
        F.count_distinct(version).alias("n_versions"),
        F.min(F.struct("__place", "file_id", "line_no", "price")).alias("w"),
    )
    return grouped.where(F.col("n_versions") >= 2).select(
        F.col("series"),
        F.col("parsed_date").alias("trade_date"),
        F.col("n_lines"),
        F.col("n_versions"),
        F.col("w.file_id").alias("winner_file_id"),
        F.col("w.line_no").alias("winner_line_no"),
        F.col("w.price").alias("winner_price"),
    )


def merge_cleaned(saved: DataFrame, incoming: DataFrame, checks: DataFrame) -> DataFrame:
    """Upsert cleaned rows (both with source columns) on ``(series, trade_date)``.

    A saved row is replaced only when the incoming winner comes first in
    (file name, line number) order; unseen keys are inserted; nothing else
    changes. Series whose headers, over all files, are not consistent are
    dropped. Adds ``action``: ``inserted``, ``replaced`` or ``kept``.
    """
    s = saved.alias("s")
    n = incoming.alias("n")
    key = (F.col("s.series") == F.col("n.series")) & F.col("s.trade_date").eqNullSafe(F.col("n.trade_date"))
    joined = s.join(n, key, "full_outer")
    s_rank = F.struct(F.col("s.source_file_name"), F.col("s.source_line_no"))
    n_rank = F.struct(F.col("n.source_file_name"), F.col("n.source_line_no"))
    saved_missing = F.col("s.series").isNull()
    new_missing = F.col("n.series").isNull()
    take_new = saved_missing | (~new_missing & (n_rank < s_rank))
    action = (
        F.when(saved_missing, F.lit("inserted"))
        .when(~new_missing & (n_rank < s_rank), F.lit("replaced"))
        .otherwise(F.lit("kept"))
    )
    fields = ["series", "trade_date", *MEASURE_FIELDS, *SOURCE_FIELDS]
    merged = joined.select(
        *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in fields],
        action.alias("action"),
    )
    good = checks.where(F.col("status") == "ok").select("series")
    return merged.join(good, on="series", how="left_semi")
