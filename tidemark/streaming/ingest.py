"""Incremental ingest of export lines with Structured Streaming.

Export lines land in a folder as Parquet files, each row one data line with
its file's metadata (``file_id, line_no, folder, file_name, header,
modified_at`` and the text cells). A streaming query reads the folder and,
for each micro-batch, keeps the saved cleaned table current:

* the winners of the batch (first line by file name, then line number, per
  series and parsed date) are added to a log, in a folder named by the batch;
* the headers of its files are added to a header log. A file without data lines
  lands as one row without a line number, so its header counts too;
* after a few batches, and then each time their number has doubled, the log is compacted: the
  first of all winners per series and date become the next version of the saved table, which
  notes the last batch it covers.

Nothing saved is ever rewritten. Reading takes the latest version of the table and the
winners of later batches, so a file that arrives late but sorts first still wins, and
leaves out series whose headers disagree or lack ``Date``. A version counts once it is
complete, and all steps ignore repeats, so a batch or compaction that is stopped at any
point and done again, or a line delivered twice, changes nothing. A table belongs to one
checkpoint, whose batch numbers its log uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import exports as ex
from tidemark.sources.tables import read_saved, save_table, saved_versions

LANDED_SCHEMA = (
    "file_id bigint, line_no int, folder string, file_name string, header array<string>, "
    "modified_at timestamp_ntz, trade_date string, price string, open string, high string, "
    "low string, volume string, change_pct string"
)
LOG_SCHEMA = (
    "trade_date date, price double, open double, high double, low double, volume double, "
    "source_file_name string, source_line_no int, source_file_id bigint, series string, batch bigint"
)
SOURCE = list(ex.SOURCE_FIELDS)
COMPACT_EVERY = 16
MOST_TURNS = 64
HEADER_SCHEMA = "series string, file_id bigint, header array<string>"
MEASURES = list(ex.MEASURE_FIELDS)


def _paths(table_path: str) -> tuple[str, str, str]:
    return tuple(os.path.join(table_path, part) for part in ("rows", "headers", "table"))


def _first_lines(spark: SparkSession, table_path: str) -> tuple[DataFrame, int, int]:
    """The first line of each series and date so far, the last batch that the table covers, and the last in the log."""
    log_path, _, saved_path = _paths(table_path)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    last = log.agg(F.max("batch")).first()[0]
    if not any(saved_versions(spark, saved_path).values()):
        return _winners(log), -1, -1 if last is None else last
    saved = read_saved(spark, saved_path)
    covered = saved.agg(F.max("batch")).first()[0]
    covered = -1 if covered is None else covered
    if last is None or last <= covered:
        return saved, covered, covered
    return _winners(saved.unionByName(log.where(F.col("batch") > covered))), covered, last


def _winners(rows: DataFrame) -> DataFrame:
    rank = F.struct(*SOURCE, *MEASURES)
    # Each batch has a key once, so there is nothing to combine, only to sort, before the rows are dealt out.
    return rows.repartition("series", "trade_date").groupBy("series", "trade_date").agg(F.min(rank).alias("w"), F.max("batch").alias("batch")).select("series", "trade_date", "w.*", "batch")


def compacts_after(number: int, every: int) -> bool:
    """Whether the log is compacted after a batch: ``every`` batches from the start, then each time their number has doubled.

    So all compactions together write a few times the table, however many batches come. The
    log in between stops growing at ``MOST_TURNS`` times ``every`` batches.
    """
    turns, rest = divmod(number + 1, every)
    return rest == 0 and turns % min(1 << (turns.bit_length() - 1), MOST_TURNS) == 0


def compact_ingested(spark: SparkSession, table_path: str) -> None:
    """Save the next version of the table, with one row per series and date, if batches came since the last one."""
    rows, covered, last = _first_lines(spark, table_path)
    if last > covered:
        save_table(rows.withColumn("batch", F.lit(last).cast("bigint")), _paths(table_path)[2])


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The saved cleaned table: ``series, trade_date, price, open, high, low, volume``.

    Series whose logged headers disagree or lack ``Date`` are left out; series
    without ``Vol.`` have null volume.
    """
    headers_path = _paths(table_path)[1]
    rows, _, _ = _first_lines(spark, table_path)
    headers = spark.read.schema(HEADER_SCHEMA).parquet(headers_path)
    files = headers.select(F.col("file_id"), F.col("series"), F.col("header"))
    checks = ex.header_check(files.dropDuplicates(["file_id"]))
    good = checks.where(F.col("status") == "ok").select("series", "has_volume")
    joined = rows.join(good, on="series", how="inner")
    return joined.select(
        "series",
        "trade_date",
        *[F.col(m) for m in MEASURES[:-1]],
        F.when(F.col("has_volume"), F.col("volume")).alias("volume"),
    )


def add_batch(batch: DataFrame, number: int, table_path: str, compact_every: int = COMPACT_EVERY) -> None:
    """Add one batch of landed lines to the saved table; adding it again changes nothing."""
    log_path, headers_path, _ = _paths(table_path)
    files = (
        batch.select("file_id", "folder", "file_name", "header", "modified_at").dropDuplicates(["file_id"])
    )
    # Kept, as finding the files reads all lines; the joins then know that the table is small and move no lines.
    read = ex.read_files(files).persist()
    try:
        read.select("series", "file_id", "header").write.mode("append").parquet(headers_path)
        lines = ex.attach_lines(batch.where("line_no is not null").drop("header", "modified_at"), read)
        incoming = ex.with_source(ex.first_wins(lines, MEASURES), read).select(
            F.col("parsed_date").alias("trade_date"), *MEASURES, *SOURCE, "series"
        )
        incoming.write.mode("append").parquet(f"{log_path}/batch={number}")
    finally:
        read.unpersist()
    if compacts_after(number, compact_every):
        compact_ingested(batch.sparkSession, table_path)


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the streaming ingest of ``landing_dir`` into ``table_path``.

    With ``available_now`` the query processes everything that has landed and
    stops; otherwise it keeps running and picks up new files as they land.
    Progress is kept in ``checkpoint_path``.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda batch, number: add_batch(batch, number, table_path, compact_every))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
