"""The saved table of the streaming ingest through compactions, stops and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, data_dir
from tidemark.operators.exports import clean_exports
from tidemark.sources.tables import read_saved, read_table, saved_versions
from tidemark.streaming import ingest


@pytest.fixture(scope="module")
def landed(spark):
    lines = read_table(spark, data_dir("sf0.001"), "quote_lines").drop("folder", "file_name")
    files = read_table(spark, data_dir("sf0.001"), "export_files").select("file_id", "folder", "file_name", "header", "modified_at")
    return lines.join(files, "file_id", "right").withColumn("part", F.pmod(F.hash("file_id"), F.lit(5))).cache()


def rows_of(df):
    return df.columns, df.collect()


def test_table_holds_one_row_per_key_after_each_compaction(spark, landed, tmp_path, monkeypatch):
    table = str(tmp_path)
    for number in range(4):
        ingest.add_batch(landed.where(F.col("part") == number).drop("part"), number, table, compact_every=2)
        if number % 2:
            saved = read_saved(spark, f"{table}/table")
            assert saved.count() == saved.select("series", "trade_date").distinct().count() > 0
            assert saved.agg(F.max("batch")).first()[0] == number

    # A stop while the next version is written loses nothing: the batch is added and compacted again.
    last = landed.where(F.col("part") == 4).drop("part")
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(ingest, "save_table", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        ingest.add_batch(last, 4, table, compact_every=5)
    before = rows_of(ingest.read_ingested(spark, table))
    ingest.add_batch(last, 4, table, compact_every=5)
    lines, files = (read_table(spark, data_dir("sf0.001"), t) for t in ("quote_lines", "export_files"))
    want = clean_exports(lines, files, keep_change=False)
    for columns, rows in (before, rows_of(ingest.read_ingested(spark, table))):
        assert columns == want.columns
        assert_same_rows(columns, rows, want.collect(), ["series", "trade_date"])

    # Neither a replayed batch nor another compaction changes anything.
    versions = saved_versions(spark, f"{table}/table")
    ingest.add_batch(landed.where(F.col("part") == 0).drop("part"), 0, table, compact_every=9)
    ingest.compact_ingested(spark, table)
    assert saved_versions(spark, f"{table}/table") == versions
    assert_same_rows(want.columns, ingest.read_ingested(spark, table).collect(), want.collect(), ["series", "trade_date"])


def test_compactions_write_each_batch_a_few_times():
    for every in (1, 3, 16):
        for batches in (every, 10 * every, 60 * every):
            covered = [n + 1 for n in range(batches) if ingest.compacts_after(n, every)]
            assert covered[0] == every and 2 * covered[-1] > batches
            assert sum(covered) <= 2 * batches
    # A log that has grown for long is still compacted at regular times.
    late = [n for n in range(10_000, 20_000) if ingest.compacts_after(n, 2)]
    assert {b - a for a, b in zip(late, late[1:])} == {2 * ingest.MOST_TURNS}
