"""Exact duplicates by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import SPACES, text_column


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when identical after each run of ASCII white space became one
    space; null counts as empty. Returns the key, ``keep_id`` (smallest key of the
    equal texts), ``group_size``, ``kept`` and ``text_sha256``. A null key counts as a row
    but stands for a text only where all its keys are null; rows that repeat the
    standing key and text are all kept.

    Rows are grouped by a 128-bit hash of the text and by the text itself, so two
    texts that share a hash stay apart. The grouping is combined before the
    shuffle: of a text with any number of copies, each task sends one row. The
    rows then find their group through the digests alone, a join that adaptive
    execution splits where one text holds many of the rows.
    """
    normal = F.regexp_replace(text_column(df, text), SPACES, " ")
    rows = df.select(df[key].alias("_key"), normal.alias("_text")).select(
        "_key", "_text", F.md5("_text").alias("_hash"), F.coalesce(F.sha2("_text", 256), F.lit("")).alias("_digest")
    )
    groups = rows.groupBy("_hash", "_digest", "_text").agg(F.min("_key").alias("keep_id"), F.count("*").alias("group_size"))
    return (
        rows.select("_key", "_hash", "_digest")
        .join(groups.drop("_text"), ["_hash", "_digest"])
        .select(
            F.col("_key").alias(key),
            "keep_id",
            "group_size",
            F.col("_key").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("_digest").alias("text_sha256"),
        )
    )
