"""From raw documents to a mixed, encoded training corpus, one written stage after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_texts
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.language import identify_languages, is_held_out, train_language_model
from tidemark.llm.mixing import mixed_passages
from tidemark.llm.queries import word_tokenizer
from tidemark.llm.simhash import near_duplicates
from tidemark.session import cut_lineage, ensure_checkpoint_dir

#: Column that tells rows apart between the stages, as documents may share an id or have none.
ROW = "corpus_row"


def with_rows(docs: DataFrame) -> DataFrame:
    """The documents with a written number for each row; those of an earlier stage have one."""
    return docs if ROW in docs.columns else cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()))


def with_keys(docs: DataFrame) -> DataFrame:
    """The text of each row with a key of its own, ordered by document id (none comes last) and row."""
    return docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("key"), "text")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no letter, and label those that had no label.

    A label that a document came with is kept. Where no label is there to learn
    from, the others are labelled as undetermined.
    """
    held_out = F.coalesce(is_held_out(docs["doc_id"]), F.lit(False))
    found = identify_languages(docs, train_language_model(docs.filter(~held_out)), lang="found_lang", score="found_score")
    known = found.filter("found_score > 0")
    labelled = known.withColumn("lang", F.coalesce("lang", "found_lang")).drop("found_lang", "found_score")
    return labelled.withColumn(ROW, F.monotonically_increasing_id())


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    docs = with_rows(docs)
    kept = exact_duplicates(with_keys(docs), key="key").filter("kept").select(f"key.{ROW}")
    return docs.join(kept, ROW, "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    docs = with_rows(docs)
    kept = near_duplicates(with_keys(docs), key="key", shingle_words=3, max_distance=3).filter("key = component_id")
    return docs.join(kept.select(f"key.{ROW}"), ROW, "left_semi")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that each source's words come near its target.

    The mix takes whole documents but for one at the end of each source's last
    pass, which is rounded to the nearer number of copies. Each copy stands where
    the mix has its first word (columns ``slot`` and ``offset``, which replace any of that name): the result is written in the order of ``slot`` and
    ``offset``, so every stretch of it is close to the target weights.
    """
    docs = with_rows(docs)
    begins = F.when(F.col("first") == 0, F.struct("slot", "offset"))
    taken = mixed_passages(docs, row=ROW).groupBy(F.col("row").alias(ROW)).agg(
        F.round(F.sum(F.col("last") - F.col("first")) / F.first("size")).cast("int").alias("copies"), F.sort_array(F.collect_list(begins)).alias("begins")
    )
    copies = taken.select(ROW, F.explode(F.slice("begins", F.lit(1), F.col("copies"))).alias("at")).select(ROW, "at.*")
    return docs.drop("slot", "offset").join(copies, ROW).drop(ROW).orderBy("slot", "offset")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with their token ids, ready for training in the order of ``slot`` and ``offset``."""
    texts = docs.select("doc_id", "lang", "source", "slot", "offset", "text")
    encoded = encode_texts(texts, word_tokenizer(), ids="text", decoded=None).withColumnRenamed("text", "ids")
    return encoded.select("doc_id", "lang", "source", "slot", "offset", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_identified),
    ("exact copies", keep_first_copies),
    ("near copies", keep_one_of_near_copies),
    ("mix", mix_by_source),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage's result is written to a new folder beside the session's shared
    checkpoints and read again, so a lost executor repeats one stage at most.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
