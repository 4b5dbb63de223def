"""The operators applied to whole tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_texts, token_digests
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.language import identify_languages, is_held_out, train_language_model
from tidemark.llm.licenses import license_summary, scan_licenses
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import judge_quality, some_labels, train_quality_model
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.top_k import top_inner_products


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(encode_texts(documents, word_tokenizer(), decoded="text").withColumnRenamed("text", "decoded"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stands for each text, up to white space."""
    return exact_duplicates(table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times all documents takes of each, with sources weighing 5, 2, 1 in turn."""
    return mix_sources(table(spark, folder, "documents"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (3-word shingles) of every document and its group at 3 bits or fewer."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(is_held_out(documents["doc_id"]), F.lit(False))
    model = train_language_model(documents.filter(~held_out))
    found = identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """What every document says about licences."""
    return license_summary(scan_licenses(table(spark, folder, "documents").select("doc_id", "text")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth vector."""
    vectors = table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors["vec_id"] % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    found = extract_main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = remove_repeats(table(spark, folder, "documents"), length=200)
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
    return found.select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document, by fixed rules and by trees learned from the labelled ones."""
    documents, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    sample = some_labels(labels.select("doc_id", "quality").filter("quality is not null"), most_rows=20_000)
    model = train_quality_model(documents.join(F.broadcast(sample), "doc_id"))
    return judge_quality(documents, model)
