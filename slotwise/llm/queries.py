"""The corpus operators applied to the tables of a folder: documents, pages and embeddings.

Each function takes (spark, folder) and returns one row per row of its table,
with digests in place of long texts and id lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import (
    bpe,
    divergence,
    language,
    nearest,
    ngrams,
    packing,
    page_text,
    repeats,
    resampling,
    similar_vectors,
    simhash,
    url_rules,
    warc,
)
from slotwise.session import scratch_path

URL_RULES = [
    url_rules.Rule("net", "/", "block"),
    url_rules.Rule("example.net", "/en/", "allow"),
    url_rules.Rule("example.com", "/de/", "block"),
    url_rules.Rule("org", "/fr/", "allow"),
]


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its url."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids, and of the bytes they decode to."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(documents, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from a newly written, deduplicated web archive."""
    path = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    read = warc.read_archive(spark, path, with_payload=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that a fifth of the documents had no part in."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", language.fold_of(F.col("doc_id")) == 0)
    model = language.fit_languages(documents.filter("NOT held_out"))
    return language.predict_language(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to passages of earlier documents, and a digest of the rest."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str, capacity: int = 2048) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most `capacity` tokens."""
    documents = _table(spark, folder, "documents")
    pieces = packing.token_pieces(documents, tokenizer_file("word_bpe_49k.json"), capacity)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """How many close neighbours every embedding has, its group, and whether it stands for the group."""
    return similar_vectors.similar_vectors(_table(spark, folder, "embeddings"), 0.9)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.extract_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The weight of every document for a draw of five in a hundred that resemble the benchmark's texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is by a language model that a tenth of the documents had no part in."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", language.fold_of(F.col("doc_id"), 10) == 0)
    model = ngrams.fit_ngrams(documents.filter("NOT held_out"), scratch_path(spark, "ngrams"))
    scored = ngrams.score_texts(documents, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each source apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
