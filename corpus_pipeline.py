"""From raw documents to packed training sequences.

The stages, in order: drop texts of no language, keep one document of each group
of near copies, remove passages that earlier documents hold, and pack the tokens
of what is left. Each stage takes (spark, docs, folder) and works on all that the
one before it kept; the result is written as Parquet and read again, so a lost
executor never sends the work back past a stage.

All stages but the last return the columns of documents; any others are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import language, packing, repeats, simhash
from slotwise.llm.queries import tokenizer_file
from slotwise.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
CAPACITY = 2048


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language: those that are null or hold no letter go.

    The model learns from the documents' own non-null `lang`; without any label it
    knows no language, and every document with a letter stays.
    """
    docs = docs.select(COLUMNS)
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.predict_language(docs, model).filter(F.col("lang_pred") != language.UNKNOWN).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Every group keeps one row, also where a doc_id is repeated or missing; one
    without a doc_id only stays if no group member has one.
    """
    # What a group is named by and its members are told apart by; only exact copies of a whole row share it.
    row = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*COLUMNS))
    docs = docs.select(COLUMNS).withColumn("_row", row)
    first = simhash.near_duplicates(docs, key="_row").select(F.col("component_id").alias("_row")).distinct()
    return docs.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 13 words or more that a document with a smaller doc_id holds too.

    Texts that lose nothing stay as they are; a document that loses every word goes.
    """
    found = repeats.remove_repeats(docs.select(COLUMNS)).filter("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids in pieces, each with its place in a training sequence."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), CAPACITY)
    return packing.pack(pieces, CAPACITY)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
