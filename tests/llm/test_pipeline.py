"""The corpus pipeline stage by stage and as a whole, on a few made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from slotwise.llm import packing
from slotwise.llm.queries import tokenizer_file
from slotwise.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et magna".split()


def _prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: a text of no language, near copies, a repeated row, a shared passage, and one that is all passage."""
    passage = _prose(1, 70)
    texts = {
        1: _prose(2, 60) + "\n" + passage,
        2: passage + " " + _prose(3, 90),
        3: _prose(4, 200),
        4: _prose(4, 200).upper(),
        5: "12 34 !",
        6: None,
        7: passage,
        8: "short",
    }
    found = [(i, text, "la" if i < 4 else None, "made up", 0) for i, text in texts.items()]
    return [*found, found[2]]


def test_repeated_passages_go_from_later_documents(spark, rows):
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert set(kept) == {1, 2, 3, 4, 5, 6, 8}  # 7 loses every word
    texts = {row[0]: row[1] for row in rows}
    assert {i: r.text for i, r in kept.items() if i != 2} == {i: texts[i] for i in kept if i != 2}
    assert kept[2].text == _prose(3, 90) and kept[2].n_chars == len(kept[2].text)


def test_packing_holds_every_token(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    packed = corpus_pipeline.pack_tokens(spark, docs, "").collect()
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), corpus_pipeline.CAPACITY).collect()
    assert sorted(bytes(r.ids) for r in packed) == sorted(bytes(r.ids) for r in pieces)
    total = sum(r.length for r in packed)
    assert len({r.sequence_id for r in packed}) == -(-total // corpus_pipeline.CAPACITY)


def test_whole_run(spark, rows):
    folder = scratch_path(spark, "corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {1, 2, 3, 8}
    assert packed.count() == 4
    empty = scratch_path(spark, "corpus")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
