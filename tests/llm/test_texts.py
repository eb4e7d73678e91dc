"""Text operators against brute force, reference libraries and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slotwise.llm import bpe, language, packing, repeats, simhash
from slotwise.llm.queries import tokenizer_file

DOCS = "doc_id long, text string"
WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et magna".split()


def _prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: copies, a shared passage, nulls, empty and very long texts, odd white space and repeated rows."""
    shared = _prose(1, 40)
    return [
        (1, _prose(2, 60) + " " + shared),
        (2, shared + "\n" + _prose(3, 80)),
        (3, _prose(2, 60) + "\t" + shared),
        (4, None),
        (5, ""),
        (6, "one two"),
        (7, "naïve café ÀÉ   \x1c 'tis we'll 12345  \r\n!!… 😀" * 3),
        (8, _prose(4, 30_000)),
        (8, _prose(4, 30_000)),
        (9, "x" * 5_000),
        (10, "H\u0331 J\u030c. T\u0308 W\u030a, Y\u030a ABC. Abc"),
        (None, shared),
    ]


def test_bpe_equals_the_library_and_decodes(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {token: i for i, token in enumerate(bpe.read_ranks(lines))}
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame(texts, DOCS)
    rows = bpe.decode_ids(bpe.encode_texts(df, path), path).collect()
    assert len(rows) == len(texts)
    assert rows == bpe.encode_and_decode(df, path).collect()
    for row in rows:
        assert row.ids == own.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def test_fingerprint_is_the_majority_of_shingle_bits():
    from xxhash import xxh64_intdigest

    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e f")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) >= 2)
    assert simhash.fingerprint("A b\nC  d e f", 4) % (1 << 64) == expected
    assert simhash.fingerprint(" \n", 4) == 0
    assert simhash.fingerprint("One two", 4) % (1 << 64) == xxh64_intdigest(b"one two", 42)


@pytest.mark.parametrize("chunk", [8, 4_096])
def test_near_fingerprints_link_what_brute_force_links(spark, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    rnd = random.Random(5)
    prints = {0}
    for _ in range(40):
        start = rnd.getrandbits(64)
        for _ in range(6):
            prints.add(start)
            for bit in rnd.sample(range(64), rnd.randint(1, 5)):
                start ^= 1 << bit
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                group[max(top(a), top(b))] = min(top(a), top(b))
    nodes = spark.createDataFrame([(p, p) for p in prints], "node long, first long")
    found = simhash.smallest_member(nodes, simhash.near_fingerprints(nodes.select("node"), 4)).collect()
    assert {r.node: r.component_id for r in found} == {p: top(p) for p in prints}


def test_near_duplicates_of_odd_rows(spark, texts):
    rows = simhash.near_duplicates(spark.createDataFrame(texts, DOCS)).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(texts)
    assert groups[3] == 1 and groups[5] == groups[4] == 4 and groups[8] == 8 and groups[None] is None
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("bucket_bytes", [2_000, 16_000_000])
def test_repeats_equal_brute_force(spark, texts, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeats, "BYTES_PER_BUCKET", bucket_bytes)
    first: dict[tuple, int] = {}
    words = {i: (t or "").encode().split() for i, t in texts}
    for i in sorted(k for k in words if k is not None):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at : at + 13]), i)
    got = repeats.remove_repeats(spark.createDataFrame(texts, DOCS).repartition(3)).collect()
    assert len(got) == len(texts)
    for row in got:
        own, gone = words[row.doc_id], set()
        for at in range(len(own) - 12 if row.doc_id is not None else 0):
            if first[tuple(own[at : at + 13])] < row.doc_id:
                gone.update(range(at, at + 13))
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept.encode() == b" ".join(w for at, w in enumerate(own) if at not in gone)
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_plan_fills_sequences_without_gaps():
    rnd = random.Random(3)
    for capacity in [1, 7, 20, 100] * 20:
        counts = {rnd.randint(1, capacity): rnd.randint(1, 40) for _ in range(12)}
        slots = packing.plan_sequences(dict(counts), capacity)
        content: dict[int, list] = {}
        for length, n in counts.items():
            own = sorted(s for s in slots if s.length == length)
            for piece in range(n):
                slot = [s for s in own if s.first <= piece][-1]
                row, column = divmod(piece - slot.first, slot.each)
                content.setdefault(slot.sequence + row, []).append((slot.offset + column * length, length))
        for pieces in content.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity


def _fewest(lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()) -> int:
    """The fewest sequences that hold all pieces, by trying every place for each."""
    if not lengths:
        return len(rooms)
    length, rest = lengths[0], lengths[1:]
    tries = [_fewest(rest, capacity, tuple(sorted((*rooms, capacity - length))))]
    for room in {r for r in rooms if r >= length}:
        left = list(rooms)
        left.remove(room)
        tries.append(_fewest(rest, capacity, tuple(sorted((*left, room - length)))))
    return min(tries)


def test_plan_needs_hardly_more_sequences_than_the_fewest_possible():
    rnd = random.Random(11)
    used = fewest = 0
    for _ in range(150):
        lengths = sorted((rnd.randint(1, 20) for _ in range(7)), reverse=True)
        placed = packing.plan_sequences(dict(Counter(lengths)), 20)
        sequences = set()
        for length, n in Counter(lengths).items():
            own = sorted(s for s in placed if s.length == length)
            for piece in range(n):
                slot = [s for s in own if s.first <= piece][-1]
                sequences.add(slot.sequence + (piece - slot.first) // slot.each)
        best = _fewest(tuple(lengths), 20)
        assert best <= len(sequences) <= best + 1
        used, fewest = used + len(sequences), fewest + best
    assert used <= 1.02 * fewest


def test_packed_pieces_hold_the_tokenizer_ids(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_file("word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    df = spark.createDataFrame(texts, DOCS)
    rows = packing.pack(packing.token_pieces(df, path, 256), 256).collect()
    expected = []
    for i, text in texts:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(i or -1, at // 256, at, b"".join(x.to_bytes(4, "little") for x in ids[at : at + 256])) for at in range(0, len(ids), 256)]
    assert sorted((r.doc_id or -1, r.piece, r.start, bytes(r.ids)) for r in rows) == sorted(expected)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert packing.pack(packing.token_pieces(df.limit(0), path, 256), 256).count() == 0


def test_words_are_encoded_once_whatever_their_case_and_last_signs(monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    asked = []

    def encode(words: list[str]) -> list[list[int]]:
        asked.extend(words)
        return [tokenizer.encode(word, add_special_tokens=False).ids for word in words]

    monkeypatch.setattr(packing, "TEXT_AT_ONCE", 40)
    # Made up for this test: letters, marks and signs that must stay together where the tokenizer joins them.
    texts = ["Shelf? shelf!! SHELF", "shelf, (shelf) shelf... it's", "", "I\u0300. İ. é!… 3.", "shelf; " * 30]
    word_ids = packing.WordIds(encode)
    ids = [found.tolist() for some in packing.text_groups(pa.array(texts)) for found in word_ids(some)]
    assert ids == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert asked.count("shelf") == 1 and not {"shelf?", "shelf!!", "shelf;"}.intersection(asked)


def _documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, None, None, 0) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_one_document_of_each_group_stays_without_ids(spark):
    a, b, c = (_prose(seed, 50) for seed in (21, 22, 23))
    docs = _documents(spark, [(None, a), (None, a.upper()), (None, b), (7, b.upper()), (9, b), (7, c), (8, c.upper())])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(0, a), (7, b), (7, c)])


def test_texts_without_letters_go_without_labels_too(spark):
    docs = _documents(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "a"), (5, "1\n\u00e9")])
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {4, 5}


def test_languages_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", language.fold_of(F.col("doc_id")) == 0)
    model = language.fit_languages(docs.filter("NOT held_out"))
    found = language.predict_language(docs.filter("held_out AND lang IS NOT NULL"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "a")], DOCS)
    rows = {r.doc_id: r for r in language.predict_language(odd, model).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[4].lang_pred in model.languages
    nothing = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_language(odd, nothing).collect()} == {"und"}
