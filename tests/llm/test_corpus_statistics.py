"""Resampling and source divergence against plain Python versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from slotwise.llm import divergence, resampling
from slotwise.llm.words import find_words, slices

DOCS = "doc_id long, text string, lang string, source string, key long, term string, n long"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents of three languages and a few sources; one source holds most of them."""
    rnd = random.Random(8)
    words = ["the", "THE", "Of", "naïve", "été", "x9", "ABCDEFGHIJ", "abcdefghijk", "abcdefgh", "a_b", "no!", "ß", "7"]
    found = []
    for i in range(120):
        lang, source = rnd.choice(["en", "en", "de", None]), rnd.choice(["web", "web", "web", "news", "b/c", None])
        found.append((i, " ".join(rnd.choices(words[: rnd.randint(3, 13)], k=rnd.randint(0, 60))), lang, source, 1, "t", 2))
    odd = [None, "", " \x00\t", "q" * 3_000 + " é " + "q" * 3_000, "word " * 5_000]
    found += [(200 + i, text, "fr", "odd", 1, "t", 2) for i, text in enumerate(odd)]
    return [*found, found[3], (None, "the end of it all", "en", "web", 1, "t", 2)]


def _features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


@pytest.mark.parametrize("at_once", [50, 1_000_000])
def test_feature_hashes_are_crc32(rows, at_once):
    texts = [row[1] for row in rows] + ["a" * n + " b" for n in (1_021, 1_022, 1_023, 1_024, 1_025, 2_043, 2_044)]
    words = find_words(pa.array(texts), resampling.WORD_BYTES)
    found: list[list[int]] = [[] for _ in texts]
    for a, b in slices(words.ends, at_once):
        for begins, hashes in resampling.feature_hashes(words, a, b):
            for row, value in zip(words.rows[begins], hashes):
                found[row].append(int(value))
    assert [sorted(f) for f in found] == [sorted(_features(t)[1]) for t in texts]


def test_resampling_equals_brute_force(spark, rows):
    target = ["The naïve of été", "abcdefgh the the", None]
    corpus = Counter(h % 10_000 for row in rows for h in _features(row[1])[1])
    wanted = Counter(h % 10_000 for text in target for h in _features(text)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    expected = []
    for row in rows:
        n_words, hashes = _features(row[1])
        buckets = [h % 10_000 for h in hashes]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if row[0] is None else row[0]}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append([n_words >= 20, row[0], len(hashes), weight, score])
    enough = sorted((e for e in expected if e[0]), key=lambda e: (-e[4], e[1]))
    drawn = {id(e): i + 1 for i, e in enumerate(enough[: len(enough) * 20 // 100])}
    docs, like = spark.createDataFrame(rows, DOCS).repartition(5), spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, like, percent=20).collect()
    assert Counter(map(tuple, got)) == Counter((*e[1:], drawn.get(id(e))) for e in expected)
    assert len(drawn) > 5
    assert resampling.resample(docs.limit(0), like).count() == 0
    assert resampling.resample(docs, like.limit(0)).count() == len(rows)


def _divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    groups: dict[str, dict[str, Counter]] = {}
    held: dict[str, Counter] = {}
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def add(source, part, values, limit):
            ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:limit]
            found.update((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked))

        distance = lambda p, q: (p - q) ** 2 // (p + q)
        whole = shares(sum(sources.values(), Counter()))
        for source, counts in sources.items():
            p = shares(counts)
            others = {o: shares(c) for o, c in sources.items() if o != source}
            add(source, "pair", [(o, sum(distance(p[t], q[t]) for t in kept)) for o, q in others.items()], None)
            add(source, "term", [(t, distance(p[t], whole[t])) for t in kept if counts[t] and p[t] > whole[t]], top)
    return found


@pytest.mark.parametrize("at_once", [300, 16_000_000])
def test_divergence_equals_brute_force(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(divergence, "BYTES_AT_ONCE", at_once)
    got = divergence.source_divergence(spark.createDataFrame(rows, DOCS).repartition(3), top=3).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == _divergence(rows, 10, 3)


def test_divergence_of_nothing(spark, rows):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_pointers_are_sorted_by_their_words():
    rnd = random.Random(2)
    texts = ["".join(rnd.choices("ab", k=rnd.choice([1, 2, 7, 8, 9, 16, 17, 40]))) for _ in range(500)]
    words = find_words(pa.array([*texts, *texts[:50]]), divergence.TERM_BYTES)
    order, new = divergence.sort_pointers(words.text, words.starts, words.ends)
    found = [[*texts, *texts[:50]][i] for i in order]
    assert found == sorted(found)
    assert new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]
