"""The word-pair model against Kneser-Ney sums worked out pair by pair, on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from slotwise.llm import ngrams
from slotwise.session import scratch_path

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents with nulls, empty texts, odd white space, a long word, repeated rows and a hot word."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["the"] * 40
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randint(1, 80)))) for i in range(60)]
    return [*rows, rows[0], (100, None), (101, ""), (102, " \n\t"), (103, "The  THE\r\nÉcole\x1cx école"), (104, "z" * 3_000), (None, "w1 w2")]


def _tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _brute_force(training: list[str | None]):
    """The probability of a token after another, and the counts of tokens, by dictionaries."""
    pairs = Counter(p for t in training for p in zip([None, *_tokens(t)], [*_tokens(t), None]))
    count, left = Counter(), Counter(word for _, word in pairs)
    for (_, word), n in pairs.items():
        count[word] += n
    after: dict = {}
    for (first, _), n in pairs.items():
        after.setdefault(first, []).append(n)

    def discounts(counts):
        n = [0, *(sum(c == k for c in counts) for k in (1, 2, 3, 4))]
        if min(n[1:]) > 0:
            y = n[1] / (n[1] + 2 * n[2])
            found = [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
            if all(0 <= d <= k for k, d in enumerate(found)):
                return found
        return [0, 0.5, 1.0, 1.5]

    of_pairs, of_words = discounts(pairs.values()), discounts(left.values())

    def probability(first, word):
        shared = sum(of_words[min(c, 3)] for c in left.values()) / len(pairs) / (len(left) + 1)
        lower = (left[word] - of_words[min(left[word], 3)]) / len(pairs) + shared
        if first not in after:
            return lower
        total, n = sum(after[first]), pairs[first, word]
        return (n - of_pairs[min(n, 3)]) / total + sum(of_pairs[min(c, 3)] for c in after[first]) / total * lower

    return probability, count


@pytest.mark.parametrize("shard_bytes", [150, 32_000_000])
def test_scores_equal_brute_force(spark, texts, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngrams, "BYTES_PER_SHARD", shard_bytes)
    monkeypatch.setattr(ngrams, "BYTES_AT_ONCE", 1_000)
    monkeypatch.setattr(ngrams, "TOKENS_AT_ONCE", 400)
    training = [row for row in texts if (row[0] or 0) % 3]
    probability, count = _brute_force([t for _, t in training])
    words = [*count, b"never seen"]
    for first in [None, b"the", b"w1", b"never seen"]:
        assert math.isclose(sum(probability(first, w) for w in words), 1)
    model = ngrams.fit_ngrams(spark.createDataFrame(training, DOCS).repartition(3), scratch_path(spark, "ngrams"))
    assert (model.tokens, model.types) == (sum(count.values()), len(count))
    rows = ngrams.score_texts(spark.createDataFrame([(i, t, 1) for i, t in texts], DOCS + ", score int"), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens = [*_tokens(row.text), None]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(count[w] > 0 for w in tokens))
        base = sum(math.log10((count[w] + 0.1) / (model.tokens + 0.1 * (len(count) + 1))) for w in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        expected = sum(math.log10(probability(a, b)) for a, b in zip([None, *tokens], tokens))
        assert math.isclose(row.score, expected, rel_tol=1e-9, abs_tol=1e-9)


def test_without_training_texts(spark):
    empty = spark.createDataFrame([], DOCS)
    model = ngrams.fit_ngrams(empty, scratch_path(spark, "ngrams"))
    row = ngrams.score_texts(spark.createDataFrame([(1, "a b")], DOCS), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
    assert ngrams.score_texts(empty, model).count() == 0
