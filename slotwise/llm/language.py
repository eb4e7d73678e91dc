"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds its three
letters: their vectors, rotated by place, are multiplied element by element. A
text's vector is the sum (the bundle) of its trigrams' vectors, and so is the
prototype of a language over its training texts. A text gets the language whose
prototype has the largest cosine with it.

Vectors of different trigrams are close to orthogonal, which allows two short
cuts when a text is compared. Its product with a prototype is the sum of its
trigrams' products, so those are worked out once per model; and its length is
that of its trigram counts, times the root of the dimensions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.session import ship_package

#: Symbols: 0 is a word boundary, a to z have their own, all other letters share the rest.
SYMBOLS = 64
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """The symbol of every code point; letters count in lower case."""
    symbols = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            symbols[point] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return symbols


def trigrams(text: str, symbol_of: np.ndarray) -> np.ndarray:
    """Trigram numbers of the letters of `text`, each word with a boundary on both sides; none without letters."""
    symbols = symbol_of[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    symbols = np.concatenate([[0], symbols, [0]]).astype(np.int32)
    symbols = symbols[np.concatenate([[True], (symbols[1:] != 0) | (symbols[:-1] != 0)])]  # one boundary is enough
    first, middle, last = symbols[:-2], symbols[1:-1], symbols[2:]
    return ((first * SYMBOLS + middle) * SYMBOLS + last)[middle != 0]


def trigram_vectors(numbers: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """The bound vectors (+1 and -1) of trigrams, one row each."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
    first, middle, last = numbers // SYMBOLS**2, numbers // SYMBOLS % SYMBOLS, numbers % SYMBOLS
    return np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[middle] * letters[last]


@dataclass(frozen=True)
class LanguageModel:
    """Prototypes of unit length, one row per language."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int

    def trigram_products(self) -> np.ndarray:
        """Each trigram's product with each prototype, over the root of the dimensions."""
        dimensions = self.prototypes.shape[1]
        numbers = np.arange(SYMBOLS**3)
        parts = [trigram_vectors(n, dimensions, self.seed) @ self.prototypes.T for n in np.array_split(numbers, 64)]
        return (np.concatenate(parts) / np.sqrt(dimensions)).astype(np.float32)


def fit_languages(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    per_language: int = 5_000,
    dimensions: int = 2_048,
    seed: int = 7,
) -> LanguageModel:
    """Learn a prototype for each non-null value of `lang`.

    Of each language about `per_language` rows are used, chosen by a hash of
    their key and text, so copies of one text are chosen no more often than other
    rows; texts weigh alike, whatever their length. This bounds the work
    and what reaches the driver (one vector per language).
    """
    spark = df.sparkSession
    ship_package(spark)
    symbol_of = spark.sparkContext.broadcast(_symbol_of())
    df = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang IS NOT NULL AND text IS NOT NULL")
    share = df.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("share"))
    spread = F.pmod(F.xxhash64("key", "text"), F.lit(1_000_000)) / 1_000_000
    # One row per language, like the model itself; a shuffle by language would put a third of all texts in one task.
    sample = df.join(F.broadcast(share), "lang").filter(spread < F.col("share")).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if len(numbers := trigrams(text.as_py(), symbol_of.value)):
                    seen, times = np.unique(numbers, return_counts=True)
                    one = counts.setdefault(lang, np.zeros(SYMBOLS**3, np.float32))
                    one[seen] += times / np.linalg.norm(times)
        for lang, one in counts.items():
            total = np.zeros(dimensions)
            for seen in np.array_split(np.flatnonzero(one), 16):
                total += one[seen] @ trigram_vectors(seen, dimensions, seed).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * dimensions), pa.array(range(dimensions), pa.int32()), pa.array(total)], ["lang", "i", "v"]
            )

    sums = sample.mapInArrow(bundle, "lang string, i int, v double").groupBy("lang", "i").agg(F.sum("v").alias("v"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("v")).orderBy("lang").collect()
    prototypes = np.array([[cell.v for cell in row.v] for row in rows]).reshape(len(rows), dimensions)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    return LanguageModel([row.lang for row in rows], prototypes, seed)


def predict_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`df` with lang_pred (a language of `model`) and score, the cosine with its prototype cut to 0..1.

    A null text, one without letters, or a model without languages gives `und`
    and score 0. Of equal cosines the first language in alphabetical order wins.
    The whole text counts. Columns of `df` with these names are replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    symbol_of = spark.sparkContext.broadcast(_symbol_of())
    products = spark.sparkContext.broadcast(model.trigram_products() if model.languages else None)
    languages = model.languages

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts:
            numbers = trigrams(text.as_py() or "", symbol_of.value)
            if not len(numbers) or not languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            cosines = products.value[numbers].sum(0, dtype=np.float64)
            _, times = np.unique(numbers, return_counts=True)
            best = int(np.argmax(cosines))
            names.append(languages[best])
            scores.append(float(np.clip(cosines[best] / np.linalg.norm(times), 0, 1)))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return (
        df.withColumn("_found", predict.asNondeterministic()(F.col(text)))
        .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")})
        .drop("_found")
    )


def fold_of(key: Column, folds: int = 5) -> Column:
    """A row's fold, 0 to folds - 1, by the CRC-32 of its key as text (a null key: that of empty text)."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))
