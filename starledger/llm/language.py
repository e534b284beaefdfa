"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1 components. A three-letter
sequence is bound into one vector: the product of its letters' vectors, each
permuted according to its place. A text's vector is the sum (bundle) of its
sequences, a language's prototype the bundle of all its training texts, and
a text belongs to the language whose prototype has the largest cosine.

The dot product of a bundle with a prototype is the sum of the dot products
of its sequences, so those are tabulated once per language and a text is
scored by one table lookup per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 2048
SYMBOLS = 64  # 0: anything but a letter, 1-26: a-z, the rest: other letters by code point
SLICE_CHARS = 1_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """Symbol of every Unicode code point; upper case is folded beforehand."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    symbols = np.where(letter, 27 + points % (SYMBOLS - 27), 0)
    symbols[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return symbols.astype(np.int32)


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """One vector per symbol and place (place, symbol, dimension). A place's
    vectors are those of the first, moved round by one component each time."""
    first = np.random.default_rng(20).choice([-1.0, 1.0], (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(first, place, axis=1) for place in (2, 1, 0)])


def _sequences(texts: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """By slices of the texts: their place, the number of each three-letter
    sequence, the text it lies in, and how many letters each text has."""
    lowered, begin = [], 0
    size = 0
    for at, text in enumerate(texts, 1):
        lowered.append(f" {(text or '').lower()} ")
        size += len(lowered[-1])
        if size >= SLICE_CHARS or at == len(texts):
            points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
            symbols = _symbol_of()[points]
            owner = np.repeat(np.arange(len(lowered)), [len(x) for x in lowered])
            grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
            inside = (owner[:-2] == owner[2:]) & (grams > 0)
            letters = np.bincount(owner, symbols > 0, len(lowered))
            yield slice(begin, at), grams[inside], owner[:-2][inside], letters
            lowered, begin, size = [], at, 0


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row (lang, prototype array<double>) per language of ``docs``. Rows
    without a language or text teach nothing. All others count in full; each
    task sends one vector per language, whatever the number of its texts."""

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, group in batch.groupby("lang"):
                seen = counts.setdefault(name, np.zeros(SYMBOLS ** 3))
                for _, grams, _, _ in _sequences(group["text"]):
                    seen += np.bincount(grams, minlength=SYMBOLS ** 3)
        first, second, third = _letter_vectors()
        for name, seen in counts.items():
            pairs = (seen.reshape(-1, SYMBOLS) @ third).reshape(SYMBOLS, SYMBOLS, -1)
            vector = (first * (pairs * second).sum(axis=1)).sum(axis=0)
            yield pd.DataFrame({"lang": name, "at": np.arange(DIMENSIONS), "value": vector})

    known = docs.select(F.col(f"`{lang}`").cast("string").alias("lang"),
                        F.col(f"`{text}`").alias("text")).dropna()
    return (known.mapInPandas(bundle, "lang string, at int, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value")))
                                 .getField("value").alias("prototype")))


def predict_language(docs: DataFrame, prototypes: DataFrame, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    The score is the best language's share in the squared cosines of all
    languages: 1 where no other language resembles the text. A text that is
    null or has no letter gets ``und`` and 0, as does every text when no
    language was learned. Columns already named so are replaced.
    """
    learned = [(row["lang"], row["prototype"]) for row in  # one vector per language
               prototypes.orderBy("lang").toLocalIterator()]
    names = np.array([name for name, _ in learned] or [UNKNOWN], dtype=object)
    vectors = np.array([vector for _, vector in learned] or [[0.0] * DIMENSIONS])
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = docs.sparkSession.sparkContext.broadcast(vectors / np.where(lengths > 0, lengths, 1))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        first, second, third = _letter_vectors()
        table = np.stack([
            np.concatenate([(letter * second * vector) @ third.T for letter in first]).ravel()
            for vector in vectors.value], axis=1).astype(np.float32)
        for batch in batches:
            best, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for place, grams, owner, letters in _sequences(batch):
                dots = np.stack([np.bincount(owner, column[grams], len(letters))
                                 for column in table.T], axis=1)
                squares = np.maximum(dots, 0) ** 2
                total = squares.sum(axis=1)
                known = (letters > 0) & (len(learned) > 0)
                best[place] = np.where(known, names[dots.argmax(axis=1)], UNKNOWN)
                score[place] = np.where(known & (total > 0),
                                        squares.max(axis=1) / np.where(total > 0, total, 1), 0)
            yield pd.DataFrame({"lang_pred": best, "score": score})

    return (docs.withColumn("_language", predict(F.col(f"`{text}`")))
            .withColumns({"lang_pred": F.col("_language.lang_pred"),
                          "score": F.col("_language.score")}).drop("_language"))


def languages_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them;
    the rest (``held_out``) shows how well unseen texts are recognised."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    prototypes = learn_prototypes(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"),
                            prototypes).drop("text")
