"""Fixed phrases of a language: word sequences that stand together more often
than their parts explain.

Phrases are counted in steps, because a phrase can only be frequent if all its
parts are: first words, then pairs, then longer phrases. In each step every shard
of documents sorts its phrases and builds an automaton of their counts for each
range of prefixes. The automata of a range are united, which adds up the counts.
At last the parts of all frequent phrases are looked up in such automata.

A word is known by a 64-bit fingerprint while it is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.checkpoints import kept
from starledger.llm.count_automata import CountAutomaton, merged, union
from starledger.llm.words import Words, mix, slices, words_of

LONGEST = 4
#: Characters that end a piece; no phrase goes across them.
CUTS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
GAPS = CUTS | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Phrases that a shard holds before it hands on its automata.
SHARD_PHRASES = 1 << 21
#: The set of frequent parts that goes to every task has at most so many bits (16 MB).
MOST_BITS = 27
#: Rows with one common word or part are joined in so many groups.
SPREAD = 16
#: The language and up to four words of a phrase.
PATH = [f"p{at}" for at in range(LONGEST + 1)]
PART = [f"q{at}" for at in range(LONGEST + 1)]


def _longer(key: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """The fingerprint of a sequence with one more symbol."""
    return mix(key * np.uint64(0x9E3779B97F4A7C15) + symbol)


def _language_and_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Words]:
    """For every word of a batch (lang, text) the number of its text and the
    symbol of its language, and the words."""
    words = words_of(batch.column("text"), fold_case=True, breaks=GAPS)
    languages = pc.dictionary_encode(batch.column("lang"))
    names = words_of(languages.dictionary.cast(pa.string()), breaks=np.zeros(256, bool))
    symbols = np.full(len(languages.dictionary), np.uint64(1))  # an empty name has no word
    symbols[np.diff(names.bounds) > 0] = names.hashes
    text = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
    return text, symbols[languages.indices.to_numpy()[text]], words


def _spelled(words: Words, text: np.ndarray, at: np.ndarray) -> pa.Array:
    """The words at the places ``at`` in lower case."""
    gaps = np.append(np.flatnonzero(GAPS[words.data]), len(words.data))
    starts = words.starts[at]
    ends = np.minimum(gaps[np.searchsorted(gaps, starts)], words.offsets[text[at] + 1])
    offsets = np.append(0, np.cumsum(ends - starts))
    index = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(LOWER[words.data[index]])).cast(pa.string())


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word stands in each language of ``docs`` (lang, text), and the
    symbols that stand for both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, language, words = _language_and_words(part)
                if not len(text):
                    continue
                key = _longer(language, words.hashes)
                _, first, n = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": part.column("lang").take(pa.array(text[first])),
                    "word": _spelled(words, text, first), "n": n, "key": key[first].view(np.int64),
                    "p0": language[first].view(np.int64), "p1": words.hashes[first].view(np.int64)})

    schema = "lang string, word string, n long, key long, p0 long, p1 long"
    return docs.mapInArrow(count, schema).groupBy("lang", "word").agg(
        F.sum("n").alias("n"), *(F.min(name).alias(name) for name in ("key", "p0", "p1")))


def _set_of(keys: DataFrame, count: int) -> np.ndarray:
    """A bit for each fingerprint in ``keys``; others share it by chance. The set has
    32 bits for each of ``count`` keys, up to a fixed size."""
    size = min(MOST_BITS, max(16, (32 * count).bit_length())) - 6
    rows = keys.select(F.shiftrightunsigned("key", 64 - size).alias("at"),
                       F.expr("shiftleft(1L, int(key & 63))").alias("bit")).groupBy("at").agg(
        F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(1 << size, np.uint64)
    bits[rows["at"]] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _in_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - (len(bits).bit_length() - 1))
    return (bits[place] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _range_of(paths: np.ndarray, ranges: int) -> np.ndarray:
    """Which range of prefixes a path belongs to. The phrases of a common first
    word lie in 16 ranges, those of a common pair in 4."""
    first = (paths[:, 1] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    third = paths[:, 3] >> np.uint64(62) if paths.shape[1] > 3 else np.uint64(0)
    return ((first * np.uint64(16) + (paths[:, 2] >> np.uint64(60))) * np.uint64(4) + third).astype(np.int64)


def count_phrases(docs: DataFrame, lengths: range, parts: DataFrame, part_words: int,
                  at_least: int, ranges: int) -> DataFrame:
    """All phrases of ``docs`` with a number of words in ``lengths`` that stand there
    ``at_least`` times. ``parts`` lists the frequent phrases of ``part_words`` words;
    only phrases made of these are counted."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(_set_of(parts, parts.count()))
    depth = lengths[-1] + 1

    def phrases_of(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        text, language, words = _language_and_words(part)
        if not len(text):
            return
        piece = np.cumsum(CUTS[words.data])[words.starts] + text
        key = language
        for step in range(part_words):
            key = _longer(key[:len(text) - step], words.hashes[step:])
        frequent = _in_set(shared.value, key)
        for n in lengths:
            begins = np.arange(max(0, len(text) - n + 1))
            fits = piece[begins] == piece[begins + n - 1]
            for step in range(n - part_words + 1):
                fits &= frequent[begins + step]
            begins = begins[fits]
            paths = np.zeros((len(begins), depth), np.uint64)
            paths[:, 0] = language[begins]
            for step in range(n):
                paths[:, step + 1] = words.hashes[begins + step]
            yield paths

    def automata_of(paths: np.ndarray) -> Iterator[pa.RecordBatch]:
        paths, counts = merged(paths, np.ones(len(paths), np.int64))
        owner = _range_of(paths, ranges)
        order = np.argsort(owner, kind="stable")
        bounds = np.flatnonzero(np.diff(owner[order], prepend=-1, append=-1))
        for begin, end in zip(bounds, bounds[1:]):
            rows = order[begin:end]
            yield pa.RecordBatch.from_pydict({
                "range": [int(owner[rows[0]])],
                "automaton": [CountAutomaton(paths[rows], counts[rows]).pack()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                for paths in phrases_of(part):
                    waiting.append(paths)
                    size += len(paths)
                if size >= SHARD_PHRASES:
                    yield from automata_of(np.concatenate(waiting))
                    waiting, size = [], 0
        if size:
            yield from automata_of(np.concatenate(waiting))

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        paths, counts = union(map(CountAutomaton.unpack, group["automaton"])).sequences()
        paths, counts = paths[counts >= at_least], counts[counts >= at_least]
        key = reduce(_longer, (paths[:, at] for at in range(1, part_words + 2)), paths[:, 0])
        whole = np.zeros((len(paths), len(PATH)), np.int64)
        whole[:, :depth] = paths.view(np.int64)
        return pd.DataFrame(whole, columns=PATH).assign(n=counts, key=key.view(np.int64))

    columns = ", ".join(f"{name} long" for name in (*PATH, "n", "key"))
    return (docs.mapInArrow(count, "range long, automaton binary")
            .groupBy("range").applyInPandas(unite, columns))


def look_up(asked: DataFrame, counts: DataFrame, groups: int) -> DataFrame:
    """The count ``found`` of each sequence in ``asked`` (q0 to q4, and other columns),
    read from automata of the frequent phrases ``counts`` (p0 to p4, n)."""

    def read(wanted: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        paths, n = merged(known[PATH].to_numpy(np.int64).view(np.uint64), known["n"].to_numpy(np.int64))
        found = CountAutomaton(paths, n).find(wanted[PART].to_numpy(np.int64).view(np.uint64))
        return wanted.drop(columns="range").assign(found=found)

    def dealt(rows: DataFrame, names: list[str]) -> DataFrame:
        return rows.withColumn("range", F.pmod(F.xxhash64(*names), F.lit(groups)))

    schema = ", ".join(f"{name} {kind}" for name, kind in asked.dtypes)
    return dealt(asked, PART).groupBy("range").cogroup(
        dealt(counts.select(*PATH, "n"), PATH).groupBy("range")).applyInPandas(read, f"{schema}, found long")


def _parts(phrases: DataFrame) -> DataFrame:
    """Each phrase (p0 to p4, a) with both parts of each cut: ``cut`` is the number of
    words in the first part, ``side`` tells which part q0 to q4 is."""
    path = F.filter(F.array(*PATH), lambda symbol: symbol != 0)
    cuts = phrases.withColumn("path", path).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("path") - 2)))
    left = F.slice("path", 1, F.col("cut") + 1)
    right = F.concat(F.slice("path", 1, 1), F.slice("path", F.col("cut") + 2, F.lit(LONGEST)))
    sides = cuts.select(*PATH, "a", "cut", F.posexplode(F.array(left, right)).alias("side", "part"))
    return sides.select(*PATH, "a", "cut", "side", *(
        F.coalesce(F.get("part", F.lit(at)), F.lit(0)).alias(name) for at, name in enumerate(PART)),
        F.pmod(F.xxhash64(*PATH), F.lit(SPREAD)).alias("salt"))


def _named(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with their language ``lang`` and text ``phrase``."""
    spread = words.select("lang", "word", F.col("p0").alias("q0"), F.col("p1").alias("q1")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    symbols = F.filter(F.array(*PATH[1:]), lambda symbol: symbol != 0)
    single = phrases.select(*PATH, F.posexplode(symbols).alias("at", "symbol")).withColumn(
        "salt", F.pmod(F.xxhash64(*PATH), F.lit(SPREAD)))
    own = (F.col("p0") == F.col("q0")) & (F.col("symbol") == F.col("q1"))
    texts = single.join(spread, own & (single.salt == spread.salt)).groupBy(*PATH).agg(
        F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    return phrases.join(texts.withColumn("phrase", F.concat_ws(" ", "words.word")).drop("words"), PATH)


def find_phrases(docs: DataFrame, at_least: int = 30, covered: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` fixed phrases of two to four words in each language of ``docs``
    (text, lang; a null lang counts as ``und``, a null text as empty).

    A to Z count as a to z. Words are separated by spaces and tabs; punctuation
    marks ``.,;:!?`` and line breaks end a piece, and phrases lie within pieces.
    Phrases that stand at least ``at_least`` times get a score: their count ``a``
    over the counts ``l`` and ``r`` of their two parts, floor(2000000 a / (l + r)),
    for the cut where it is lowest. Phrases of which ``covered`` percent or more
    stand within one longer phrase are left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and
    score, best first; ties go to the larger ``a``, then to the first phrase in
    binary order. A repeated row counts each time; an empty table gives no rows.
    """
    docs = docs.select("text", F.coalesce(F.col("lang"), F.lit("und")).alias("lang"))
    vocabulary = kept(count_words(docs))
    totals = kept(vocabulary.groupBy("lang").agg(F.sum("n").alias("total")))
    ranges = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // (1 << 24)
    words = vocabulary.where(F.col("n") >= at_least)
    pairs = kept(count_phrases(docs, range(2, 3), words, 1, at_least, ranges))
    longer = kept(count_phrases(docs, range(3, LONGEST + 1), pairs, 2, at_least, ranges))
    phrases = pairs.union(longer).drop("key")
    single = words.select("p0", "p1", *(F.lit(0).cast("long").alias(name) for name in PATH[2:]), "n")
    groups = 8 + phrases.count() // 100_000

    parts = kept(_parts(phrases.withColumnRenamed("n", "a")))
    known = look_up(parts.select(*PART, "salt").distinct(), single.union(phrases), groups)
    read = kept(parts.join(known, [*PART, "salt"]))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    inner = read.where((F.col("q2") != 0) & (exact("a") * 100 >= exact("found") * covered)).select(
        *(F.col(part).alias(name) for part, name in zip(PART, PATH))).distinct()
    side = lambda number: F.max(F.when(F.col("side") == number, F.col("found")))
    cuts = read.groupBy(*PATH, "a", "cut").agg(side(0).alias("l"), side(1).alias("r")).withColumn(
        "score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    scored = cuts.groupBy(*PATH, "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    left = _named(scored.select(*PATH, "a", "least.l", "least.r", "least.score").join(inner, PATH, "left_anti"),
                  words)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(groups))
    some = left.withColumn("group", group).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= best)
    top = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return top.where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def phrases_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed phrases of all stored documents."""
    return find_phrases(spark.read.parquet(f"{source_dir}/documents.parquet"))
