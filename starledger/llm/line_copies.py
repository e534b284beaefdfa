"""Removing lines that repeat an earlier line, exactly or nearly.

A line is the set of its words, and two lines match when their sets share at
least 75 percent of what they have together (the Jaccard similarity). The join
is exact: words are put in one order, rare ones first, and two matching lines
must share a word among the first few of each. Only lines with such a word in
common are compared, after filters on their lengths, on the places of the
common word and on a sketch of their words, of 128 to 512 bits by the line's length.
Each word flips one bit of the sketch, so two sketches never differ in more bits than
the sets do in words, and no filter drops a match.

Lines with equal sets are one entry. Every entry is first compared with a few
earlier ones that have two of its rarest words in common, which settles large
families of copies with a few comparisons a line; the rest are compared with all
earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.checkpoints import added_up, kept, task_per_core
from starledger.llm.words import mix, slices, words_of

#: Words are counted in so many classes; the order needs no exact counts.
CLASSES = 1 << 20
#: So many of an entry's rarest words lead, each with the next one, to earlier entries.
FIRST_WORDS = 12
#: Of the entries with such a pair of words, the earliest and so many just before are tried.
NEIGHBOURS = 3
SKETCH_BITS = 128
#: Sets of more words than this have a sketch of twice the bits, up to its last size.
WIDER_FROM = (128, 256)
#: Bits of the tables that tell which entries a join can concern and which words
#: several entries have, 2 MB.
SLOTS = 1 << 24
#: A column name that no table has by chance.
GONE = "numbers of the lines taken out"


def _distinct_by_group(groups: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (group, word) pairs in order, as two arrays."""
    pairs = np.sort(groups.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    return (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)


def word_sets(docs: DataFrame) -> DataFrame:
    """Every line with a word: doc_id, its number in the text, two hashes of its
    set of words, and the set as packed 32-bit hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                if not len(words.hashes):
                    continue
                breaks = np.flatnonzero(words.data == 10)
                owner = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
                line = np.searchsorted(breaks, words.starts)
                new = np.ones(len(line), bool)
                new[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(new)
                number = line[first] - np.searchsorted(breaks, words.offsets)[owner[first]]
                group, word = _distinct_by_group(np.cumsum(new) - 1, words.hashes >> np.uint64(32))
                ends = np.searchsorted(group, np.arange(len(first) + 1))
                spread = mix(word.astype(np.uint64) + np.uint64(1))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(owner[first])),
                    pa.array(number, pa.int32()),
                    pa.array(np.add.reduceat(spread, ends[:-1]).view(np.int64)),
                    pa.array(np.add.reduceat(mix(spread), ends[:-1]).view(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(first), [
                        None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(word)])],
                    names=["doc_id", "line", "sum", "mixed", "words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, line int, sum long, mixed long, words binary")


def _packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each packed set, and which row each belongs to."""
    sizes = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1] // 4
    words = np.frombuffer(column.buffers()[2] or b"", np.uint32)[sizes[0]:sizes[-1]]
    return words, np.repeat(np.arange(len(column)), np.diff(sizes))


def _rarity_order(entries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The place of every class of words when ordered by how many entries have
    them, and a bit table that holds all words of two entries or more and few others.
    Tasks count into arrays of fixed size, which are added up in a tree."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        once, twice = np.zeros(SLOTS, bool), np.zeros(SLOTS, bool)
        for batch in batches:
            words = _packed(batch.column(0))[0]
            total += np.bincount(words % CLASSES, minlength=CLASSES)
            slots = np.sort(words % SLOTS)
            twice[slots[1:][slots[1:] == slots[:-1]]] = True
            twice[slots[once[slots]]] = True
            once[slots] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([table.tobytes()], pa.binary())
             for table in (total, np.packbits(once), np.packbits(twice))], ["counts", "once", "twice"])

    def add(a: tuple, b: tuple) -> tuple:
        (total_a, once_a, twice_a), (total_b, once_b, twice_b) = map(tables_of, (a, b))
        return tuple(table.tobytes() for table in (
            total_a + total_b, once_a | once_b, twice_a | twice_b | once_a & once_b))

    def tables_of(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.frombuffer(row[0], np.int64), np.frombuffer(row[1], np.uint8), np.frombuffer(row[2], np.uint8)

    counts = added_up(task_per_core(entries).select("words").mapInArrow(
        count, "counts binary, once binary, twice binary"), add)
    total, _, shared = tables_of(counts or (bytes(8 * CLASSES), bytes(SLOTS // 8), bytes(SLOTS // 8)))
    order = np.empty(CLASSES, np.uint32)
    order[np.argsort(total, kind="stable")] = np.arange(CLASSES)
    return order, shared


def _marked(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the bits ``slots`` of a packed table are set."""
    return (table[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)


def _possibly_in(ids: DataFrame, *key: str) -> Column:
    """A condition on the columns ``key`` that holds for all ``ids`` and for few other
    rows. It keeps most texts and sets of words out of a join's shuffle. Tasks mark
    the ids in bit tables of fixed size, which are united in a tree."""
    slot = F.pmod(F.xxhash64(*[F.col(name).cast("long") for name in key]), F.lit(SLOTS)).cast("int")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, bool)
        for batch in batches:
            table[batch.column(0).to_numpy()] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.packbits(table).tobytes()], pa.binary())], ["marks"])

    def unite(a: tuple, b: tuple) -> tuple:
        return ((np.frombuffer(a[0], np.uint8) | np.frombuffer(b[0], np.uint8)).tobytes(),)

    united = added_up(task_per_core(ids).select(slot.alias("slot")).mapInArrow(mark, "marks binary"), unite)
    marks = ids.sparkSession.sparkContext.broadcast(
        np.frombuffer(united[0] if united else bytes(SLOTS // 8), np.uint8))

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        return pd.Series(_marked(marks.value, slots.to_numpy()))

    return marked(slot)


def _sketches(words: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The sketch of each set: the 128 bits that all have, and for large sets what
    tells a wider sketch from its narrower one. Folding a sketch's upper half onto the
    lower one gives the sketch of half the width, so only upper halves are added."""
    most = SKETCH_BITS << len(WIDER_FROM)
    bits = np.zeros((len(sizes), most // 64), np.int64)
    for begin in range(0, len(sizes), 512):
        a, b = np.searchsorted(owner, (begin, min(begin + 512, len(sizes))))
        rows = min(512, len(sizes) - begin)
        odd = np.bincount((owner[a:b] - begin) * most + (words[a:b] % np.uint64(most)).astype(np.int64),
                          minlength=rows * most).astype(np.uint8) & 1
        bits[begin:begin + rows] = np.packbits(odd).view(np.int64).reshape(rows, -1)
    uppers = []
    while bits.shape[1] > SKETCH_BITS // 64:
        half = bits.shape[1] // 2
        uppers.insert(0, bits[:, half:])
        bits = bits[:, :half] ^ bits[:, half:]
    lengths = sum(np.where(sizes > least, upper.shape[1], 0)
                  for least, upper in zip(WIDER_FROM, uppers))
    more = np.hstack(uppers)
    ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return bits, pa.ListArray.from_arrays(
        pa.array(ends), pa.array(more[np.arange(more.shape[1]) < lengths[:, None]], pa.int64()))


def _different_bits(a: str, b: str) -> Column:
    """In how many bits the sketches of two entries differ, at the greatest width
    that both have."""
    apart = [F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}")) for half in ("low", "high")]
    counts = [sum(map(F.bit_count, apart))]
    begin = 0
    for _ in WIDER_FROM:
        upper = [F.get(f"{a}.more", F.lit(at)).bitwiseXOR(F.get(f"{b}.more", F.lit(at)))
                 for at in range(begin, begin + len(apart))]
        begin += len(apart)
        apart = [both.bitwiseXOR(one) for both, one in zip(apart, upper)] + upper
        counts.append(sum(map(F.bit_count, apart)))
    return F.coalesce(*reversed(counts))


def _rare_words(entries: DataFrame, order, percent: int, most: int | None = None) -> DataFrame:
    """A row for each of an entry's rare words that a matching entry may share with
    it, dealt by ``word``. With ``most``, only for so many of the rarest, and ``word``
    stands for the word and the next one together. Words that no other entry has are
    left out. ``at`` holds the entry's number of words (below zero if it is ``settled``
    and needs no earlier match) in its upper half and the word's place in its lower one.
    There are many such rows, so they are kept narrow."""

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, several = order.value
        for batch in batches:
            for begin in range(0, batch.num_rows, 4096):
                part = batch.slice(begin, 4096)
                words, owner = _packed(part.column("words"))
                if not len(words):
                    continue
                # 12 bits for the row, 20 for the rarity and 32 for the word
                sort = np.sort(owner.astype(np.uint64) << np.uint64(52)
                               | rank[words % CLASSES].astype(np.uint64) << np.uint64(32) | words)
                owner = (sort >> np.uint64(52)).astype(np.int64)
                n = np.bincount(owner, minlength=part.num_rows)
                settled = part.column("settled").to_numpy(zero_copy_only=False)
                place = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
                chosen = np.flatnonzero(place <= (n - -(-percent * n // 100))[owner])
                chosen = chosen[_marked(several, (sort[chosen] % np.uint64(SLOTS)).astype(np.int64))]
                word = sort[chosen] & np.uint64(0xFFFFFFFF)
                if most is not None:
                    here = owner[chosen]
                    followed = np.append(here[1:] == here[:-1], False)
                    word = mix(word << np.uint64(32) | np.where(followed, np.roll(word, -1), word))
                    first = np.arange(len(here)) - np.searchsorted(here, here) < most
                    chosen, word = chosen[first], word[first]
                sketch, more = _sketches(sort, owner, n)
                rows = owner[chosen]
                size = np.where(settled, -n, n)[rows].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(word.astype(np.uint32).view(np.int32)),
                    part.column("doc_id").take(pa.array(rows)),
                    part.column("line").take(pa.array(rows)),
                    pa.array(size << 32 | place[chosen]),
                    pa.array(sketch[rows, 0]), pa.array(sketch[rows, 1]), more.take(pa.array(rows))],
                    names=["word", "doc_id", "line", "at", "low", "high", "more"])

    return entries.select("doc_id", "line", "words", "settled").mapInArrow(
        prefix, "word int, doc_id long, line int, at long, low long, high long, more array<long>") \
        .repartition("word")


def _may_match(a: str, b: str, percent: int) -> Column:
    """Whether entry ``a`` comes before an unsettled entry ``b``, with which it has a word in common,
    and passes the length, positional and sketch filters. A matching pair passes at the rarest
    word it has in common, from which on each side still has all the words that they share."""
    before = (F.col(f"{a}.doc_id") < F.col(f"{b}.doc_id")) | (
        (F.col(f"{a}.doc_id") == F.col(f"{b}.doc_id")) & (F.col(f"{a}.line") < F.col(f"{b}.line")))
    n_a, n_b = (F.shiftright(f"{side}.at", 32) for side in (a, b))
    place_a, place_b = (F.col(f"{side}.at").bitwiseAND(0xFFFFFFFF) for side in (a, b))
    n_a = F.abs(n_a)
    needed = F.ceil(percent * (n_a + n_b) / (100 + percent))  # words in common
    # The length filter also rules out a settled b. No condition concerns one side
    # alone, so both sides of a join stay the same rows and are shuffled once.
    return (before & (100 * n_a >= percent * n_b) & (100 * n_b >= percent * n_a)
            & (F.least(n_a - place_a, n_b - place_b) >= needed)
            & (_different_bits(a, b) <= n_a + n_b - 2 * needed))


def _pair(earlier: str, later: str) -> tuple[Column, Column]:
    return (F.struct(f"{earlier}.doc_id", f"{earlier}.line").alias("earlier"),
            F.struct(f"{later}.doc_id", f"{later}.line").alias("later"))


def _likely_pairs(entries: DataFrame, order, percent: int) -> DataFrame:
    """Pairs (earlier, later) that have two of their rarest words in common and may
    match. Their number grows with the entries, however many have the same words."""
    entry = F.struct("doc_id", "line", "at", "low", "high", "more")
    by_age = Window.partitionBy("word").orderBy("doc_id", "line")
    tried = [F.first(entry).over(by_age), *(F.lag(entry, back).over(by_age)
                                            for back in range(1, NEIGHBOURS + 1))]
    return _rare_words(entries, order, percent, FIRST_WORDS).select(
        entry.alias("entry"), F.array(tried).alias("tried")).where(F.col("tried")[1].isNotNull()) \
        .select("entry", F.explode("tried").alias("other")) \
        .where(_may_match("other", "entry", percent)).select(*_pair("other", "entry")).distinct()


def _matched(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """The later entries (id) of those pairs (earlier, later) that match."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        result = np.zeros(len(left), bool)
        for begin in range(0, len(left), 1024):
            part = slice(begin, begin + 1024)
            both = pd.concat([left.iloc[part], right.iloc[part]])
            sizes = both.map(len).to_numpy() // 4
            n = len(sizes) // 2
            pair = np.repeat(np.tile(np.arange(n, dtype=np.uint64), 2), sizes)
            words = np.sort(pair << np.uint64(32) | np.frombuffer(b"".join(both), np.uint32))
            twice = words[1:][words[1:] == words[:-1]] >> np.uint64(32)
            shared = np.bincount(twice.astype(np.int64), minlength=n)
            result[part] = 100 * shared >= percent * (sizes[:n] + sizes[n:] - shared)
        return pd.Series(result)

    pairs = kept(pairs)
    concerned = _possibly_in(pairs.select(F.explode(F.array("earlier", "later")).alias("id"))
                             .select("id.doc_id", "id.line"), "doc_id", "line")
    sets = entries.where(concerned).select(F.struct("doc_id", "line").alias("id"), "words")
    return (pairs.join(sets.toDF("earlier", "left"), "earlier")
            .join(sets.toDF("later", "right"), "later")
            .where(similar("left", "right")).select(F.col("later").alias("id")).distinct())


def repeated_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The lines (doc_id, line from 0) of ``docs`` whose words match those of an
    earlier line, in the order of doc_id and line. Document ids are unique; a
    line without words matches nothing."""
    lines = word_sets(docs)
    entries = kept(lines.groupBy("sum", "mixed").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.first("words").alias("words"))
        .select("sum", "mixed", "first.doc_id", "first.line", "words"))
    order = docs.sparkSession.sparkContext.broadcast(_rarity_order(entries))

    fresh = entries.withColumn("settled", F.lit(False))
    settled = kept(_matched(_likely_pairs(fresh, order, percent), entries, percent).select(
        "id.doc_id", "id.line"))

    in_doubt = _possibly_in(settled, "doc_id", "line")
    marked = fresh.where(~in_doubt).unionByName(fresh.drop("settled").where(in_doubt).join(
        settled.withColumn("settled", F.lit(True)), ["doc_id", "line"], "left")
        .fillna(False, ["settled"]))
    rare = _rare_words(marked, order, percent)
    # Both sides are the same rows, so that they are shuffled once.
    met = rare.alias("b").join(rare.alias("a"), F.col("a.word") == F.col("b.word"))
    more = _matched(met.where(_may_match("a", "b", percent)).select(
        *_pair("a", "b")).distinct(), entries, percent).select("id.doc_id", "id.line")

    matched = settled.union(more).withColumn("matched", F.lit(True))
    fate = entries.drop("words").join(matched, ["doc_id", "line"], "left").select(
        "sum", "mixed", F.struct("doc_id", "line").alias("first"), "matched")
    return lines.drop("words").join(fate, ["sum", "mixed"]).where(
        F.coalesce("matched", F.struct("doc_id", "line") != F.col("first"))) \
        .select("doc_id", "line")


def remove_repeated_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without the lines that match an earlier one.

    Adds ``n_removed``, the number of lines taken out. Texts without such lines
    stay as they are, null and empty ones included; a text may become empty.
    """
    gone = kept(repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
    concerned = _possibly_in(gone, "doc_id")
    rows = docs.drop("n_removed")
    whole = rows.where(~concerned).withColumn("n_removed", F.lit(0))
    rows = rows.where(concerned).join(gone.toDF("doc_id", GONE), "doc_id", "left")
    text = F.array_join(F.filter(F.split("text", "\n"), lambda line, at:
                                 ~F.array_contains(GONE, at)), "\n")
    cut = rows.withColumns({
        "text": F.when(F.col(GONE).isNull(), F.col("text")).otherwise(text),
        "n_removed": F.when(F.col(GONE).isNull(), 0).otherwise(F.size(GONE))}).drop(GONE)
    return whole.unionByName(cut)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without its repeated lines."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
