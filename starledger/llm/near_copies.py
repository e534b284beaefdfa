"""Near-duplicate documents by MinHash signatures and a Hamming join.

A document is the set of its five-word runs. Its signature has 32 symbols of
16 bits in eight chunks of four. Two signatures that differ in at most 15
symbols differ in at most one symbol of some chunk; so every chunk is entered
in the index four times, each time without one of its symbols, and all such
pairs meet under a common key. Two documents with a similarity of 0.75 differ
in 8 symbols on average and fail to meet once in 50,000 times.

Pairs that meet pass two cheap tests before their whole sets are compared: the
distance of their signatures, and a bit sketch that holds for each of 512
classes of runs whether the document has an odd number of them. A run that only
one of the documents has flips one bit, so two sketches never differ in more bits
than the sets do in runs, and the sketch drops no pair that is similar enough.

Documents with equal sets are one entry. Each entry is first compared with the
smallest one under its keys, which ties large groups of copies together with
one comparison a document. After that, only entries that are not yet in one
group are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.checkpoints import kept
from starledger.llm.components import connected_components
from starledger.llm.words import mix, shingles_of, slices, words_of

RUN_WORDS = 5
CHUNKS, SYMBOLS = 8, 4
#: Signatures that differ in more symbols are not compared further; at a
#: similarity of 0.75 that loses two pairs in 100,000.
MOST_DIFFERENT = 18
SKETCH_BITS = 512
SYMBOL_MASKS = [0xFFFF << (16 * at) for at in range(SYMBOLS)]
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, CHUNKS * SYMBOLS, dtype=np.uint64) \
    * np.uint64(2) + np.uint64(1)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, signature and
    sketch of every row (doc_id, text); null and empty texts have an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = shingles_of(words_of(part.column("text"), True), RUN_WORDS)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                filled = np.flatnonzero(np.diff(bounds))
                least = np.zeros((part.num_rows, CHUNKS * SYMBOLS), np.uint64)
                for at, factor in enumerate(FACTORS if len(filled) else []):
                    least[filled, at] = np.minimum.reduceat(mix(hashes * factor), bounds[filled])
                symbols = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)
                odd = np.zeros((part.num_rows, SKETCH_BITS), np.uint8)
                for at, runs in enumerate(sets):
                    classes = (runs % np.uint64(SKETCH_BITS)).astype(np.int64)
                    odd[at] = np.bincount(classes, minlength=SKETCH_BITS) & 1
                sketch = np.packbits(odd, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
                    _lists(symbols.view(np.int64)), _lists(sketch)],
                    names=["doc_id", "n_shingles", "sum", "mixed", "signature", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, sum long, mixed long, signature array<long>,"
              " sketch array<long>")


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel(), pa.int64()))


def _keys() -> Column:
    """Each chunk of the signature without each of its symbols."""
    return F.array(*(
        F.xxhash64(F.lit(chunk * SYMBOLS + at), F.get("signature", F.lit(chunk)).bitwiseAND(
            F.lit(_signed(~mask & (1 << 64) - 1))))
        for chunk in range(CHUNKS) for at, mask in enumerate(SYMBOL_MASKS)))


def _first_slot() -> Column:
    """The first place in ``_keys`` where entries ``left`` and ``right`` agree, so
    that a pair that meets under several keys is taken once."""
    return F.coalesce(*(
        F.when(F.get("left.signature", F.lit(chunk)).bitwiseXOR(
            F.get("right.signature", F.lit(chunk))).bitwiseAND(
            F.lit(_signed(~mask & (1 << 64) - 1))) == 0, chunk * SYMBOLS + at)
        for chunk in range(CHUNKS) for at, mask in enumerate(SYMBOL_MASKS)))


def _may_be_copies(least_percent: int) -> Column:
    """Whether entries ``left`` and ``right`` can be as similar as asked, by
    their sizes, sketches and signatures."""
    n_left, n_right = F.col("left.n_shingles"), F.col("right.n_shingles")
    sizes = 100 * F.least(n_left, n_right) >= least_percent * F.greatest(n_left, n_right)
    # The most runs that may be in only one of the two.
    apart = (n_left + n_right) * ((100 - least_percent) / (100 + least_percent)) + 1e-9
    different = sum(F.bit_count(F.get("left.sketch", F.lit(at)).bitwiseXOR(
        F.get("right.sketch", F.lit(at)))) for at in range(SKETCH_BITS // 64))
    symbols = sum((F.get("left.signature", F.lit(chunk)).bitwiseXOR(
        F.get("right.signature", F.lit(chunk))).bitwiseAND(F.lit(_signed(mask))) != 0).cast("int")
        for chunk in range(CHUNKS) for mask in SYMBOL_MASKS)
    return sizes & (different <= apart) & (symbols <= MOST_DIFFERENT)


def confirmed(pairs: DataFrame, docs: DataFrame, least_percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of document ids whose whole sets of runs share at
    least ``least_percent`` percent of what they have together."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = shingles_of(words_of(part.column("text"), True), RUN_WORDS)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sets, pa.binary())], names=["id", "runs"])

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        result = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            result.append(100 * shared >= least_percent * (len(a) + len(b) - shared))
        return pd.Series(result, dtype=bool)

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = kept(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id")
                .mapInArrow(whole_sets, "id long, runs binary"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("runs").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("runs").alias("right")), "b")
            .where(similar("left", "right")).select("a", "b"))


def link_copies(docs: DataFrame, least_percent: int = 75) -> DataFrame:
    """Group near-duplicates among ``docs`` (doc_id, text; ids are unique).

    Returns doc_id, n_shingles, component_id (the smallest id reachable over
    links between documents that are at least ``least_percent`` percent alike)
    and kept (true for that smallest document). Texts without words are linked
    with nothing and kept.
    """
    signed = kept(signatures(docs))
    entries = kept(signed.where("n_shingles > 0").groupBy("n_shingles", "sum", "mixed").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature"),
        F.first("sketch").alias("sketch")).drop("sum", "mixed"))
    described = F.struct("n_shingles", "signature", "sketch")
    keyed = entries.select("id", F.posexplode(_keys()).alias("slot", "key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    met = kept(keyed.join(shared, "key"))
    first = kept(
        met.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b"))
        .distinct().join(entries.select(F.col("id").alias("a"), described.alias("left")), "a")
        .join(entries.select(F.col("id").alias("b"), described.alias("right")), "b")
        .where(_may_be_copies(least_percent)).select("a", "b"))
    links = kept(confirmed(first, docs, least_percent))
    groups = connected_components(links)

    placed = kept(met.drop("least").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id")))
    # Of any two groups under a key, one is not the key's largest.
    largest = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("key").agg(F.max(F.struct("n", "component")).alias("largest"),
                            F.count(F.lit(1)).alias("groups")) \
        .where("groups > 1").select("key", F.col("largest.component").alias("largest"))
    open_ = kept(placed.join(largest, "key").join(entries.select("id", described.alias("entry")),
                                                  "id"))
    others = open_.where("component <> largest").select(
        "key", "slot", F.col("id").alias("a"), F.col("component").alias("group_a"),
        F.col("entry").alias("left"))
    second = kept(
        others.join(open_.select("key", F.col("id").alias("b"), F.col("component").alias("group_b"),
                                 "largest", F.col("entry").alias("right")), "key")
        .where((F.col("group_a") != F.col("group_b"))
               & ((F.col("group_b") == F.col("largest")) | (F.col("a") < F.col("b")))
               & _may_be_copies(least_percent) & (_first_slot() == F.col("slot")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(first, ["a", "b"], "left_anti"))
    more = confirmed(second, docs, least_percent)
    groups = connected_components(links.union(more))

    entry = signed.where("n_shingles > 0").join(
        signed.where("n_shingles > 0").groupBy("n_shingles", "sum", "mixed")
        .agg(F.min("doc_id").alias("id")), ["n_shingles", "sum", "mixed"]) \
        .select("doc_id", "n_shingles", "id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles",
                                                   F.col("doc_id").alias("id"))
    component = F.coalesce("component", "id")
    return entry.union(alone).join(groups, "id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"))


def grouped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate groups of all documents."""
    return link_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
