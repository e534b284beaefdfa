"""Short codes for vectors: each part of a vector becomes the number of its
nearest codebook entry.

The nearest entry is found exactly by slicing and intersecting. For every
dimension the entries' coordinates are sorted, and each place in that order
carries a bit mask of all entries before it. The entries within a radius of a
coordinate are then the difference of two masks, and the masks of all
dimensions, ANDed, leave the entries in a box around the part. Only these are
measured. A part whose best entry lies outside the radius is asked again with
that entry's distance, which no nearer entry can escape.

Components are whole numbers, so codebooks and errors do not depend on how the
rows are partitioned.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.checkpoints import kept

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Largest whole component; squared distances then fit into 64 bits.
LARGEST = 1 << 26
#: Parts compared at a time.
BLOCK_ROWS = 1024
#: Rows of one label are joined with its total in so many groups.
SPREAD = 16


class SlicedEntries:
    """Codebook entries (a matrix of whole numbers) sorted by each dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, order, axis=1)
        bits = np.zeros((width, count + 1, -(-count // 64)), np.uint64)
        bits[np.arange(width)[:, None], np.arange(1, count + 1), order // 64] = (
            np.uint64(1) << (order % 64).astype(np.uint64))
        self.before = np.bitwise_or.accumulate(bits, axis=1)
        gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
        gaps[np.arange(count), np.arange(count)] = np.iinfo(np.int64).max
        self.radius = math.isqrt(int(np.median(gaps.min(axis=1)))) + 1 if count > 1 else 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, entry), in order, of all entries that differ from a part by
        at most its ``radius`` in every dimension."""
        mask = np.full((len(parts), self.before.shape[2]), ~np.uint64(0))
        for at, (coordinates, before) in enumerate(zip(self.sorted, self.before)):
            low = np.searchsorted(coordinates, parts[:, at] - radius, "left")
            high = np.searchsorted(coordinates, parts[:, at] + radius, "right")
            mask &= before[high] ^ before[low]
        flags = np.unpackbits(mask.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(flags)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry; of equally
        near ones the first."""
        number, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        radius, asked = np.full(len(parts), self.radius), np.arange(len(parts))
        while len(asked):
            row, entry = self.within(parts[asked], radius[asked])
            far = ((parts[asked[row]] - self.entries[entry]) ** 2).sum(axis=1)
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            some = row[starts]
            least = np.minimum.reduceat(far, starts) if len(starts) else far
            best = np.flatnonzero(far == np.repeat(least, np.diff(starts, append=len(row))))
            number[asked[some]] = entry[best[np.searchsorted(best, starts)]]
            error[asked[some]] = least
            found = np.zeros(len(asked), bool)
            found[some] = least <= radius[asked[some]] ** 2
            wider = 2 * radius[asked]
            wider[some] = np.sqrt(least).astype(np.int64) + 1
            radius[asked] = wider
            asked = asked[~found]
        return number, error


def _nearest_entries(rows: np.ndarray, books: list[SlicedEntries]) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances (row, part) of whole vectors."""
    numbers = np.zeros((2, len(rows), len(books)), np.int64)
    parts = rows.reshape(len(rows), len(books), -1)
    for begin in range(0, len(rows), BLOCK_ROWS):
        block = slice(begin, begin + BLOCK_ROWS)
        for at, book in enumerate(books):
            numbers[:, block, at] = book.nearest(parts[block, at])
    return numbers[0], numbers[1]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``v`` of a batch, one row per vector."""
    flat = batch.column("v").flatten().to_numpy()
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"vector components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
    return flat.reshape(batch.num_rows, -1)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the vector in whole numbers, floor(1024 x), of all rows
    whose vector is not null, not empty and has only finite components."""
    sound = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
            .where(sound & (F.size("v") > 0))
            .withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE))))


def first_codebooks(rows: DataFrame) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as (part, entry, place)."""
    ids = [row.vec_id for row in rows.where("vec_id is not null").select("vec_id").distinct()
           .orderBy("vec_id").limit(ENTRIES).collect()]
    if not ids:
        return np.zeros((PARTS, 0, 0), np.int64)
    chosen = rows.where(F.col("vec_id") <= ids[-1]).groupBy("vec_id").agg(F.min("v").alias("v"))
    start = np.array([row.v for row in chosen.orderBy("vec_id").collect()], np.int64)
    if start.shape[1] % PARTS:
        raise ValueError(f"vectors must have a multiple of {PARTS} components")
    return start.reshape(len(start), PARTS, -1).transpose(1, 0, 2)


def improve_codebooks(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move every entry to the floor of the mean of the parts it is nearest to.
    Tasks return sums per entry, so the driver receives no rows."""
    sliced = [SlicedEntries(book) for book in books]
    width = books.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch)
            numbers, _ = _nearest_entries(values, sliced)
            for part in range(len(sliced) if len(values) else 0):
                order = np.argsort(numbers[:, part], kind="stable")
                entry, starts, count = np.unique(numbers[order, part], return_index=True,
                                                 return_counts=True)
                sums = np.add.reduceat(values[order, part * width:(part + 1) * width], starts)
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(sums.size, part), "entry": np.repeat(entry, width),
                    "place": np.tile(np.arange(width), len(entry)),
                    "n": np.repeat(count, width), "total": sums.ravel()})

    means = (rows.select("v").mapInArrow(add, "part long, entry long, place long, n long, total long")
             .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
             .toPandas())
    moved = books.copy()
    moved[means["part"], means["entry"], means["place"]] = means["total"] // means["n"]
    return moved


def code_vectors(vectors: DataFrame) -> DataFrame:
    """Compress all vectors (vec_id, embedding, label) to one byte for each quarter.

    Returns vec_id, code (two hex digits per quarter), error (squared distance
    between the whole-number vector and what its code stands for), label_error
    (errors summed over the label; null labels count as one) and codebooks_sha256
    (digest of the codebooks' components, joined by commas).

    Vectors that are null or empty or hold a null or non-finite component are left
    out. A repeated row is coded again each time. All vectors have the same
    number of components, a multiple of four; an empty table gives no rows.
    """
    rows = kept(whole_vectors(vectors))
    books = first_codebooks(rows)
    for _ in range(ROUNDS if books.size else 0):
        books = improve_codebooks(rows, books)
    sliced = [SlicedEntries(book) for book in books] if books.size else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, errors = _nearest_entries(_matrix(batch), sliced)
            digits = numbers.astype(np.uint8).tobytes().hex()
            step = 2 * PARTS
            codes = [digits[at:at + step] for at in range(0, len(digits), step)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()),
                 pa.array(errors.sum(axis=1))], ["vec_id", "label", "code", "error"])

    schema = T.StructType([rows.schema["vec_id"], rows.schema["label"],
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    coded = kept(rows.mapInArrow(encode, schema)).withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD)))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    own = F.col("label").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("group"))
    return coded.join(totals, own).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def coded_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all stored embeddings."""
    return code_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
