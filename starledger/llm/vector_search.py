"""Nearest vectors by counting collisions.

Every vector is projected onto random directions, and each shard of vectors
keeps one sorted array per direction. A query opens a window around its own
projection in each array. The windows widen step by step, and only what a step
adds is counted, so no wider table is ever built. A vector that lies in enough
of the windows is a likely neighbour and is measured in full. The search of a
shard ends when its nearest vectors so far lie within the radius that the
windows stand for, or when the windows hold the whole shard.

Any vector within the radius misses the needed number of windows with a
probability of about one in a hundred.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.checkpoints import kept

DIRECTIONS = 64
#: Half a window's width, as a multiple of the radius it stands for.
HALF_WIDTH = 1.5
WIDEN = 1.4
#: The first windows hold about a tenth of a shard.
FIRST_SHARE = 0.125
#: Queries that one pass over the vectors answers; they go to every task.
BLOCK_QUERIES = 8192


def needed_collisions(directions: int) -> int:
    """In how many windows a vector at exactly the radius lies, 99 times in 100."""
    share = math.erf(HALF_WIDTH / math.sqrt(2))
    return math.floor(directions * share - 2.33 * math.sqrt(directions * share * (1 - share)))


class SortedProjections:
    """A shard's vectors and, for each direction, their projections in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.ids, self.vectors = ids, vectors
        projected = (vectors @ directions).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        spread = float(projected.std(axis=1).mean())
        self.radius = max(FIRST_SHARE * spread / HALF_WIDTH, np.finfo(float).tiny)

    def _within(self, centre: np.ndarray, half: float) -> tuple[np.ndarray, np.ndarray]:
        """Where each direction's window begins and ends."""
        pairs = list(zip(self.sorted, centre))
        return (np.array([row.searchsorted(at - half, "left") for row, at in pairs]),
                np.array([row.searchsorted(at + half, "right") for row, at in pairs]))

    def nearest(self, own: int, query: np.ndarray, centre: np.ndarray, k: int
                ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, nearest first."""
        size, needed = len(self.ids), needed_collisions(len(centre))
        hits, measured = np.zeros(size, np.int64), self.ids == own
        ids, far = np.empty(0, np.int64), np.empty(0)
        radius = self.radius
        low, high = self._within(centre, 0.0)
        high = np.maximum(low, high)
        hits += np.bincount(self._between(low, high), minlength=size)
        while True:
            new_low, new_high = self._within(centre, HALF_WIDTH * radius)
            added = np.concatenate([self._between(new_low, low), self._between(high, new_high)])
            hits += np.bincount(added, minlength=size)
            low, high = new_low, new_high
            likely = np.flatnonzero((hits >= needed) & ~measured)
            measured[likely] = True
            ids = np.concatenate([ids, self.ids[likely]])
            far = np.concatenate([far, np.sqrt(((self.vectors[likely] - query) ** 2).sum(axis=1))])
            best = np.lexsort((ids, far))[:k]
            ids, far = ids[best], far[best]
            if (len(far) == k and far[-1] <= radius) or measured.all():
                return ids, far
            radius *= WIDEN

    def _between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.concatenate([row[a:b] for row, a, b in zip(self.order, low, high)])


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector in double precision of all rows that can be compared:
    it is not null, not zero, and has no null or non-finite component."""
    sound = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
            .where(F.col("vec_id").isNotNull() & sound & F.exists("v", lambda x: x != 0)))


def _ask(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows found to each query in each shard."""
    asked = np.stack(queries["v"].to_list())
    directions = np.random.default_rng(17).normal(size=(asked.shape[1], DIRECTIONS))
    shared = rows.sparkSession.sparkContext.broadcast((queries["vec_id"].to_numpy(), asked))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, asked = shared.value
        centres = asked @ directions
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
            shard = SortedProjections(batch.column("vec_id").to_numpy(), vectors, directions)
            for begin in range(0, len(own), 1024):
                found = [shard.nearest(*query, k) for query in zip(
                    own[begin:begin + 1024], asked[begin:begin + 1024], centres[begin:begin + 1024])]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(own[begin:begin + 1024], [len(ids) for ids, _ in found]),
                    "vec_id": np.concatenate([ids for ids, _ in found]),
                    "score": np.concatenate([far for _, far in found])})

    return rows.mapInArrow(search, "query_id long, vec_id long, score double")


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` (vec_id, embedding) to each query.

    ``queries`` has the same columns. Returns query_id, rank (from 1), vec_id and
    score (Euclidean distance), nearest first, ties to the smaller vec_id; fewer
    than ``k`` if there are fewer vectors. A query never finds a row with its own
    id. Vectors that are null, empty or zero or hold a null or non-finite component
    take no part. A repeated query is asked once; a repeated vector can be found
    each time. All vectors have the same number of components.

    Queries are answered in blocks of bounded size, each in one pass over the
    vectors, which are neither moved nor copied.
    """
    rows = kept(sound_vectors(vectors).withColumn("vec_id", F.col("vec_id").cast("long")))
    asked = kept(sound_vectors(queries).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                 .agg(F.min("v").alias("v")))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    found = None
    for block in range(blocks):
        here = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if here.empty:
            continue
        near = kept(_ask(rows, here, k))
        found = near if found is None else found.union(near)
    if found is None:
        found = rows.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest of all stored embeddings to every hundredth of them."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return search_vectors(vectors, vectors.where("vec_id % 100 = 0"))
