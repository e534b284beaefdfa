"""Near-duplicate vectors with a flat graph searched from medoids.

Vectors are dealt to the two nearest of a set of centres, so that the shards
overlap. A shard that is still too large is split by further centres. In each shard every vector is linked to neighbours in different
directions: of all others, nearest first, each that is closer to a chosen
neighbour than to the vector is pruned. From any vector some neighbour is then
nearer to any other one, so a walk can enter and leave every group, however
large. The lists of all shards are united. A greedy
search then walks from the shard's medoid towards every vector and, once there,
goes on from everything within range until nothing new is.

Two near vectors can still miss each other between the shards. The search is
therefore repeated with other centres, each time missing only a part of what was
missed before, until it joins nothing more. It finds which vectors belong
together; inside these groups all links are then counted exactly, in double
precision and in blocks of bounded size. At last an audit compares a sample of
vectors with all others, those in small groups apart from those in large ones.
Only if too few of their links are found are all vectors compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.checkpoints import kept
from starledger.llm.components import connected_components

SHARD_ROWS = 1000
#: At most so many centres, 2 MB at 64 dimensions, go to every task.
MOST_CENTRES = 4096
#: Each vector lies in the shards of so many centres.
OVERLAP = 2
#: The search is repeated at most so often; each time finds most of what is left.
MOST_SEARCHES = 10
BLOCK_ROWS = 2048
#: A search compares so many numbers at a time.
BLOCK_VALUES = 1 << 23
#: Vectors compared with all others, of small and of large groups each.
AUDITED = 1024
SMALL_GROUP = 8


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the vector scaled to length 1 of all rows (vec_id,
    embedding, label) that can have links: label and vector are not null, and the
    vector has no null or non-finite component and is not zero."""
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    largest = F.array_max(F.transform("v", F.abs))  # scaled first, so that squares stay finite
    scaled = F.transform("v", lambda x: x / F.col("largest"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return (vectors.where(F.col("label").isNotNull() & sound)
            .select("vec_id", "label", values.alias("v")).withColumn("largest", largest)
            .where("largest > 0").withColumn("v", scaled)
            .withColumn("length", length)
            .select("vec_id", "label", F.transform("v", lambda x: x / F.col("length")).alias("v")))


def _centres(entries: DataFrame, shard_rows: int, search: int) -> dict:
    """For each label, vectors drawn by their ids, others for each ``search``, so many
    that shards have about ``shard_rows``; dense regions get their share of them."""
    total = entries.count()
    wanted = min(MOST_CENTRES, 1 + OVERLAP * total // shard_rows)
    share = int((1 << 30) * min(1.0, wanted / max(total, 1)))
    drawn = entries.where(F.pmod(F.xxhash64("id", F.lit(search)), F.lit(1 << 30)) < share).limit(2 * MOST_CENTRES)
    centres: dict = {}
    for row in drawn.select("label", "v").orderBy("id").toLocalIterator():
        centres.setdefault(row["label"], []).append(row["v"])
    return {label: np.array(rows) for label, rows in centres.items()}


def _deal(entries: DataFrame, centres: dict) -> DataFrame:
    """Each entry in the shards of its nearest centres. A label without a centre is
    one shard."""
    shared = entries.sparkSession.sparkContext.broadcast(centres)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, group in batch.groupby("label"):
                known = shared.value.get(label)
                if known is None or len(known) == 1:
                    yield group.assign(shard=0)
                    continue
                near = np.argsort(-np.stack(group["v"].to_list()) @ known.T, axis=1, kind="stable")
                for place in range(min(OVERLAP, len(known))):
                    yield group.assign(shard=near[:, place])

    return entries.mapInPandas(deal, "id long, label long, v array<double>, shard int")


def _parts(x: np.ndarray) -> Iterator[np.ndarray]:
    """The rows of a shard in parts of bounded size. A larger one is split between
    two further centres; the third of its rows in the middle goes to both sides."""
    waiting = [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= 2 * SHARD_ROWS:
            yield rows
            continue
        one, other = x[np.random.default_rng(len(rows)).choice(rows, 2, replace=False)]
        across = rows[np.argsort(x[rows] @ (one - other), kind="stable")]
        third = len(rows) // 3
        waiting += [np.sort(across[:-third]), np.sort(across[third:])]


def _prune(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, neighbour): of all other rows, nearest first, those not closer
    to an earlier chosen one than to the row's own vector."""
    near, found = x @ x.T, []
    for begin in range(0, len(x), 256):
        rows = np.arange(begin, min(begin + 256, len(x)))
        to_own = near[rows]
        open_ = to_own.copy()
        open_[np.arange(len(rows)), rows] = -np.inf
        while len(rows):
            at = open_.argmax(axis=1)
            left = open_[np.arange(len(rows)), at] > -np.inf
            if not left.all():
                rows, at, to_own, open_ = rows[left], at[left], to_own[left], open_[left]
            found.append((rows, at))
            open_[near[at] > to_own] = -np.inf
            open_[np.arange(len(rows)), at] = -np.inf
    row, neighbour = zip(*found)
    return np.concatenate(row), np.concatenate(neighbour)


def build_graph(shards: DataFrame) -> DataFrame:
    """The united neighbour lists (id, neighbours) of all shards; neighbours have
    each other in their lists."""

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id")
        ids, every, found = shard["id"].to_numpy(), np.stack(shard["v"].to_list()), []
        for rows in _parts(every):
            part, x = ids[rows], every[rows].astype(np.float32)
            row, other = _prune(x)
            both = np.unique(np.concatenate([row * len(x) + other, other * len(x) + row]))
            row, other = np.divmod(both, len(x))
            found += zip(part, np.split(part[other], np.searchsorted(row, np.arange(1, len(x)))))
        return pd.DataFrame(found, columns=["id", "neighbours"])

    lists = shards.groupBy("label", "shard").applyInPandas(build, "id long, neighbours array<long>")
    return lists.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))


def _steps(starts: np.ndarray, others: np.ndarray, rows: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """All neighbours of ``rows``, each with its place in ``rows``. Those of row i
    are ``others[starts[i]:starts[i + 1]]``."""
    n = starts[rows + 1] - starts[rows]
    place = np.repeat(np.arange(len(rows)), n)
    return place, others[np.arange(len(place)) + np.repeat(starts[rows] - np.cumsum(n) + n, n)]


def _walk(x: np.ndarray, starts: np.ndarray, others: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where greedy walks from the medoid towards the rows ``asked`` end."""
    medoid = int((x @ x.mean(axis=0)).argmax())
    at, close = np.full(len(asked), medoid), x[asked] @ x[medoid]
    going = np.arange(len(asked))
    while len(going):
        place, other = _steps(starts, others, at[going])
        walk = going[place]
        near = np.einsum("ij,ij->i", x[asked[walk]], x[other])
        order = np.lexsort((near, walk))
        best = order[np.diff(walk[order], append=-1) != 0]
        best = best[near[best] > close[walk[best]]]
        going = walk[best]
        at[going], close[going] = other[best], near[best]
    return at


def _within_range(x: np.ndarray, starts: np.ndarray, others: np.ndarray, least: float
                  ) -> np.ndarray:
    """Which rows a search for each row finds within range: from where its walk
    ends it goes on from every vector within range, however many there are."""
    found = np.zeros((len(x), len(x)), bool)
    block = BLOCK_VALUES // x.size + 1
    for begin in range(0, len(x), block):
        asked = np.arange(begin, min(begin + block, len(x)))
        hits = found[begin:begin + block]
        place, other = np.arange(len(asked)), _walk(x, starts, others, asked)
        seen = np.zeros(hits.shape, bool)
        while len(place):
            fresh = np.zeros(hits.shape, bool)
            fresh[place, other] = True
            fresh &= ~seen
            seen |= fresh
            place, other = np.nonzero(fresh)
            near = np.einsum("ij,ij->i", x[asked[place]], x[other]) >= least
            place, other = place[near], other[near]
            hits[place, other] = True
            step, other = _steps(starts, others, other)
            place = place[step]
    return found


def _first_joined(linked: np.ndarray) -> np.ndarray:
    """For each row the first one that it is linked with, directly or through others."""
    linked = linked | linked.T
    first = np.full(len(linked), -1)
    for row in range(len(linked)):
        new = np.array([row] if first[row] < 0 else [], int)
        while len(new):
            first[new] = row
            new = np.flatnonzero(linked[new].any(axis=0) & (first < 0))
    return first


def search_graph(shards: DataFrame, graph: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join what a search of the graph finds within ``least``.
    Each vector is linked to the first of its group in the shard, so that there
    are no more links than vectors."""

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id")
        every, found = np.stack(shard["v"].to_list()), []
        for rows in _parts(every):  # the same as the graph was built in
            part, x = shard.iloc[rows], every[rows]
            ids = part["id"].to_numpy()
            owner = np.repeat(np.arange(len(part)), part["neighbours"].map(len))
            other = np.concatenate(part["neighbours"].to_list()).astype(np.int64)
            at = np.minimum(np.searchsorted(ids, other), len(ids) - 1)
            inside = ids[at] == other
            owner, at = owner[inside], at[inside]
            starts = np.searchsorted(owner, np.arange(len(part) + 1))
            first = _first_joined(_within_range(x, starts, at, least))
            found.append(pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(len(part))])
        return pd.concat(found)

    return shards.join(graph, "id").groupBy("label", "shard").applyInPandas(search, "a long, b long")


def _block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """The rows (id, ...) of each ``key`` in blocks, once for every pair of blocks
    (``low``, ``high``) that theirs is in."""
    blocks = rows.groupBy(key).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = rows.join(blocks, key).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def compare_all(entries: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all entries of a label within ``least``, found by
    comparing each with every other."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        x, ids = np.stack(part["v"].to_list()), part["id"].to_numpy()
        first = _first_joined(x @ x.T >= least)
        return pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(len(part))]

    return _block_pairs(entries, "label").groupBy("label", "low", "high").applyInPandas(
        compare, "a long, b long")


def count_links(groups: DataFrame, least: float) -> DataFrame:
    """How many copies each entry (group, id, v, copies) of a group is linked to,
    its own left out, by comparing the group's blocks of rows with each other."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        x, copies = np.stack(part["v"].to_list()), part["copies"].to_numpy()
        left = np.flatnonzero(part["block"] == part["low"])
        right = np.flatnonzero(part["block"] == part["high"])
        total = np.zeros(len(part), np.int64)
        for begin in range(0, len(left), 512):
            rows = left[begin:begin + 512]
            near = x[rows] @ x[right].T >= least
            total[rows] += near @ copies[right]
            if part["low"].iat[0] != part["high"].iat[0]:
                total[right] += near.T @ copies[rows]
        return pd.DataFrame({"id": part["id"], "linked": total})

    return (_block_pairs(groups, "group").groupBy("group", "low", "high").applyInPandas(compare, "id long, linked long")
            .groupBy("id").agg(F.sum("linked").alias("linked")))


def audit(entries: DataFrame, groups: DataFrame, least: float) -> float:
    """The share of a vector's links that lie inside its group, on average over a
    sample of vectors with links, which are compared with every entry. Vectors
    with few links count apart from those with many; the lower share is returned."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    placed = kept(entries.join(groups.join(sizes, "component"), "id", "left").select(
        "id", "label", "v", F.coalesce("component", "id").alias("group"),
        (F.coalesce("size", F.lit(1)) > SMALL_GROUP).alias("large")))
    totals = {row["large"]: row["count"] for row in placed.groupBy("large").count().collect()}
    draw = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30))
    share = {large: int((1 << 30) * min(1.0, AUDITED / n)) for large, n in totals.items()}
    sample = placed.where(draw < F.when(F.col("large"), share.get(True, 0))
                          .otherwise(share.get(False, 0))).select("label", "group", "v").toPandas()
    if sample.empty:
        return 1.0
    asked = entries.sparkSession.sparkContext.broadcast(
        (sample["label"].to_numpy(), sample["group"].to_numpy(), np.stack(sample["v"].to_list())))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels, groups, x = asked.value
        links, found = np.zeros((2, len(x)), np.int64)
        for batch in batches:
            near = (np.stack(batch["v"].to_list()) @ x.T >= least)
            near &= batch["label"].to_numpy()[:, None] == labels
            links += near.sum(axis=0)
            found += (near & (batch["group"].to_numpy()[:, None] == groups)).sum(axis=0)
        yield pd.DataFrame({"asked": np.arange(len(x)), "links": links, "found": found})

    counts = placed.select("label", "group", "v").mapInPandas(
        compare, "asked long, links long, found long").groupBy("asked").agg(
        F.sum("links").alias("links"), F.sum("found").alias("found")).toPandas()
    links, found = counts["links"] - 1, counts["found"] - 1  # each is near itself
    shares = (found / links)[links > 0].groupby(links >= SMALL_GROUP).mean()
    return float(shares.min()) if len(shares) else 1.0


def find_groups(entries: DataFrame, least: float, shard_rows: int) -> DataFrame:
    """Rows (id, component) of all entries that searches of the graph link with
    others. They end with one that joins nothing more."""
    groups = entries.sparkSession.createDataFrame([], "id long, component long")
    before = (0, 0)
    for search in range(MOST_SEARCHES):
        centres = _centres(entries, shard_rows, search)
        shards = kept(_deal(entries, centres))
        links = search_graph(shards, build_graph(shards), least)
        groups = kept(connected_components(links.union(groups)))
        # a link between groups, or with a new vector, changes one of these
        state = tuple(groups.agg(F.count(F.lit(1)), F.count_if(F.col("id") == F.col("component"))).first())
        one_shard_each = all(len(known) == 1 for known in centres.values())
        if state == before or one_shard_each:  # another search would be the same
            break
        before = state
    return groups


def link_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.98,
                 shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (true for that vector) for every id of
    ``vectors`` (vec_id, embedding, label). Vectors that are null,
    zero or hold a null or non-finite component, and those without a label, are
    linked with nothing and kept. Repeated rows count once. If an id stands for
    different vectors, it gets the most links and the smallest component of them.
    The vectors of one label have one length.
    """
    units = kept(unit_vectors(vectors).withColumn("label", F.col("label").cast("long")).distinct())
    entries = kept(units.groupBy("label", "v").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .select("id", "label", "v", "copies"))
    bare = entries.drop("copies")
    groups = find_groups(bare, least, shard_rows)
    if audit(bare, groups, least) < recall:
        groups = connected_components(compare_all(bare, least))
    grouped = entries.join(groups.withColumnRenamed("component", "group"), "id")
    counted = count_links(grouped.select("group", "id", "v", "copies"), least)
    found = entries.join(groups, "id", "left").join(counted, "id", "left").select(
        "label", "v", F.coalesce("component", "id").alias("component"),
        (F.coalesce("linked", "copies") - 1).alias("n_links"))
    own = units.join(found, ["label", "v"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").distinct().join(own, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate groups of all stored embeddings."""
    return link_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
