"""A quality classifier by co-training on two views of a document.

One classifier sees the text: which telling words it has and how it is
written. The other sees the page's metadata: source, language and length.
Both learn from labelled documents. Then, round by round, each learns from all
unlabelled documents that the other is sure about. Their scores are calibrated on
labelled documents that neither has seen and combined into the probability that a
document is good.

Only the labelled documents are a bounded sample. What the unlabelled ones teach is
added up by the tasks that hold them, so the driver receives sums and no documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.checkpoints import added_up, kept, task_per_core
from starledger.llm.words import MARKS, slices, words_of

TELLING_WORDS = 256
METADATA_CLASSES = 128
ROUNDS = 4
#: Documents whose views a task holds as matrices at a time.
BLOCK_ROWS = 1024


def _ascii(wanted) -> np.ndarray:
    return np.array([c < 128 and wanted(chr(c)) for c in range(256)])


#: Kinds of characters whose shares describe how a text is written.
KINDS = (_ascii(str.isupper), _ascii(str.isdigit), _ascii(lambda c: c in "#*$%&|<>"),
         _ascii(lambda c: c == "!"), _ascii(lambda c: c in ".,;:?"), _ascii(str.isspace))


def _text_view(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Of each text: its distinct words, and measures of its style."""
    words = words_of(texts, fold_case=True, breaks=MARKS)
    distinct = [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    n_words = np.diff(words.bounds)
    n_bytes = np.diff(words.offsets)
    style = [np.log1p(n_words), np.log1p([len(d) for d in distinct]),
             np.log1p(n_bytes / (1 + n_words))]
    for kind in KINDS:
        so_far = np.concatenate([[0], np.cumsum(kind[words.data])])
        share = np.diff(so_far[words.offsets]) / (1 + n_words)
        style += [np.minimum(share, 3), np.log1p(20 * share)]
    return distinct, np.stack(style, axis=1)


def _metadata_view(batch: pd.DataFrame) -> np.ndarray:
    """One indicator each for the source, the language and the length."""
    found = np.zeros((len(batch), METADATA_CLASSES))
    rows = np.arange(len(batch))
    for column, least, classes in (("source", 0, 64), ("lang", 64, 32)):
        values = batch[column].fillna("").astype(str)
        hashed = pd.util.hash_array(values.to_numpy(dtype=object), categorize=True)
        found[rows, least + (hashed % np.uint64(classes)).astype(int)] = 1
    length = np.log2(1 + np.maximum(batch["n_chars"].fillna(0).to_numpy(float), 0))
    found[rows, 96 + np.minimum(length, 31).astype(int)] = 1
    return found


def lesson_of(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What rows with the labels ``y`` say about a logistic regression: the slope and
    the curvature of their loss as one array, which adds up over rows."""
    x = np.column_stack([x, np.ones(len(x))])
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
    return np.concatenate([x.T @ (p - y), curve.ravel()])


def _step(weights: np.ndarray, lesson: np.ndarray, penalty: float) -> np.ndarray:
    """The weights, the constant last, after one Newton step of a ridge regression."""
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    slope, curve = lesson[:len(weights)], lesson[len(weights):].reshape(len(weights), -1)
    return weights - np.linalg.solve(curve + np.diag(ridge), slope + ridge * weights)


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant last."""
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(25):
        before, weights = weights, _step(weights, lesson_of(x, y, weights), penalty)
        if np.abs(weights - before).max() < 1e-4:
            break
    return weights


def _logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _has_words(distinct: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """Which of ``words`` (sorted hashes) each text has."""
    found = np.zeros((len(distinct), len(words)))
    if len(words) and distinct:
        owner = np.repeat(np.arange(len(distinct)), [len(d) for d in distinct])
        every = np.concatenate(distinct)
        at = np.minimum(np.searchsorted(words, every), len(words) - 1)
        hit = words[at] == every
        found[owner[hit], at[hit]] = 1
    return found


@dataclass
class CoTrained:
    """Both views' weights and the weights of their combination."""

    words: np.ndarray
    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray


def _telling_words(docs: DataFrame, ids: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The words whose presence differs most clearly between the good and the bad of
    the documents ``ids`` (in order). Counted where the documents are."""
    shared = docs.sparkSession.sparkContext.broadcast((ids, good))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, good = shared.value
        for batch in batches:
            own = np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), ids)
            for part in slices(batch.filter(pa.array(own)), "text"):
                distinct, _ = _text_view(part.column("text"))
                label = good[np.searchsorted(ids, part.column("doc_id").to_numpy())]
                words, at = np.unique(np.concatenate(distinct), return_inverse=True)
                label = np.repeat(label, [len(d) for d in distinct])
                yield pa.RecordBatch.from_pydict({
                    "word": words.view(np.int64), "n": np.bincount(at, minlength=len(words)),
                    "good": np.bincount(at, label, len(words))})

    share = float(good.mean())
    n, n_good = F.sum("n"), F.sum("good")
    surprise = F.abs(n_good - n * share) / F.sqrt(n * (share * (1 - share)) + 1)
    best = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        count, "word long, n long, good double").groupBy("word").agg(
        n.alias("n"), surprise.alias("surprise")).where("surprise >= 4 and n >= 5").orderBy(
        F.desc("surprise"), "word").limit(TELLING_WORDS).toPandas()
    return np.sort(best["word"].to_numpy(np.int64).view(np.uint64))


def both_views(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """doc_id and both views of every document, in about a hundred bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                distinct, style = _text_view(part.column("text"))
                metadata = _metadata_view(part.select(["source", "lang", "n_chars"]).to_pandas())
                has = np.packbits(_has_words(distinct, shared.value).astype(bool), axis=1)
                columns = (has, style.astype(np.float32), np.packbits(metadata.astype(bool), axis=1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array([row.tobytes() for row in rows], pa.binary())
                                              for rows in columns)], ["doc_id", "words", "style", "metadata"])

    return docs.mapInArrow(view, "doc_id long, words binary, style binary, metadata binary")


def unpacked_views(rows: pd.DataFrame, n_words: int) -> dict[str, np.ndarray]:
    """The views that :func:`both_views` packed, as matrices."""
    def matrix(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name]), kind).reshape(len(rows), -1)

    has = np.unpackbits(matrix("words", np.uint8), axis=1, count=n_words) if n_words else np.empty((len(rows), 0))
    return {"text": np.hstack([has, matrix("style", np.float32)]).astype(float),
            "metadata": np.unpackbits(matrix("metadata", np.uint8), axis=1).astype(float)}


def taught_by_others(views: DataFrame, weights: dict[str, np.ndarray], n_words: int, sure: float) -> dict[str, np.ndarray]:
    """For each view how many documents the other is sure about, and the sum of what
    these say. Sums are added up in steps, so that the driver receives few."""
    shared = views.sparkSession.sparkContext.broadcast(weights)
    least = np.log(sure / (1 - sure))

    def teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {name: np.zeros(1 + len(w) + len(w) ** 2) for name, w in shared.value.items()}
        for rows in (batch.iloc[at:at + BLOCK_ROWS] for batch in batches for at in range(0, len(batch), BLOCK_ROWS)):
            x = unpacked_views(rows, n_words)
            said = {name: _logit(view, shared.value[name]) for name, view in x.items()}
            for own, other in (("text", "metadata"), ("metadata", "text")):
                certain = np.abs(said[other]) > least
                total[own][0] += certain.sum()
                total[own][1:] += lesson_of(x[own][certain], said[other][certain] > 0, shared.value[own])
        yield pd.DataFrame({name: [sums.tobytes()] for name, sums in total.items()})

    def add(a: tuple, b: tuple) -> tuple:
        return tuple((np.frombuffer(x) + np.frombuffer(y)).tobytes() for x, y in zip(a, b))

    sums = added_up(task_per_core(views).mapInPandas(teach, "text binary, metadata binary"), add)
    return {name: np.frombuffer(total) for name, total in zip(("text", "metadata"), sums)}


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = 12_000,
                sure: float = 0.97) -> CoTrained | None:
    """Fit on all documents, of which about ``labelled`` at most bring their label
    (doc_id, good boolean). In each round both views take one step towards the
    labels and towards what the other view is ``sure`` about; all such documents
    together weigh no more than the labelled ones. Returns None if the labels name
    no good or no bad document. Labels that are null or of unknown documents are
    ignored."""
    known = labels.dropna(subset=["doc_id", "good"]).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_and("good").cast("double").alias("good"))
    docs = _columns(docs)
    known = kept(known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < int(
        (1 << 20) * min(1.0, labelled / max(known.count(), 1)))
    sample = known.where(drawn).toPandas().sort_values("doc_id")
    ids, y = sample["doc_id"].to_numpy(), sample["good"].to_numpy()
    if len(set(y)) < 2:
        return None
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held[:] = False
    words = _telling_words(docs, ids[~held], y[~held])
    views = kept(both_views(docs, words).join(known, "doc_id", "left"))
    own = views.where(drawn & F.col("good").isNotNull()).dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    held, y = held[np.searchsorted(ids, own["doc_id"])], own["good"].to_numpy()
    x = unpacked_views(own, len(words))
    others = views.where("good is null").drop("good")
    penalty = {"text": 1.0, "metadata": 5.0}
    weights = {name: _fit_logistic(rows[~held], y[~held], penalty[name]) for name, rows in x.items()}
    for _ in range(ROUNDS):
        taught = taught_by_others(others, weights, len(words), sure)
        for name, (count, *_) in taught.items():
            lesson = taught[name][1:] * min(1.0, (~held).sum() / max(count, 1))
            lesson += lesson_of(x[name][~held], y[~held], weights[name])
            weights[name] = _step(weights[name], lesson, penalty[name])
    test = held if held.any() else ~held
    scores = np.column_stack([_logit(x[name][test], weights[name]) for name in ("text", "metadata")])
    return CoTrained(words, weights["text"], weights["metadata"],
                     _fit_logistic(np.clip(scores, -20, 20), y[test], 1.0))


def _columns(docs: DataFrame) -> DataFrame:
    """The views' columns; metadata that a table lacks counts as null."""
    kinds = {"source": "string", "lang": "string", "n_chars": "double"}
    return docs.select(F.col("doc_id").cast("long"), "text", *(
        (F.col(name) if name in docs.columns else F.lit(None)).cast(kind).alias(name)
        for name, kind in kinds.items()))


def _probabilities(part: pa.RecordBatch, model: CoTrained | None) -> np.ndarray:
    """Per text the probability of being good, by both views and by each alone."""
    distinct, style = _text_view(part.column("text"))
    empty = np.array([not len(d) for d in distinct], bool)
    if model is None:
        return np.repeat(np.where(empty, 0.0, 1.0)[:, None], 3, axis=1)
    metadata = pd.DataFrame({
        name: part.column(name).to_pandas() if name in part.schema.names else None
        for name in ("source", "lang", "n_chars")}, index=range(part.num_rows))
    logits = np.clip(np.column_stack([
        _logit(np.hstack([_has_words(distinct, model.words), style]), model.text),
        _logit(_metadata_view(metadata), model.metadata)]), -20, 20)
    logits = np.column_stack([_logit(logits, model.combined), logits])
    return np.where(empty[:, None], 0, 1 / (1 + np.exp(-logits)))


def score_quality(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """doc_id, the probability of being good (``score``), both views' own scores
    and ``kept`` (at least one half) for every row. Null and empty texts score 0
    and are not kept. Without a model everything else scores 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, _probabilities(part, shared.value).T)],
                    names=["doc_id", "score", "text_score", "metadata_score"])

    scored = _columns(docs).mapInArrow(
        score, "doc_id long, score double, text_score double, metadata_score double")
    return scored.withColumn("kept", F.col("score") >= 0.5)


def keep_good(docs: DataFrame, model: CoTrained | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(_probabilities(part, shared.value)[:, 0] >= least))

    return docs.mapInArrow(keep, docs.schema)


def good_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored labels as one: good is of quality and not toxic."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return labels.select("doc_id", ((F.col("quality") == 1)
                                    & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_quality(docs, fit_quality(docs, good_labels(spark, source_dir)))
