"""Vector codes and vector search against brute force on small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np

from starledger.llm.vector_codes import SlicedEntries, code_vectors
from starledger.llm.vector_search import search_vectors

VECTOR = "vec_id long, embedding array<double>, label int, code string, v int"


def _rows(x, labels, first=0):
    """Made-up vectors with further columns whose names the operators use themselves."""
    return [(first + i, row.tolist(), label, "x", 1) for i, (row, label) in enumerate(zip(x, labels))]


def _unusable(dimensions):
    return [(9001, None, 1, "x", 1), (9002, [float("nan")] * dimensions, 1, "x", 1),
            (9003, [None] * dimensions, None, "x", 1), (9004, [], 1, "x", 1),
            (9005, [float("inf")] * dimensions, 1, "x", 1)]


def _codes(x):
    """Codes, errors and codebooks of ``x`` by comparing every part with every entry."""
    parts = np.floor(1024 * x).astype(np.int64).reshape(len(x), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    for last in [False] * 4 + [True]:
        far = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        numbers = far.argmin(axis=2)
        for part in range(0 if last else 4):
            for entry in set(numbers[:, part]):
                own = parts[numbers[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    return [bytes(row.tolist()).hex() for row in numbers], far.min(axis=2).sum(axis=1), books


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    x = np.vstack([draw.normal(size=(500, 16)), np.zeros((20, 16)), np.ones((20, 16))])
    x = draw.permutation(x)
    labels = [None if i % 7 == 0 else i % 3 for i in range(len(x))]
    vectors = spark.createDataFrame(_rows(x, labels) + _unusable(16), VECTOR)
    codes, errors, books = _codes(x)
    totals = {label: sum(e for e, own in zip(errors, labels) if own == label) for label in set(labels)}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in code_vectors(vectors.repartition(5)).collect()}
    assert got == {i: (codes[i], errors[i], totals[labels[i]], digest) for i in range(len(x))}


def test_codes_of_few_repeated_and_no_vectors(spark):
    x = np.array([[0.5, -0.25, 2.0, 1.0], [0.0, 0.0, 0.0, 0.0]])
    vectors = spark.createDataFrame(_rows(x, [1, 1]), VECTOR)
    assert {(r.vec_id, r.code, r.error) for r in code_vectors(vectors.union(vectors)).collect()} == {
        (0, "00000000", 0), (1, "01010101", 0)}
    assert code_vectors(vectors.union(vectors)).count() == 4
    assert code_vectors(vectors.limit(0)).count() == 0


def test_nearest_entry_with_ties_and_far_parts():
    entries = np.array([[5, 5], [0, 0], [0, 0], [9, -9], [5, 5]])
    parts = np.array([[0, 0], [5, 5], [100_000, 3], [4, -4], [-70, -70]])
    number, error = SlicedEntries(entries).nearest(parts)
    far = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (number == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()


def _nearest(x, ids, query, k):
    far = np.sqrt(((x - query[1]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, far)) if ids[i] != query[0]][:k]
    return [(int(ids[i]), far[i]) for i in order]


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    near = np.repeat(draw.normal(size=(40, 24)), 30, axis=0)
    x = draw.permutation(np.vstack([near + draw.normal(size=near.shape) * 0.2,
                                    draw.normal(size=(2000, 24)), np.ones((50, 24))]))
    ids = np.arange(len(x))
    vectors = spark.createDataFrame(
        _rows(x, ids.tolist()) + _unusable(24) + [(9006, [0.0] * 24, 1, "x", 1)], VECTOR).repartition(3)
    rows = search_vectors(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 9000")).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, len(x), 20))
    expected = {i: _nearest(x, ids, (i, x[i]), 10) for i in got}
    assert sum(len(set(got[i]) & set(expected[i])) for i in got) >= 0.97 * 10 * len(got)
    assert [r.rank for r in sorted(rows, key=lambda r: (r.query_id, r.rank))] == list(range(1, 11)) * len(got)
    copies = [i for i in got if (x[i] == 1).all()]
    assert copies and all(got[i] == expected[i] for i in copies)  # ties go to the smaller id


def test_search_among_few_vectors(spark):
    x = np.array([[1.0, 0.0], [0.0, 1.0], [3.0, 4.0]])
    vectors = spark.createDataFrame(_rows(x, [1, 1, 1]), VECTOR)
    rows = search_vectors(vectors, vectors.where("vec_id = 0").union(vectors.where("vec_id = 0"))).collect()
    assert [(r.rank, r.vec_id) for r in sorted(rows, key=lambda r: r.rank)] == [(1, 1), (2, 2)]
    assert search_vectors(vectors.limit(0), vectors).count() == 0
    assert search_vectors(vectors, vectors.limit(0)).count() == 0
