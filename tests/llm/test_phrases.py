"""Fixed phrases against a plain count of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from starledger.llm.count_automata import CountAutomaton, merged, union
from starledger.llm.phrases import find_phrases

CUT, WORD = re.compile(r"[.,;:!?\n\x0b\x0c\r]"), re.compile(r"[^ \t]+")
LOWER = {65 + i: 97 + i for i in range(26)}


def _phrases(rows, at_least, covered, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in CUT.split((text or "").translate(LOWER)):
            words = WORD.findall(piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if p[i:j] != p and 100 * a >= covered * f[p[i:j]]}
        scored = []
        for p in set(frequent) - inner:
            a = f[p]
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return found


def _texts(seed, n):
    """Made-up texts in which some phrases stand far more often than their words."""
    draw = random.Random(seed)
    fixed = ["New York City", "ad hoc", "Éa ça va", "one two three four five"]
    word = lambda: draw.choice(fixed) if draw.random() < 0.2 else draw.choice("abcdefghiü") * draw.randrange(1, 3)
    return ["".join(word() + draw.choice([" ", " ", " ", "\t", ", ", ".", "\n", " \r\n "])
                    for _ in range(draw.randrange(60))) for _ in range(n)]


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(5)
    rows = [(text, draw.choice(["en", "fr", None, "", "und"])) for text in _texts(3, 600)]
    rows += [(None, "en"), ("", "en"), ("One", None), ("x " * 30_000, "fr"), ("only here", "de")] + rows[:50]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows],
                                 "text string, lang string, n int, phrase string").repartition(6)
    for settings in ({"at_least": 5}, {"at_least": 12, "covered": 40, "best": 7}):
        got = {tuple(r) for r in find_phrases(docs, **settings).collect()}
        assert got == _phrases(rows, **{"at_least": 5, "covered": 80, "best": 2000, **settings})
        assert len(got) > 20
    assert find_phrases(docs.limit(0)).count() == 0


def test_automata_hold_and_add_up_counts():
    draw = np.random.default_rng(4)
    shards = []
    for _ in range(3):
        rows = draw.integers(1, 6, (400, 4)).astype(np.uint64)
        rows[np.arange(4) >= draw.integers(1, 5, 400)[:, None]] = 0
        shards.append(rows)
    expected = Counter(tuple(row) for rows in shards for row in rows.tolist())
    automata = [CountAutomaton.unpack(CountAutomaton(*merged(rows, np.ones(len(rows), np.int64))).pack())
                for rows in shards]
    every = union(automata)
    paths, counts = every.sequences()
    assert {tuple(p): n for p, n in zip(paths.tolist(), counts.tolist())} == expected
    asked = np.array([*expected, (9, 0, 0, 0), (1, 1, 9, 0), (5, 9, 1, 1)], np.uint64)
    assert every.find(asked).tolist() == [*expected.values(), 0, 0, 0]


def test_equal_endings_are_stored_once():
    rows = np.array([[first, 7, last] for first in (1, 2, 3) for last in (4, 5)], np.uint64)
    automaton = CountAutomaton(*merged(rows, np.ones(6, np.int64)))
    assert [len(level.symbols) for level in automaton.levels] == [3, 1, 2]
