"""Operators on whole collections, against brute force on small made-up rows
and on the small extract."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_repeated_lines, keep_one_of_each_group, mix_to_weights
from starledger.llm import vector_copies
from starledger.llm.classifier import both_views, fit_quality, keep_good, lesson_of, score_quality, \
    taught_by_others, unpacked_views
from starledger.llm import line_copies
from starledger.llm.line_copies import remove_repeated_lines, repeated_lines
from starledger.llm.mixture import mix_sources
from starledger.llm.near_copies import link_copies
from starledger.llm.url_filter import Rule, filter_urls
from starledger.llm.vector_copies import audit, build_graph, link_vectors, search_graph

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string"


def _components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _families(seed, n, size, changes):
    """Made-up texts: each of ``n`` has ``size`` copies with some words changed."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    texts = []
    for _ in range(n):
        words = [word() for _ in range(60)]
        for _ in range(size):
            copy = list(words)
            for _ in range(draw.choice(changes)):
                copy[draw.randrange(60)] = word()
            texts.append(" ".join(copy))
    return texts


def _runs(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(spark):
    texts = [None, "", " ", "One two", "one TWO", "one two three", *_families(1, 12, 8, (0, 1, 2, 3))]
    sets = {i: _runs(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    rows = link_copies(spark.createDataFrame(list(enumerate(texts)), DOC)).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id)
               for r in rows)
    assert link_copies(spark.createDataFrame([], DOC)).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    lines = _families(2, 10, 6, (0, 3, 6, 9)) + ["a b", "b a", "", " ", "a"]
    random.Random(4).shuffle(lines)
    texts = [None, "", *("\n".join(lines[i:i + 5]) for i in range(0, len(lines), 5))]
    seen, expected = [], set()
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            words = set(WORD.findall(line))
            if words and any(100 * len(words & s) >= 75 * len(words | s) for s in seen):
                expected.add((i, k))
            seen.append(words)
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == expected
    left = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    for i, text in enumerate(texts):
        kept = None if text is None else "\n".join(
            line for k, line in enumerate(text.split("\n")) if (i, k) not in expected)
        assert left[i].text == kept
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_large_families_of_lines_need_few_comparisons(spark, monkeypatch):
    """Other lines come first with each of the rare words that the family shares."""
    groups = [" ".join(f"g{i}x{k}" for k in range(4)) for i in range(6)]
    others = [f"{rare} {group}" for rare, group in zip("abcdef", groups)]
    shared = " ".join(f"w{k}" for k in range(14))
    common = f"a b c d e f {shared}"
    filler = [" ".join([shared, *groups, *(f"f{i}x{k}" for k in range(38))]) for i in range(80)]
    family = [f"{common} own{i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(others + filler + family)), DOC)
    compared = []
    matched = line_copies._matched

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return matched(pairs, *rest)

    monkeypatch.setattr(line_copies, "_matched", counted)
    assert repeated_lines(docs).count() == 59
    assert sum(compared) < 10 * 60


def test_long_lines_at_the_limit_are_compared(spark):
    draw = random.Random(5)
    lines = []
    for n in (100, 129, 250, 257, 400, 900):  # on both sides of each width of a sketch
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]
        for changed in (0, n // 7, n // 7 + 1):
            lines.append(words[changed:] + [f"x{draw.randrange(10 ** 6)}" for _ in range(changed)])
        lines += [words[:-(-3 * n // 4)], words[:-(-3 * n // 4) - 1]]
    sets = [set(line) for line in lines]
    expected = {(i, 0) for i, s in enumerate(sets)
                if any(100 * len(s & t) >= 75 * len(s | t) for t in sets[:i])}
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], DOC)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == expected


@pytest.mark.parametrize("shard_rows", [2000, 40])
def test_linked_vectors_equal_brute_force(spark, shard_rows):
    draw = np.random.default_rng(6)
    rows = []
    for base in draw.normal(size=(60, 16)):
        rows += [(base + draw.normal(size=16) * 0.08).tolist() for _ in range(5)]
    rows += [rows[0], rows[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    labels = [None if i % 50 == 7 else i % 2 for i in range(len(rows))]
    x = np.array([r if r and r[0] is not None else [0.0] * 16 for r in rows])
    x = np.nan_to_num(x)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    near = x @ x.T >= 0.93
    links = [(a, b) for a, b in zip(*np.nonzero(near)) if a != b
             and labels[a] is not None and labels[a] == labels[b]]
    expected = _components(range(len(rows)), links)
    n_links = np.bincount([a for a, _ in links], minlength=len(rows))
    vectors = spark.createDataFrame(list(zip(range(len(rows)), rows, labels)),
                                    "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in link_vectors(vectors, shard_rows=shard_rows).collect()}
    assert len(got) == len(rows)
    right = sum(got[i] == (n_links[i], expected[i]) for i in got)
    assert right >= 0.95 * len(rows)


def _linked(spark, x, **settings):
    """n_links and component_id of made-up vectors of one label, and by brute force."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in zip(*np.nonzero(x @ x.T >= 0.93)) if a != b]
    n_links = np.bincount([a for a, _ in links], minlength=len(x))
    expected = _components(range(len(x)), links)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)],
                                 "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(rows, **settings).collect()}
    return got, {i: (n_links[i], expected[i]) for i in expected}


def test_small_groups_beside_a_large_one(spark):
    draw = np.random.default_rng(1)
    large = draw.normal(size=32) + draw.normal(size=(200, 32)) * 0.1
    pairs = np.repeat(draw.normal(size=(200, 32)), 2, axis=0) + draw.normal(size=(400, 32)) * 0.1
    got, expected = _linked(spark, draw.permutation(np.vstack([large, pairs])))
    assert got == expected


def test_groups_joined_by_weak_links(spark):
    draw = np.random.default_rng(2)
    base = np.eye(32)[:2]
    base[1] = 0.945 * base[0] + math.sqrt(1 - 0.945 ** 2) * base[1]
    x = np.repeat(base, 40, axis=0) + draw.normal(size=(80, 32)) * 0.005
    got, expected = _linked(spark, draw.permutation(x))
    assert got == expected and {component for _, component in got.values()} == {0}


def test_pairs_near_the_limit(spark):
    draw = np.random.default_rng(5)
    one, across = draw.normal(size=(2, 5000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    across -= (across * one).sum(axis=1, keepdims=True) * one
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    cosine = draw.uniform(0.92, 0.96, size=(5000, 1))
    other = cosine * one + np.sqrt(1 - cosine ** 2) * across
    got, expected = _linked(spark, draw.permutation(np.vstack([one, other])))
    right = sum(got[i] == expected[i] for i in expected)
    assert len(got) == 10_000 and right >= 9950, right


def test_repeated_vectors_count_once(spark):
    near, far = [1.0, 0.1], [0.0, 1.0]
    rows = [(1, near, 0), (1, near, 0), (2, near, 0), (3, far, 0), (3, far, 0), (4, None, 0), (4, None, 0)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]


def test_lost_small_groups_are_noticed_and_found(spark, monkeypatch):
    draw = np.random.default_rng(3)
    x = np.vstack([np.repeat(draw.normal(size=(1, 32)), 100, axis=0),
                   np.repeat(draw.normal(size=(20, 32)), 2, axis=0)])
    x += draw.normal(size=x.shape) * 0.05
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    entries = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(units)],
                                    "id long, label long, v array<double>")
    large = spark.createDataFrame([(i, 0) for i in range(100)], "id long, component long")
    assert audit(entries, large, 0.93) == 0
    monkeypatch.setattr(vector_copies, "search_graph",
                        lambda *_: spark.createDataFrame([], "a long, b long"))
    got, expected = _linked(spark, x)
    assert got == expected


def test_pairs_in_an_oversized_shard(spark):
    draw = np.random.default_rng(4)
    x = np.tile(draw.normal(size=(2500, 32)), (2, 1)) + draw.normal(size=(5000, 32)) * 0.05
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    shard = spark.createDataFrame([(i, 0, 0, v.tolist()) for i, v in enumerate(x)],
                                  "id long, label long, shard int, v array<double>")
    links = {(r.b, r.a) for r in search_graph(shard, build_graph(shard), 0.93).collect()}
    assert len(links & {(i, i + 2500) for i in range(2500)}) >= 0.98 * 2500


def test_mixture_meets_its_targets(spark):
    draw = random.Random(8)
    docs = [(i, draw.choice(["a", "b", None, "c"]), "w " * draw.randrange(1, 200))
            for i in range(800)] + [(900, "d", None), (901, "d", "")]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    rows = mix_sources(frame).collect()
    assert len(rows) == len(docs)
    again = {r.doc_id: r.taken for r in mix_sources(frame.repartition(3)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}
    assert all(r.taken <= 2 * r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    total = sum(r.size for r in rows)
    assert math.isclose(sum(targets.values()), 1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 100
    assert mix_sources(frame.limit(0)).count() == 0


def _plain_targets(sizes, weights=(3, 1, 2), total=1.5, most=2):
    """Targets by handing out what is left until no source is above its limit."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    left, free, target = total * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[n] for n in free)
        full = {n for n in free if level * weight[n] > most * sizes[n]}
        for name in full or free:
            target[name] = most * sizes[name] if full else level * weight[name]
        left -= sum(target[n] for n in full)
        free = free - full if full else set()
    return target


def test_longer_documents_are_drawn_more_often(spark):
    draw = random.Random(3)
    docs = [(i, draw.choice(["a", "a", "a", "b", None, "c"]), "w " * int(2 ** draw.uniform(0, 10)))
            for i in range(6000)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    for source, target in _plain_targets(sizes).items():
        own = [r for r in rows if r.source == source]
        whole = int(target / sizes[source])
        assert all(math.isclose(r.target, target) for r in own)
        assert math.isclose(sum(r.size * (whole + r.chance) for r in own), target)
        assert abs(sum(r.taken for r in own) - target) <= 20
        by_length = {}
        for r in own:
            by_length.setdefault(r.size.bit_length(), []).append(r)
        chances = [by_length[step][0].chance for step in sorted(by_length)]
        assert chances == sorted(chances)
        for alike in by_length.values():  # they come as often as their chance says
            n, chance = len(alike), alike[0].chance
            more = sum(r.copies - whole for r in alike)
            assert abs(more - n * chance) <= 4 * math.sqrt(n * chance * (1 - chance)) + 2
    assert any(0 < r.chance < 1 for r in rows)


def test_stages_keep_columns_whose_names_they_use(spark):
    rows = [(i, text, "a", len(text), 7, 8, "x") for i, text in enumerate(_families(7, 5, 2, (0,)))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, n_chars long, copies int,"
                                       " n_removed int, _gone string")
    for stage in (drop_repeated_lines, keep_one_of_each_group, mix_to_weights):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "source", "n_chars", "copies", "n_removed", "_gone"]
    left = docs.collect()
    assert left and all((r.copies, r.n_removed, r._gone) == (7, 8, "x") for r in left)


def test_repeated_rows_count_once_in_the_mix(spark):
    texts = _families(5, 6, 1, (0,))
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, source string")
    once = keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in once.collect()) == list(range(6))
    expected = {r.doc_id: r.copies for r in mix_sources(once).where("copies > 0").collect()}
    mixed = [r.doc_id for r in mix_to_weights(spark, once, "").collect()]
    assert {i: mixed.count(i) for i in set(mixed)} == expected


def test_urls_by_rule_and_by_template(spark):
    # made-up addresses; those below /spam/ are labelled as bad
    urls = [f"http://Shop.example.org/{'spam' if i % 2 else 'news'}/{i}" for i in range(200)]
    odd = [None, "", "no address", "https://net?x", "https://a.net/x", "x://net/"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(100)],
                                   "page_id long, good boolean")
    rows = {r.page_id: r for r in filter_urls(pages, labels, (Rule("block", "net", "/"),)).collect()}
    assert all(rows[i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert (rows[0].host, rows[0].path, rows[0].rule) == ("shop.example.org", "/news/0", None)
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(200, 206)] == [
        ("", "", None), ("", "", None), ("", "", None), ("net", "", None),
        ("a.net", "/x", "net/"), ("net", "/", "net/")]
    assert filter_urls(pages.limit(0), labels).count() == 0


def test_bad_section_of_a_host_with_many(spark):
    # made-up addresses in 80 sections of equal size; one is labelled as bad
    section = lambda i: "s" + chr(97 + i % 80 // 10) + chr(97 + i % 10)
    pages = spark.createDataFrame([(i, f"http://a.org/{section(i)}/{i}") for i in range(3200)],
                                  "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 80 != 7) for i in range(1600)],
                                   "page_id long, good boolean")
    blocked = {r.page_id for r in filter_urls(pages, labels, ()).where("verdict = 'block'").collect()}
    assert blocked == set(range(7, 3200, 80))


def test_classifier_on_unseen_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    unseen = F.pmod("doc_id", F.lit(3)) == 0
    model = fit_quality(docs, labels.where(~unseen))
    judged = score_quality(docs, model).join(labels.where(unseen), "doc_id").groupBy("good").agg(
        F.avg(F.col("kept").cast("int")).alias("kept"))
    shares = {r.good: r.kept for r in judged.collect()}
    assert shares[True] > 0.97 and shares[False] < 0.2
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000)], DOC)
    assert score_quality(odd, model).count() == 3
    assert {r.doc_id for r in keep_good(odd, None).collect()} == {3}
    assert fit_quality(docs, labels.limit(0)) is None


def test_all_unlabelled_documents_teach(spark):
    draw = random.Random(9)
    docs = [(i, " ".join(draw.choice(["the", "of", "$$$", "Buy"]) for _ in range(draw.randrange(40))),
             draw.choice(["a", "b", None]), "en", float(i)) for i in range(500)]
    docs += docs[:5] + [(None, "no id", None, None, None), (901, None, "a", "en", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars double")
    views = both_views(frame.repartition(7), np.array([5, 9], np.uint64))
    x = unpacked_views(views.toPandas(), 2)
    weights = {name: np.random.default_rng(1).normal(size=rows.shape[1] + 1) for name, rows in x.items()}
    taught = taught_by_others(views, weights, 2, 0.8)
    for own, other in (("text", "metadata"), ("metadata", "text")):
        said = x[other] @ weights[other][:-1] + weights[other][-1]
        sure = np.abs(said) > math.log(4)
        assert 0 < sure.sum() < len(docs) and taught[own][0] == sure.sum()
        assert np.allclose(taught[own][1:], lesson_of(x[own][sure], said[sure] > 0, weights[own]))
