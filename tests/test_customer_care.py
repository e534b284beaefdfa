"""Versions of customers, companies known to both systems, customer scores and the
quarantine of order lines."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from starledger.plans.cleaning import clean_order_lines
from starledger.plans.customer_history import customer_versions, load_customer_versions
from starledger.plans.customers import customer_scores, share_scores
from starledger.plans.matching import match_customers, similar_names
from starledger.sources.loads import Load, StoredTables
from tests.builders import dec, ts, write_sources

CUSTOMER = "customer_code string, company_name string, contact_name string, country string, city string, region string"


def _day(n):
    return dt.date(2024, 5, n)


def _extract(spark, **countries):
    return spark.createDataFrame([(code, f"{code} Ltd", None, country, "X", None)
                                  for code, country in countries.items()], CUSTOMER)


def _versions(tables):
    return [(r.customer_key, r.customer_id, r.country, r.valid_from.day, r.valid_to and r.valid_to.day)
            for r in customer_versions(tables).orderBy("customer_key").collect()]


def test_versions_of_customers(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    load_customer_versions(spark, _extract(spark, b="FR", a="DE", c=None), root, _day(1))
    second = _extract(spark, b="ES", c=None, d="IT")
    with monkeypatch.context() as patch:  # a load that stops before its last table
        def stop(self, df, table, *rest, write=Load._write):
            if table == "customer_ended_versions":
                raise RuntimeError("stopped")
            write(self, df, table, *rest)
        patch.setattr(Load, "_write", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load_customer_versions(spark, second, root, _day(2))
    first = [(1, "a", "DE", 1, None), (2, "b", "FR", 1, None), (3, "c", None, 1, None)]
    assert _versions(StoredTables(spark, root)) == first
    after = load_customer_versions(spark, second, root, _day(2))
    expected = [(1, "a", "DE", 1, 2), (2, "b", "FR", 1, 2), (3, "c", None, 1, None),
                (4, "b", "ES", 2, None), (5, "d", "IT", 2, None)]
    assert _versions(after) == expected
    again = load_customer_versions(spark, second.union(second), root, _day(2))
    assert again.version == after.version
    with pytest.raises(ValueError, match="too early"):
        load_customer_versions(spark, second, root, _day(1))
    back = load_customer_versions(spark, _extract(spark, a="DE", b="ES", c=None, d="IT"), root, _day(4))
    assert _versions(back) == expected + [(6, "a", "DE", 4, None)]
    gone = load_customer_versions(spark, second.limit(0), root, _day(5))
    assert all(ended for *_, ended in _versions(gone)) and len(_versions(gone)) == 6


def _grams(name):
    text = "".join(c for c in unicodedata.normalize("NFKD", name or "")
                   if unicodedata.category(c)[0] != "M").lower()
    words = "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in text).split()
    form = f" {' '.join(words)} "
    return {form[i:i + 3] for i in range(len(form) - 2)} if words else set()


def _plain_matches(ours, theirs, at_least):
    parts = {name: _grams(name) for name in set(theirs)}
    result = {}
    for number, company in ours:
        own, best = _grams(company), []
        for name, other in parts.items():
            if own and other and len(own & other) / len(own | other) >= at_least:
                best.append((-len(own & other) / len(own | other), name.encode(), name))
        if best:
            less, _, name = min(best)
            result[number] = (company, name, -less, theirs.count(name))
    return result


@pytest.mark.parametrize("at_least", [0.4, 0.7, 1.0])
def test_companies_match_like_a_plain_comparison(spark, data_dir, tmp_path, at_least):
    odd = ["Café Zoë S.A.", "CAFE ZOE SA", "Cafe-Zoe, S A", "…", "", "A", "a", "ﬁne ½ Foods", "Fine 1⁄2 foods",
           "Straße 𝔄𝔅ℭ", "strasse abc", "東京 食品", "東京食品", "Long " * 400, "long " * 399 + "x", None]
    made = write_sources(
        spark, str(tmp_path), bo_customers=[{"id": i, "company": name} for i, name in enumerate(odd)],
        customer_master=[{"customer_code": str(i), "company_name": name, "country": "FR"}
                         for i, name in enumerate(odd[::-1] + odd[:3]) if name is not None])
    for source in (made, os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")):
        read = lambda table, *names: [tuple(r) for r in spark.read.parquet(
            os.path.join(source, f"{table}.parquet")).select(*names).collect()]
        expected = _plain_matches(read("bo_customers", "id", "company"),
                                  [name for name, in read("customer_master", "company_name")], at_least)
        found = {r.customer_id: tuple(r)[1:] for r in match_customers(spark, source, at_least).collect()}
        assert found == expected and found


def test_similar_names_are_joined_without_a_broadcast(spark):
    rng = random.Random(5)
    made = [" " + "".join(rng.choices("ab c", k=rng.choice((1, 2, 9, 60, 130)))) + " " for _ in range(60)]
    made += [name[:-3] + "ab " for name in made if len(name) > 5]  # made up, as are the long ones below
    made += [" " + "".join(rng.choices("abcdefgh", k=n)) + " " for n in (90, 110, 150)]
    made += [name[:-20] + " " for name in made[-3:]]
    names = spark.createDataFrame([(name,) for name in sorted(set(made))], "form string")
    grams = {name: {name[i:i + 3] for i in range(len(name) - 2)} for name in made}
    for at_least in (0.3, 0.7):
        pairs = similar_names(names, names, at_least)
        assert {(r.left_form, r.right_form) for r in pairs.collect()} == {
            (a, b) for a in made for b in made if len(grams[a] & grams[b]) >= at_least * len(grams[a] | grams[b])}
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"SortMergeJoin \[key#", plan)


def test_scores_count_the_strictly_worse(spark):
    for values in ([], [3], [1, 1, 1], [5, 1, 4, 2, 3], [0, 0, 7, 7, 7, 9, 12], list(range(23))):
        rows = spark.createDataFrame([(v, -v) for v in values], "a long, b long")
        for r in share_scores(rows, ["a", "b"]).collect():
            assert r.a_score == 1 + 5 * sum(v < r.a for v in values) // len(values)
            assert r.b_score == 1 + 5 * sum(v > r.a for v in values) // len(values)


def test_customers_without_purchases_have_no_score(spark, tmp_path):
    assert customer_scores(spark, write_sources(spark, str(tmp_path))).count() == 0


def test_lines_are_cleaned_or_set_aside(spark, tmp_path):
    line = {"order_id": 1, "product_id": 7, "unit_price": dec("2"), "quantity": 1, "discount": dec("0")}
    codes = {1: " ab ", 2: "Cd", 3: "zz", 4: None, 5: "cD"}
    source = write_sources(
        spark, str(tmp_path / "source"),
        customer_master=[{"customer_code": c, "company_name": c, "country": "FR"} for c in ("AB", "cd", "cD")],
        product_master=[{"product_id": 7, "product_name": "P", "discontinued": False}],
        order_headers=[{"order_id": i, "customer_code": c, "entered_at": ts("2024-01-01"),
                        "order_date": None if i == 4 else ts("2024-01-01")} for i, c in codes.items()],
        order_lines=[line] * 25_001 + [{**line, "order_id": i} for i in (2, 3, 4, 5, 6)]
        + [{**line, "order_id": 6, "product_id": 8, "quantity": None}] * 2)
    root = str(tmp_path / "stored")
    for _ in range(2):  # a second run replaces the first one's tables
        rows = clean_order_lines(spark, source, root)
        found = {(r.order_id, r.customer_code, r.problems): r.n for r in
                 rows.groupBy("order_id", "customer_code", "problems").agg(F.count("*").alias("n")).collect()}
        assert found == {
            (1, "AB", None): 1, (1, "AB", "repeat"): 25_000, (2, None, "no_customer"): 1,
            (3, None, "no_customer"): 1, (4, None, "no_date,no_customer"): 1, (5, "cD", None): 1,
            (6, None, "unknown_order"): 1, (6, None, "missing_value,unknown_order,unknown_product"): 1,
            (6, None, "missing_value,unknown_order,unknown_product,repeat"): 1}
    tables = StoredTables(spark, root)
    assert tables.read("clean_lines").count() == 2
    assert tables.read("quarantined_lines").count() == rows.count() - 2
