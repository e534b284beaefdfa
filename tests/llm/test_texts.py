"""Operators on single texts, against plain Python versions on small made-up
rows: empty, null, repeated and very long texts among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from starledger.llm.byte_pair import (
    SPLIT_PATTERN,
    BytePairEncoder,
    decode,
    encode,
    token_digests,
    vocabulary_path,
)
from starledger.llm.chat import (
    conversation_digests,
    format_conversations,
    learned_text,
    parse_turns,
    training_text,
)
from starledger.llm.language import learn_prototypes, predict_language
from starledger.llm.quality_rules import fit_accuracies, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string"


def _texts():
    draw = random.Random(3)
    made = ["".join(draw.choice("ab etin'\n\t é0") for _ in range(300)) for _ in range(20)]
    return [None, "", " \n ", "a", "it's 'sub we'LL  \n\n x", "日本語🙂" * 30, "ab" * 900,
            " " * 300, "!" * 500, "<|endoftext|>", "\x00", "word " * 20_000, *made, made[0]]


def test_tokens_equal_those_of_the_vocabularys_own_library(spark):
    path = vocabulary_path()
    with open(path, "rb") as file:
        ranks = BytePairEncoder(file.read()).ids
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), DOC).withColumn("token_ids", F.lit("old"))
    for row in decode(encode(docs, path), path).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.token_ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == text.encode()
    first = token_digests(docs.where("doc_id = 3"), path).first()
    assert (first.n_tokens, first.decoded_sha256) == (1, hashlib.sha256(b"a").hexdigest())
    assert token_digests(docs.limit(0), path).count() == 0


#: Made-up turns that hold the marks of the format itself.
TURNS = [(1, 0, "us\ner", "<turn>"), (1, 1, "assistant", "<\\\\turn> </turn>\n<turn>"),
         (1, 2, "<nl>", "a<nl>b"), (1, 3, "assistant", "<\\/turn>"), (1, None, None, None),
         (2, 0, "user", "hi"), (2, 0, "user", "hi"), (None, 5, "assistant", "")]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in format_conversations(turns).select(
        "conv_id", parse_turns(training_text("segments")).alias("turns"),
        learned_text("segments").alias("learned")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [(r or "", x or "") for _, _, r, x in TURNS[:5]]
    assert rows[1].learned == TURNS[1][3] + TURNS[3][3]
    assert len(rows[2].turns) == 2 and rows[None].learned == ""
    assert conversation_digests(turns.limit(0)).count() == 0


def _measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_and_verdicts(spark):
    draw = random.Random(5)
    # made-up prose, and the same kind of text spoilt in three ways
    prose = [" ".join("".join(draw.choice("aeinrst") for _ in range(6)) for _ in range(120)) + "."
             for _ in range(40)]
    spoilt = [prose[0].replace(" ", " *** "), prose[1].upper().replace(" ", "!! "),
              " ".join(["same words again"] * 60)]
    texts = [*_texts(), *prose, *spoilt]
    rows = {r.doc_id: r for r in judge_quality(
        spark.createDataFrame(list(enumerate(texts)), DOC)).collect()}
    assert len(rows) == len(texts)
    for at, text in enumerate(texts):
        assert tuple(rows[at])[1:6] == _measures(text)
    n = len(texts)
    assert not any(rows[at].kept for at in range(n - 3, n))
    assert all(rows[at].kept for at in range(n - 43, n - 3))
    assert judge_quality(spark.createDataFrame([], DOC)).count() == 0


def test_a_rule_that_contradicts_the_others_gets_a_low_accuracy():
    patterns = [((1, 1, -1), 800), ((-1, -1, 1), 200)]
    share, accuracies = fit_accuracies(patterns)
    assert share == pytest.approx(0.8, abs=0.02)
    assert min(accuracies[:2]) > 0.9 > 0.2 > accuracies[2]
    assert fit_accuracies([])[1] == []


def test_languages_of_unseen_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    unseen = F.pmod("doc_id", F.lit(4)) == 2
    prototypes = learn_prototypes(docs.where(~unseen))
    right = predict_language(docs.where(unseen), prototypes).agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "e" * 100_000)], DOC)
    found = {r.doc_id: r for r in predict_language(odd, prototypes).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert found[4].lang_pred != "und" and 0 <= found[4].score <= 1
    assert {r.lang_pred for r in predict_language(odd, prototypes.limit(0)).collect()} == {"und"}
