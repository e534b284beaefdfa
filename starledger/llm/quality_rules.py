"""Quality rules that vote, combined without labels.

Each rule looks at one measure of a text and votes for good or bad, or
abstains. How reliable each vote is comes from the votes themselves: an
expectation-maximisation fit estimates every rule's accuracy from the counts
of all vote patterns. A text is kept when its probability of being good is at
least one half and it passes two basic limits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.checkpoints import kept

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
GOOD, BAD, ABSTAIN = 1, -1, 0


@dataclass(frozen=True)
class Rule:
    """Votes bad from ``bad`` of a measure and good up to ``good``, or only bad
    where ``good`` is None; abstains otherwise."""

    name: str
    measure: str
    bad: float
    good: float | None = None

    def vote(self) -> Column:
        value = F.expr(self.measure)
        vote = F.when(value >= self.bad, BAD)
        if self.good is not None:
            vote = vote.when(value <= self.good, GOOD)
        return vote.otherwise(ABSTAIN).cast("tinyint")


#: An unremarkable text gets no vote from a rule that only knows one fault, so
#: that many of them together do not outvote the one that found something.
RULES = (
    Rule("repeated phrases", "n_repeat_words / n_words", 0.3),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.4),
    Rule("poor vocabulary", "sqrt(n_words) / n_distinct_words", 0.4),
    Rule("symbols", "n_symbols / n_words", 0.2),
    Rule("shouting", "greatest(n_exclamations / n_words / 0.25, n_capitals / word_chars / 0.4)", 1.0),
    Rule("word length", "abs(word_chars / n_words - 5.5)", 5.0),
    Rule("plain writing", "greatest(n_symbols / n_words / 0.2, n_exclamations / n_words / 0.25,"
                          " n_capitals / word_chars / 0.4)", 1.0, 0.5),
)


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts the rules use, for every row; null texts count as
    empty. ``n_repeat_words`` are the words inside any run of three words that
    occurs at least twice in the text."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text"),
                        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"))
    # 64-bit hashes of the three-word runs, in order of their first word
    runs = words.withColumn("runs", F.expr(
        "slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))),"
        " 1, greatest(size(words) - 2, 0))"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    counted = runs.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit(""))))
        .alias("n_exclamations"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        lines.alias("lines"), F.col("runs"),
        (F.size(F.array_distinct("runs")) < F.size("runs")).alias("repeats"))
    # Runs sorted by hash lie next to their repeats; their places, in order,
    # tell how many words they cover together.
    ordered = counted.withColumn("ordered", F.expr(
        "case when repeats then array_sort(transform(runs, (h, i) -> struct(h, i))) end"))
    places = ordered.withColumn("places", F.expr(
        "sort_array(transform(filter(ordered, (r, k) -> r.h = get(ordered, k - 1).h"
        " or r.h = get(ordered, k + 1).h), r -> r.i))"))
    repeated = F.expr("aggregate(places, (0 as n, -3 as last), (s, p) -> ("
                      "s.n + least(3, p - s.last) as n, p as last), s -> s.n)")
    return places.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), "n_distinct_words", "n_exclamations", "n_capitals")


def fit_accuracies(patterns: list[tuple[tuple[int, ...], int]],
                   rounds: int = 50) -> tuple[float, list[float]]:
    """The share of good texts and each rule's accuracy, from how many texts
    have each pattern of votes.

    Every round weighs the patterns by their probability of being good and
    then counts how often each rule agrees with it. A rule starts as if it had
    been right in 80 of 100 votes, which also decides where it never votes.
    """
    total = sum(count for _, count in patterns)
    share, accuracies = 0.8, [0.8] * len(patterns[0][0]) if patterns else []
    for _ in range(rounds if total else 0):
        n_good, right = 0.0, [80.0] * len(accuracies)
        cast = [100.0] * len(accuracies)
        for votes, count in patterns:
            odds = share / (1 - share)
            for vote, accuracy in zip(votes, accuracies):
                odds *= (accuracy / (1 - accuracy)) ** vote
            good = odds / (1 + odds)
            n_good += count * good
            for at, vote in enumerate(votes):
                right[at] += count * {GOOD: good, BAD: 1 - good, ABSTAIN: 0}[vote]
                cast[at] += count * abs(vote)
        share = (n_good + 1) / (total + 2)
        accuracies = [a / b for a, b in zip(right, cast)]
    return share, accuracies


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 50,
                  most_repeated: int = 50) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text).

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated phrases. ``kept``: not
    failed, and the rules' votes make it at least as likely good as bad
    (``good_probability``). Null and empty texts fail. Repeated rows are
    judged alike and count as often as they occur.
    """
    measures = text_measures(docs)
    names = [rule.name for rule in rules]
    votes = kept(measures.withColumns({
        rule.name: F.when(F.col("n_words") > 0, rule.vote()).otherwise(ABSTAIN)
        for rule in rules}))
    # at most three to the power of the number of rules rows
    patterns = votes.where("n_words > 0").groupBy(*names).count().orderBy(*names).collect()
    share, accuracies = fit_accuracies([(tuple(row)[:-1], row["count"]) for row in patterns])
    log_odds = F.lit(math.log(share / (1 - share)))
    for name, accuracy in zip(names, accuracies):
        log_odds += F.col(f"`{name}`") * math.log(accuracy / (1 - accuracy))
    probability = 1 / (1 + F.exp(-log_odds))
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    return votes.withColumn("good_probability", probability).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("good_probability") >= 0.5)).alias("kept"), "good_probability",
        *(F.col(f"`{name}`").alias("vote_" + name.replace(" ", "_")) for name in names))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet"))
