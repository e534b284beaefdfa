"""Companies that both order systems probably know under similar names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.session import ensure_checkpoint_dir
from starledger.sources.tables import SourceTables

#: Longer names, by their three-character parts, meet by one part and not by two.
LONG_NAME = 100


@F.pandas_udf(T.StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Accented letters as letter and mark (Unicode NFKD), which Spark has no function for."""
    return names.str.normalize("NFKD")


def reduced_name(name: Column) -> Column:
    """A name without accents, case and punctuation: its words in lower case, with
    one space around each. Null if it has no letter or digit."""
    letters = F.lower(F.regexp_replace(_decomposed(name), r"\p{M}+", ""))
    words = F.trim(F.regexp_replace(letters, r"[^\p{L}\p{N}]+", " "))
    return F.when(words != "", F.concat(F.lit(" "), words, F.lit(" ")))


def _grams(form: str) -> str:
    """The distinct three-character parts of the column ``form``, as SQL."""
    return f"array_distinct(transform(sequence(1, length({form}) - 2), i -> substring({form}, i, 3)))"


def with_grams(names: DataFrame) -> DataFrame:
    """Add ``grams``, the distinct three-character parts of each ``form``."""
    return names.withColumn("grams", F.expr(_grams("form")))


def _meeting_keys(names: DataFrame, frequency: DataFrame, at_least: float) -> DataFrame:
    """form, its number of grams, a sketch of them, and in a row each the keys of which a
    similar name has one too.

    A similar name lacks at most 1 - ``at_least`` of the grams, so two that it shares are
    among the rarest ones and one more: every two of these are a key. Single grams are keys
    of names so short that one can be enough, and of those that a long name can match, which
    would have too many twos. Each gram flips one bit of the sketch, so that two sketches
    never differ in more bits than the names do in grams."""
    ranked = (names.select("form", F.explode("grams").alias("gram")).join(frequency, "gram")
              .groupBy("form").agg(F.array_sort(F.collect_list(F.struct("names", "gram"))).alias("ranked"))
              .select("form", F.size("ranked").alias("n"), F.col("ranked.gram").alias("grams")))
    # the small amount keeps a rounded-up product from costing a gram
    needed = F.ceil(F.col("n") * F.lit(at_least) - 1e-9).cast("int")
    rare = ranked.withColumn("needed", needed).select("form", "n", "needed", F.expr(
        "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, cast(pmod(xxhash64(gram), 64) as int)))")
        .alias("sketch"), F.expr("slice(grams, 1, n - needed + 2)").alias("rare"))
    return rare.select(
        "form", "n", "sketch",
        F.explode(F.concat(
            F.when(F.col("n") <= LONG_NAME, F.expr(
                "flatten(transform(rare, (a, i) -> transform(slice(rare, i + 2, n), b -> xxhash64(a, b))))"))
            .otherwise(F.expr("array()")),
            F.when((F.col("needed") <= 1) | (F.col("n") >= LONG_NAME * at_least - 1), F.expr(
                "transform(rare, a -> xxhash64(a))")).otherwise(F.expr("array()")))).alias("key"))


def similar_names(left: DataFrame, right: DataFrame, at_least: float) -> DataFrame:
    """All pairs (left_form, right_form, similarity) of the distinct ``form`` of both
    sides that share ``at_least`` this part of all their three-character parts.

    Only names that share two of their rarest parts are compared, which loses no
    pair: parts such as those of a legal form, which most names have, seldom count.
    The rows that meet are narrow but many, so neither side is sent whole to all tasks."""
    if not 0 < at_least <= 1:
        raise ValueError("at_least must be above 0 and at most 1")
    left, right = with_grams(left), with_grams(right)
    frequency = left.unionByName(right).select(F.explode("grams").alias("gram")) \
        .groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    sides = [_meeting_keys(side, frequency, at_least).withColumnsRenamed(
        {"form": f"{name}_form", "n": f"{name}_n", "sketch": f"{name}_sketch"})
        for name, side in (("left", left), ("right", right))]
    n_left, n_right = F.col("left_n"), F.col("right_n")
    shared = F.ceil((n_left + n_right) * (at_least / (1 + at_least)) - 1e-9)  # by similar names, at least
    apart = F.bit_count(F.col("left_sketch").bitwiseXOR(F.col("right_sketch")))
    pairs = (sides[0].join(sides[1].hint("merge"), "key")
             .where(F.least(n_left, n_right) >= at_least * F.greatest(n_left, n_right) - 1e-9)
             .where(apart <= n_left + n_right - 2 * shared)
             .groupBy("left_form", "right_form").agg(F.first(n_left + n_right).alias("both")))
    common = F.size(F.array_intersect(F.expr(_grams("left_form")), F.expr(_grams("right_form"))))
    # needs ``both``, so it is worked out for these pairs only and not for all that meet
    return (pairs.withColumn("similarity", common / (F.col("both") - common))
            .where(F.col("similarity") >= at_least).select("left_form", "right_form", "similarity"))


def match_customers(spark: SparkSession, source_dir: str, at_least: float = 0.7) -> DataFrame:
    """Back-office customers whose company the ERP probably knows too, with its most
    similar company name there and the number of customers of exactly that name.

    Names are compared without accents, case and punctuation. Of equally similar
    names the first in binary order is given."""
    src = SourceTables(spark, source_dir)
    ensure_checkpoint_dir(spark)
    ours = src.bo_customers.select(F.col("id").alias("customer_id"), "company") \
        .withColumn("form", reduced_name(F.col("company"))).where(F.col("form").isNotNull()).checkpoint()
    theirs = (src.customer_master.groupBy("company_name").agg(F.count(F.lit(1)).alias("customers"))
              .withColumn("form", reduced_name(F.col("company_name"))).where(F.col("form").isNotNull())
              .groupBy("form").agg(F.min(F.struct("company_name", "customers")).alias("name")).checkpoint())
    pairs = similar_names(ours.select("form").distinct(), theirs.select("form"), at_least)
    best = (pairs.join(theirs, F.col("right_form") == F.col("form")).groupBy("left_form")
            .agg(F.min(F.struct((-F.col("similarity")).alias("less"), "name")).alias("best")))
    return ours.join(best, F.col("form") == F.col("left_form")).select(
        "customer_id", "company", F.col("best.name.company_name").alias("matched_company"),
        (-F.col("best.less")).alias("similarity"), F.col("best.name.customers").alias("source_a_customers"))
