"""Mixing sources to target weights with Pareto order sampling.

A source's target, in words, is a multiple of its size. The whole part of
that multiple takes every document so many times. For the rest, documents are
drawn without replacement and with unequal chances: each doubling of a
document's length raises its chance by the same step, so that long texts, which
teach more context, come back more often. Every document gets the odds of a
random number divided by the odds of its own chance, and those with the lowest
ratio are taken until their words reach what is left of the target. One more
document, the one that fits the remaining gap best, brings the sum close to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.checkpoints import kept

WORD = r"[^\x20\x09-\x0D]+"
#: Sources weigh so much in turn, in the order of their names.
WEIGHTS = (3.0, 1.0, 2.0)
#: Documents of a source are summed in so many ranges of their rank; only the
#: range in which the target is reached is sorted.
RANGES = 4096
#: Tables with up to so many rows (a few for each source) are sent to all executors.
MOST_BROADCAST = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float,
                   most: float) -> DataFrame:
    """Per source (source, source_size): its ``target``. The sources share
    ``total`` times all sizes by weight; none gets over ``most`` times its own
    size, and what is cut off is shared by the others. One row a source: they
    are few, whatever the number of documents."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, len(weights)))
    numbered = (sizes.withColumn("source_no", F.row_number().over(by_name))
                .withColumns({"_weight": weight, "_cap": F.col("source_size") * most}))
    # A rising level of words per weight reaches the caps in the order of
    # cap / weight. Where the sources before one are full, the level is what
    # they leave by weight; it is highest at the first source that stays open.
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), "source_no")
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * total
              - F.coalesce(F.sum("_cap").over(full), F.lit(0.0))) / F.sum("_weight").over(rest))
    return (numbered.withColumn("_level", level)
            .withColumn("target", F.least("_cap", F.max("_level").over(everything)
                                          * F.col("_weight")))
            .select("source_no", "source", F.col("source_size").cast("long"), "target"))


def length_chances(classes: DataFrame, sources: DataFrame) -> DataFrame:
    """How likely a document of each source and length class is drawn once more.

    ``classes`` has the words of each source and class (source, step, words);
    a class's chance is its step times a factor, at most 1. The factor is chosen so
    that the words expected from the draw are what whole copies leave of the target.
    """
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    of_source = classes.withColumnRenamed("source", "_source").join(
        sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    # If the longest classes are certain, the others share what those leave. That
    # factor is highest where exactly the classes with a chance of 1 are certain.
    longest_first = Window.partitionBy("source_no").orderBy(F.desc("step"))
    certain = F.sum("words").over(longest_first.rowsBetween(Window.unboundedPreceding, -1))
    others = F.sum(F.col("words") * F.col("step")).over(
        longest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    factor = F.try_divide(F.col("left_over") - F.coalesce(certain, F.lit(0)), others)
    return (of_source.withColumn("whole", F.floor(times))
            .withColumn("left_over", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("_factor", factor)
            .withColumn("_factor", F.max("_factor").over(Window.partitionBy("source_no")))
            .withColumn("chance", F.coalesce(F.least(F.lit(1.0), F.col("_factor") * F.col("step")),
                                             F.lit(0.0)))
            .drop("_factor", "words"))


def _random(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document's id alone."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2.0 ** 53


def _for_all(table: DataFrame) -> DataFrame:
    """``table`` computed once and, unless it is large, joined without moving the
    documents, so that a source with many of them is never gathered in one task."""
    table = kept(table)
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5,
                most: float = 2.0, seed: int = 8) -> DataFrame:
    """How often the mix takes each document: doc_id, size (its words), source,
    source_size, target (its source's, in words), chance (of one copy more than the
    whole ones), copies and taken (words).

    Documents without a source form one of their own. Null and empty texts
    have size 0; they are taken as often as chance says and add no words.
    The same documents and seed give the same mix. Documents with the same id
    are taken or left together where chance decides, if they are equally long.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # the number of binary digits grows by one with each doubling
    sizes = kept(docs.select("doc_id", "source", size.alias("size"))
                 .withColumn("step", F.length(F.bin("size"))))
    classes = kept(sizes.groupBy("source", "step").agg(F.sum("size").alias("words")))
    sources = kept(source_targets(
        classes.groupBy("source").agg(F.sum("words").cast("double").alias("source_size")),
        weights, total, most))
    chances = _for_all(length_chances(classes, sources).withColumnsRenamed(
        {"source": "_source", "step": "_step"}))
    odds = (F.col("u") / (1 - F.col("u"))) * ((1 - F.col("chance")) / F.col("chance"))
    drawn = sizes.join(chances, F.col("source").eqNullSafe(F.col("_source"))
                       & (F.col("step") == F.col("_step"))).drop("_source", "_step", "step") \
        .withColumn("u", _random(seed)) \
        .withColumn("rank", F.when(F.col("chance") > 0, odds)) \
        .withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))

    upto = Window.partitionBy("source_no").orderBy("range")
    ranges = drawn.where("chance > 0").groupBy("source_no", "range").agg(
        F.sum("size").alias("words"), F.first("left_over").alias("left_over")) \
        .withColumn("reached", F.sum("words").over(upto)) \
        .where("reached >= left_over").groupBy("source_no").agg(
        F.min(F.struct("range", (F.col("reached") - F.col("words")).alias("before"))).alias("edge"))
    cut = _for_all(ranges.select("source_no", F.col("edge.range").alias("edge"),
                                 F.col("edge.before").alias("before")))
    in_order = Window.partitionBy("source_no").orderBy("rank", "doc_id")
    edge = (drawn.join(cut, "source_no").where(F.col("range") == F.col("edge"))
            .withColumn("reached", F.col("before") + F.sum("size").over(in_order))
            .where(F.col("reached") <= F.col("left_over"))
            .groupBy("source_no").agg(F.max(F.struct("rank", "doc_id")).alias("last"),
                                      F.max("reached").alias("reached")))
    limits = _for_all(cut.join(edge, "source_no", "left").withColumn(
        "reached", F.coalesce("reached", "before")))
    chosen = drawn.join(limits, "source_no", "left").withColumn("drawn", (F.col("chance") > 0) & (
        F.col("edge").isNull() | (F.col("range") < F.col("edge"))
        | F.coalesce((F.col("range") == F.col("edge"))
                     & (F.struct("rank", "doc_id") <= F.col("last")), F.lit(False))))
    gap = F.col("left_over") - F.col("reached")
    filler = _for_all(
        chosen.where(~F.col("drawn") & (F.col("size") > 0) & (F.col("size") < 2 * gap))
        .groupBy("source_no").agg(
            F.min(F.struct(F.abs(gap - F.col("size")), "rank", "doc_id")).alias("best"))
        .select("source_no", F.col("best.doc_id").alias("filler")))
    copies = F.col("whole") + (F.col("drawn") | F.coalesce(
        F.col("doc_id") == F.col("filler"), F.lit(False))).cast("int")
    return chosen.join(filler, "source_no", "left").withColumn("copies", copies).select(
        "doc_id", "size", "source", "source_size", "target", "chance",
        F.col("copies").cast("int"), (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents, half as large again as the collection."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
