"""From raw documents to training tokens in five stages.

Each stage takes the documents its predecessor kept and writes its own result,
so a stopped run leaves every finished stage readable:

1. quality: documents that the classifier rejects go;
2. lines: lines that repeat an earlier one go, and documents of which nothing is
   left;
3. copies: of every group of near-duplicates one document stays;
4. mixture: sources are sampled or repeated to their target weights;
5. tokens: the texts become token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.byte_pair import decode, encode, vocabulary_path
from starledger.llm.classifier import fit_quality, good_labels, keep_good
from starledger.llm.line_copies import remove_repeated_lines
from starledger.llm.mixture import mix_sources
from starledger.llm.near_copies import link_copies
from starledger.session import ensure_checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not; null and empty texts go."""
    return keep_good(docs, fit_quality(docs, good_labels(spark, sf_dir)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without repeated lines; documents that had nothing else go."""
    own = "n_removed of the documents"  # they may have a column of that name
    docs = docs.withColumnRenamed("n_removed", own)
    lines = remove_repeated_lines(docs)
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    changed = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return lines.where(left).withColumn("n_chars", changed.cast("long")).select(
        docs.columns).withColumnRenamed(own, "n_removed")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Repeated rows of a document
    share its id, so one row of each id stays."""
    chosen = docs.join(link_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
    return chosen.dropDuplicates(["doc_id"]).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    times = "times taken by the mix"  # the documents may have a column "copies"
    taken = mix_sources(docs).where("copies > 0").select("doc_id", F.col("copies").alias(times))
    return docs.join(taken, "doc_id").withColumn(
        times, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and the packed token ids of each text, and whether
    they decode to the same text."""
    tokens = decode(encode(docs.select("doc_id", "source", "text"), vocabulary_path()),
                    vocabulary_path())
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long")
                         .alias("n_tokens"), "token_ids", same.alias("reads_back"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("copies", keep_one_of_each_group),
    ("mixture", mix_to_weights),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents. Their results are written to a
    new folder inside the session's checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
