"""URL filtering by rules and by a learned tree of path templates.

Addresses of one host are generalised into templates: digits become ``#``,
and at each level of the path a segment that few of its branch's addresses
share becomes ``*``, unless it has enough labels to be judged alone. A template whose labelled pages are about as good as
those of all templates beneath the same parent is merged with them. A page is
blocked when the smoothed share of good pages in its template is too low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.checkpoints import kept


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host, its subdomains, and paths that start so."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """The host in lower case; empty for a null address or one without ``://``."""
    host = F.regexp_extract(url, AUTHORITY, 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as (name, verdict), or null. The rules are a
    short list that becomes part of the query."""
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host))
                   & path.startswith(rule.path),
                   F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
            for rule in sorted(rules, key=lambda rule: -len(rule.name))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<name:string,verdict:string>")


def path_templates(shapes: DataFrame, levels: int, least_share: float,
                   least_labelled: float) -> DataFrame:
    """Add ``template`` and ``parent`` to rows (host, shape, pages, labelled, ...).

    From the top of the path down, a segment keeps its name when at least
    ``least_share`` of the pages in its branch, or ``least_labelled`` labelled
    pages, have it and becomes ``*`` otherwise. What lies below ``levels`` segments counts as one segment.
    """
    segments = F.split(F.substr("shape", F.lit(2)), "/", levels)
    tree = shapes.withColumns({"_segments": segments, "template": F.lit(""),
                               "parent": F.lit("")})
    for level in range(levels):
        tree = tree.withColumn("_segment", F.get("_segments", F.lit(level)))
        branch = tree.groupBy("host", "template", "_segment").agg(
            F.sum("pages").alias("_n"), F.sum("labelled").alias("_labelled"))
        whole = branch.groupBy("host", "template").agg(F.sum("_n").alias("_all"))
        common = (branch.join(whole, ["host", "template"])
                  .where(((F.col("_n") >= least_share * F.col("_all"))
                          | (F.col("_labelled") >= least_labelled))
                         & F.col("_segment").isNotNull())
                  .select("host", "template", "_segment", F.lit(True).alias("_common")))
        name = F.when(F.col("_common"), F.col("_segment")).otherwise("*")
        deeper = F.col("_segment").isNotNull()
        tree = kept(tree.join(common, ["host", "template", "_segment"], "left").withColumns({
            "parent": F.when(deeper, F.col("template")).otherwise(F.col("parent")),
            "template": F.when(deeper, F.concat("template", F.lit("/"), name))
            .otherwise(F.col("template"))}).drop("_common", "_segment"))
    return tree.drop("_segments")


def judge_templates(templates: DataFrame, least_good: float, prior_pages: float,
                    similar: float) -> DataFrame:
    """Verdict of every (host, template) from its counts ``labelled`` and ``good``.

    Its share of good pages is compared with that of all templates with the
    same parent; within ``similar`` standard errors the pooled counts are
    used. Shares are smoothed towards the share over all pages, which weighs
    ``prior_pages``; without any labelled page everything is allowed.
    """
    own = templates.groupBy("host", "parent", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    pooled = own.groupBy("host", "parent").agg(
        F.sum("labelled").alias("_labelled"), F.sum("good").alias("_good"))
    overall = own.agg(F.try_divide(F.sum("good"), F.sum("labelled")).alias("_prior"))
    share = F.try_divide("_good", "_labelled")
    error = F.sqrt(F.try_divide(share * (1 - share), F.col("labelled")))
    merged = F.coalesce(F.abs(F.try_divide("good", "labelled") - share) <= similar * error,
                        F.lit(True))
    good = F.when(merged, F.col("_good")).otherwise(F.col("good"))
    labelled = F.when(merged, F.col("_labelled")).otherwise(F.col("labelled"))
    purity = (good + prior_pages * F.col("_prior")) / (labelled + prior_pages)
    return (own.join(pooled, ["host", "parent"])
            .join(F.broadcast(overall))  # one row
            .select("host", "template", purity.alias("purity"),
                    F.when(purity < least_good, "block").otherwise("allow").alias("judged")))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES,
                levels: int = 4, least_share: float = 0.02, least_good: float = 0.5,
                prior_pages: float = 10.0, similar: float = 2.0) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) with the labels (page_id,
    good boolean) that some of them have.

    Returns page_id, host, path, the fitting rule's name or null, the verdict
    (``allow`` or ``block``), and the template and its purity. Null addresses
    and ones without a host are pages of the empty host. A path segment with
    ``prior_pages`` labelled pages always keeps its name: its own labels then
    weigh as much as the share over all pages. Repeated rows are
    each judged and counted; a page with several labels is good if all are.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    one_label = labels.dropna(subset=["page_id", "good"]).groupBy("page_id").agg(
        F.bool_and("good").alias("good"))
    read = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("shape", F.regexp_replace("path", "[0-9]+", "#")))
    shapes = kept(read.join(one_label, "page_id", "left").groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("good").alias("labelled"),
        F.count_if("good").alias("good")))
    templates = path_templates(shapes, levels, least_share, prior_pages)
    judged = templates.select("host", "shape", "template").join(
        judge_templates(templates, least_good, prior_pages, similar), ["host", "template"])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return read.join(judged, ["host", "shape"], "left").withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", "judged").alias("verdict"), "template", "purity")


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every stored page. The last number in a page's address is
    the id of its document, whose label says whether the page is good: of
    quality and not toxic."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    number = F.regexp_extract(path_of(F.col("url")), r"([0-9]{1,18})[^0-9]*$", 1)
    labelled = pages.select("page_id", number.try_cast("long").alias("doc_id"))
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return filter_urls(pages, labelled.join(labels, "doc_id").select("page_id", good.alias("good")))
