"""URL filter: hand-written rules, and path templates learned from what the rules say.

Each host's paths form a tree. Numbers in a segment are generalised, and so are segments that are rare
among their siblings or whose share of known bad pages does not differ from that of all siblings: they
join one wildcard branch. A template whose smoothed share of known bad pages is high is rejected, which
also judges pages that no rule names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import keep

# Host suffix and path prefix, with the verdict. The longest fitting rule wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Levels of the tree; deeper segments form one last wildcard.
DEPTH = 4
# A branch stays by itself from this share of its siblings' pages and this many standard errors.
BRANCH_SHARE = 0.02
BRANCH_DISTANCE = 3.0
# Imagined pages added to each template, and the share of them that is bad.
SMOOTHING = 5.0
SMOOTHED_SHARE = 0.1
REJECT_FROM = 0.8


def split_url(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path; both empty without `://` or url."""
    rest = f"substring(`{url}`, locate('://', `{url}`) + 3)"
    has = f"coalesce(locate('://', `{url}`), 0) > 0"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.expr(f"CASE WHEN {has} THEN translate(regexp_extract({rest}, '^[^/?#]*', 0), '{upper}', '{lower}') "
                   "ELSE '' END"),
            F.expr(f"CASE WHEN {has} THEN regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1) ELSE '' END"))


def fitting_rule(rules: dict[str, str]) -> F.Column:
    """The longest rule that fits `host` or one of its parent domains and the start of `path`."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(f"/{path}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def learn_templates(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Templates of all pages (`host`, `shape`, `bad`): host, shape, template, purity.

    Pages are first counted by host and shape, so a host with most of the pages costs no more than its
    number of shapes. Every level then decides which segments keep a branch of their own."""
    leaves = (pages.groupBy("host", "shape").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
              .withColumn("segments", F.split(F.substring("shape", 2, 1 << 30), "/"))
              .withColumn("template", F.lit("")))
    for level in range(DEPTH):
        leaves = keep(spark, leaves.withColumn("segment", F.get("segments", F.lit(level))), "url-tree")
        inner = leaves.where("segment IS NOT NULL")
        branch = ["host", "template", "segment"]
        branches = inner.groupBy(*branch).agg(F.sum("n").alias("bn"), F.sum("bad").alias("bb"))
        nodes = inner.groupBy(*branch[:2]).agg(F.sum("n").alias("pn"), F.sum("bad").alias("pb"))
        # Distance of the branch's bad share from that of its siblings together, with one page of doubt.
        share = (F.col("pb") + 0.5) / (F.col("pn") + 1)
        distance = F.abs(F.col("bb") - F.col("bn") * share) / F.sqrt(F.col("bn") * share * (1 - share))
        own = (branches.join(nodes, branch[:2])
               .where((F.col("bn") >= BRANCH_SHARE * F.col("pn")) & (distance >= BRANCH_DISTANCE))
               .select(*branch, F.lit(True).alias("own")))
        step = F.when(F.col("segment").isNull(), "").otherwise(
            F.concat(F.lit("/"), F.when(F.col("own"), F.col("segment")).otherwise("*")))
        leaves = leaves.join(own, branch, "left").withColumn("template", F.concat("template", step)).drop("own")
    deeper = F.when(F.size("segments") > DEPTH, "/**").otherwise("")
    leaves = keep(spark, leaves.select("host", "shape", "n", "bad", F.concat("template", deeper).alias("template")),
                  "url-templates")
    purity = (F.sum("bad") + SMOOTHING * SMOOTHED_SHARE) / (F.sum("n") + SMOOTHING)
    judged = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    return leaves.select("host", "shape", "template").join(judged, ["host", "template"])


def judge_urls(spark: SparkSession, pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """One row for each page: page_id, host, path, rule, verdict, template, purity.

    A rule's verdict stands. Other pages are blocked where their template is rejected. A null url or one
    without `://` has an empty host and path and is judged as such; repeated pages are judged alike."""
    rules = RULES if rules is None else rules
    host, path = split_url()
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    shaped = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("rule", fitting_rule(rules))
              .withColumn("shape", F.regexp_replace("path", r"\d+", "0"))
              .withColumn("bad", F.coalesce(F.col("rule").isin(blocking), F.lit(False)).cast("long")))
    said = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    learned = F.when(F.col("purity") >= REJECT_FROM, "block").otherwise("allow")
    return (shaped.join(learn_templates(spark, shaped), ["host", "shape"])
            .select("page_id", "host", "path", "rule", F.coalesce(said, learned).alias("verdict"), "template", "purity"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's url."""
    return judge_urls(spark, spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))
