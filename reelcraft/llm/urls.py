"""Allow or block pages by url rules, and by trust that spreads over host links.

Rules decide where one fits. Elsewhere the host does: trust starts at hosts with
allowed pages and follows their links; distrust starts at hosts with blocked
pages and follows links backwards, to those who link there. Both are personalised
PageRanks. A host is blocked when it holds clearly more distrust per page than
trust.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm.tables import land
from reelcraft.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The host of every absolute or protocol-relative address in an attribute.
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
_STEPS = 3  # spreading steps between two stored tables


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Host of a url with A-Z lower-cased; empty for null and without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a url up to its query or fragment; empty for null and without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_name(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Name of the longest rule that fits, else null. Meant for a short list of rules."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        fitting = F.when(fits, F.lit(rule.name)).otherwise(fitting)
    return fitting


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)`` of links between different hosts.

    ``pages`` has ``host`` and ``html``. A host and the domain right above it are
    linked both ways when both have pages, since one owner runs them.
    """
    found = (pages.select(F.col("host").alias("source"),
                          F.explode(F.regexp_extract_all("html", F.lit(_LINK))).alias("target"))
             .select("source", F.translate("target", UPPER, LOWER).alias("target")))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("source"),
                         F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("target"))
    above = above.join(hosts.withColumnRenamed("host", "target"), "target", "left_semi")
    return (found.unionByName(above).unionByName(above.select(
        F.col("target").alias("source"), F.col("source").alias("target")))
        .where("source != target and source != '' and target != ''")
        .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85,
           tolerance: float = 0.05) -> DataFrame:
    """Personalised PageRank ``(kind, host, score)`` for every ``kind`` of seed.

    ``seeds`` is ``(kind, host, score)`` and ``links`` is ``(kind, source, target,
    weight)``. Each step moves only the mass that arrived in the step before, and
    it ends when less than ``tolerance`` of the seeds' mass is on the move. Mass
    on a host without links to follow stays there, all of it.
    """
    total = links.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    links = land(links.join(total, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target",
        (damping * F.col("weight") / F.col("total")).alias("share")), "host-links")
    moving = land(seeds.withColumn("step", F.lit(0)), "spread")
    arrived, least = [moving], tolerance * (seeds.agg(F.sum("score")).first()[0] or 0.0)
    while (moving.agg(F.sum("score")).first()[0] or 0.0) > least:
        steps = [moving.select("kind", "host", "score", F.lit(0).alias("step"))]
        for step in range(1, _STEPS + 1):
            steps.append(steps[-1].join(links, ["kind", "host"])
                         .groupBy("kind", F.col("target").alias("host"))
                         .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
                         .withColumn("step", F.lit(step)))
        stored = land(reduce(DataFrame.unionByName, steps[1:]), "spread")
        arrived.append(stored)
        moving = stored.where(F.col("step") == _STEPS)
    left = links.select("kind", "host").distinct().withColumn("stays", F.lit(1 - damping))
    return (reduce(DataFrame.unionByName, arrived).groupBy("kind", "host")
            .agg(F.sum("score").alias("score")).join(left, ["kind", "host"], "left")
            .select("kind", "host", (F.col("score") * F.coalesce("stays", F.lit(1.0))).alias("score")))


def judge_pages(pages: DataFrame, rules: list[UrlRule], threshold: float = 1.0) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row per row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not read.
    Where no rule fits, pages of a host are blocked when its distrust less its
    trust, per page, exceeds ``threshold`` times the average page's. Pages
    without a host and hosts that no trust or distrust reaches are allowed.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"),
                         path_of(F.col("url")).alias("path"), "html")
    pages = pages.withColumn("rule", rule_name(F.col("host"), F.col("path"), rules))
    named = {rule.name: rule.verdict for rule in rules}
    verdict = F.lit(None).cast("string")
    for name, given in named.items():
        verdict = F.when(F.col("rule") == name, F.lit(given)).otherwise(verdict)
    pages = pages.withColumn("verdict", verdict)

    hosts = land(pages.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("verdict") == "allow").alias("allow"),
        F.count_if(F.col("verdict") == "block").alias("block")), "hosts")
    total = hosts.agg(*(F.sum(c).alias(c) for c in ("pages", "allow", "block"))).first()
    seeds = reduce(DataFrame.unionByName, [
        hosts.where(F.col(kind) > 0).select(F.lit(kind).alias("kind"), "host",
                                            (F.col(kind) / F.lit(total[kind])).alias("score"))
        for kind in ("allow", "block")])
    links = land(host_links(pages), "links")
    both = links.withColumn("kind", F.lit("allow")).unionByName(links.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "weight",
        F.lit("block").alias("kind")))
    balance = F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(-F.col("score")))
    blocked = (spread(seeds, both).groupBy("host").agg(balance.alias("distrust"))
               .join(hosts, "host")
               .where(F.col("distrust") * F.lit(total["pages"]) / F.col("pages") > threshold)
               .select("host", F.lit("block").alias("by_host")))
    return (pages.drop("html").join(land(blocked, "blocked-hosts"), "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict")))


RULES = [UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
         UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow")]


def url_verdict_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page under ``RULES``."""
    return judge_pages(read_table(spark, sf_dir, "pages"), RULES)
