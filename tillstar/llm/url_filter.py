"""URL filter: path rules first, then trust and distrust spread over links.

Rules name a host (with all its subdomains) and a path prefix; the longest
rule that fits a url decides.  Other urls are judged by their host: trust
starts at hosts with allowed pages and flows along links (personalised
PageRank), distrust starts at hosts with blocked pages and flows against the
links, to the hosts that point there.  A host with at least ``threshold`` of
its evidence on the side of distrust is blocked.  Only DataFrame functions run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tasks import frozen

ALLOW, BLOCK = "allow", "block"
#: Absolute and protocol-relative link targets, up to the end of their host.
LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null or text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct of
    rule text and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.6, change: float = 1e-6) -> DataFrame:
    """Personalised PageRank over ``edges`` (source, target, weight) from
    ``seeds`` (host, trust, distrust); distrust runs over reversed edges.

    Scores only grow from step to step.  The spread goes on until four steps
    reach no new host and raise no score by more than ``change`` of itself, as a
    verdict depends on the ratio of two scores, however small they are.  Mass at
    a host without links is not passed on.  Returns host, trust and distrust.
    """
    ways = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "weight")
    ways = ways.unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "weight")
    )
    out = ways.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    ways = frozen(ways.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("weight") / F.col("total")).alias("share")))
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "score"))
    total = start.groupBy("kind").agg(F.sum("score").alias("total"))
    start = frozen(
        start.where("score > 0").join(F.broadcast(total), "kind")  # two rows
        .select("kind", "host", (F.col("score") / F.col("total") * (1 - damping)).alias("score"))
    )
    score = start
    while True:
        before = score.withColumnRenamed("score", "before")
        for _ in range(4):
            moved = score.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
            score = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        score = frozen(score)
        grown = F.col("before").isNull() | (F.col("score") > F.col("before") * (1 + change))
        if score.join(before, ["kind", "host"], "left").where(grown).isEmpty():
            break
    side = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return score.groupBy("host").agg(side("trust"), side("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], threshold: float = 0.5) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule (null where no rule fits), verdict,
    trust and distrust (null for hosts that neither reaches).  A null url has
    an empty host and path and is allowed; null html has no links; repeated
    rows are judged alike; an empty table gives an empty result.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    links = pages.select(
        url_host(F.col("url")).alias("source"),
        F.explode(F.regexp_extract_all("html", F.lit(LINK_HOST), 1)).alias("target"),
    ).select("source", F.translate("target", UPPER, LOWER).alias("target"))
    edges = links.where("source <> '' and source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))
    ruled = lambda verdict: F.sum((F.col("found.verdict").eqNullSafe(verdict)).cast("double"))
    seeds = urls.where("host <> ''").groupBy("host").agg(ruled(ALLOW).alias("trust"), ruled(BLOCK).alias("distrust"))
    scores = spread_trust(edges, seeds)
    by_host = F.when(F.col("distrust") >= threshold * (F.col("trust") + F.col("distrust")), BLOCK).otherwise(ALLOW)
    return urls.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("distrust").isNull(), ALLOW).otherwise(by_host)).alias("verdict"),
        "trust", "distrust",
    )
