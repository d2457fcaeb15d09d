"""Allow or block pages by URL rules and, where no rule speaks, by their host's standing.

Standing is personalised PageRank over the links between hosts: trust spreads from trusted seeds
along links, distrust from blocked seeds against them. Every seed starts with the same standing, so
neither side gains by having more seeds. A host is blocked when most of its links lead to bad hosts
and its distrust is clearly above its trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.llm.text import lower_ascii
from duelstat.runtime import stage_table


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
         UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))

TRUST, DISTRUST, RISK = "trust", "distrust", "risk"

#: Words in a host name that make the host a seed of distrust.
BLOCKED_NAMES = ("adult", "ads-track", "casino", "cheap-pills", "free-bets", "spam")

#: Links with their host, which is empty for those inside the site; no anchors, mail addresses or scripts.
LINK = (r"(?i)\b(?:href|src)\s*+=\s*+[\"']?+\s*+(?!#|(?!https?://)[a-z][a-z0-9+.-]*+:)"
        r"(?:(?:https?:)?//([^/?#\"'\s<>]+))?")
#: How much standing is left after one link.
DAMPING = 0.85
#: A host is blocked from this risk on, if its distrust is also so many times its trust.
MOST = 0.5
CLEARLY = 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a NULL url or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fits(rule: UrlRule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def best_rule(rules: Sequence[UrlRule], host: Column, path: Column, field: str) -> Column:
    """``field`` of the longest rule that fits, NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.when(fits(rule, host, path), F.lit(getattr(rule, field))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) from the links in each page's html; links inside a host have it on both sides."""
    host, _ = host_and_path(F.col("url"))
    links = pages.select(host.alias("source"), F.explode(F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))).alias("target"))
    target = F.when(F.col("target") == "", F.col("source")).otherwise(lower_ascii(F.col("target")))
    return (links.select("source", target.alias("target")).where("source <> ''")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def _parent(host: Column) -> Column:
    return F.regexp_extract(host, r"^[^.]+\.(.+)$", 1)


def spread_standing(seeds: DataFrame, edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """(host, kind, seed, score) for every host that standing of any kind reaches.

    ``seeds`` has (host, kind) and ``edges`` (host, kind, next, share). Trust and distrust are personalised
    PageRanks: a seed restarts with ``1 - DAMPING`` in every round, and the shares of one ``host`` add up to
    ``DAMPING`` at most. Risk is the chance that following links ends at a bad host: seeds keep 1, and the
    shares of one ``next`` add up to ``DAMPING`` at most. So changes shrink each round and the loop ends.
    """
    restart = F.when(F.col("kind") == RISK, 1.0).otherwise(1 - DAMPING)
    scores = stage_table(seeds.select("host", "kind", F.lit(1.0).alias("seed"), restart.alias("score")), "standing")
    edges = stage_table(edges, "standing-edges")
    change = 1.0 if edges.limit(1).count() else 0.0
    while change > tolerance:
        moved = (edges.join(scores, ["host", "kind"])
                 .select(F.col("next").alias("host"), "kind", (F.col("share") * F.col("score")).alias("gain"),
                         F.lit(0.0).alias("seed"), F.lit(0.0).alias("old")))
        kept = scores.select("host", "kind", F.lit(0.0).alias("gain"), "seed", F.col("score").alias("old"))
        score = (F.when(F.col("kind") == RISK, F.greatest(F.max("seed"), F.sum("gain")))
                 .otherwise((1 - DAMPING) * F.max("seed") + F.sum("gain")))
        fresh = stage_table(kept.unionByName(moved).groupBy("host", "kind").agg(
            F.max("seed").alias("seed"), score.alias("score"), F.sum("old").alias("old")), "standing")
        change = fresh.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0
        scores = fresh.drop("old")
    return scores


def standing_edges(links: DataFrame, sites: DataFrame) -> DataFrame:
    """(host, kind, next, share) from links and from (site, subdomain) pairs, which count as one link each.

    Trust runs along links and distrust against them, both divided by the links of the host that gives
    it; a site passes either on to its subdomains but takes none back. Risk runs against links too, divided
    by all links of the host that takes it: one link to a bad host among many good ones is little risk.
    """
    across = links.where("source <> target")
    below = sites.select(F.col("site").alias("host"), F.col("subdomain").alias("next"), F.lit(1).cast("long").alias("links"))
    passed = (across.select(F.lit(TRUST).alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links")
              .unionByName(across.select(F.lit(DISTRUST).alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "links"))
              .unionByName(below.withColumn("kind", F.explode(F.array(F.lit(TRUST), F.lit(DISTRUST))))))
    given = passed.groupBy("host", "kind").agg(F.sum("links").alias("all"))
    taken = links.select(F.col("target").alias("host"), F.col("source").alias("next"), "links").unionByName(below)
    # A link inside a host leads to the host's own risk, which the weight of its other links takes in.
    inside = F.when(F.col("host") == F.col("next"), F.col("links")).otherwise(0)
    weight = taken.groupBy("next").agg(F.sum(F.col("links") - DAMPING * inside).alias("all"))
    share = (DAMPING * F.col("links") / F.col("all")).alias("share")
    return (passed.join(given, ["host", "kind"]).select("host", "kind", "next", share)
            .unionByName(taken.where("host <> next").join(weight, "next").select("host", F.lit(RISK).alias("kind"), "next", share)))


def on_list(hosts: DataFrame, listed: DataFrame) -> DataFrame:
    """Those of ``hosts`` that are in ``listed`` themselves or lie below a host that is."""
    parts = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    known = listed.select(lower_ascii(F.col("host")).alias("end"))
    return hosts.select("host", F.explode(ends).alias("end")).join(known, "end", "left_semi").select("host").distinct()


def blocked_hosts(pages: DataFrame, rules: Sequence[UrlRule] = RULES, blocked_names: Sequence[str] = BLOCKED_NAMES,
                  listed: DataFrame | None = None) -> DataFrame:
    """Seeds of distrust, and hosts that link mostly to bad hosts and are far less trusted than distrusted.

    Trusted seeds are hosts that a rule allows as a whole.
    """
    links = stage_table(host_links(pages), "host-links")
    own, _ = host_and_path(F.col("url"))
    hosts = stage_table(pages.select(own.alias("host")).union(links.select("target")).where("host <> ''").distinct(), "hosts")
    sites = (hosts.select(F.col("host").alias("subdomain"), _parent(F.col("host")).alias("host")).join(hosts, "host")
             .select(F.col("host").alias("site"), "subdomain"))
    named = rf"(^|[.-])({'|'.join(blocked_names)})[0-9]*([.-]|$)"
    bad = hosts.where(F.col("host").rlike(named)) if blocked_names else hosts.where("false")
    bad = bad.union(on_list(hosts, listed)).distinct() if listed is not None else bad
    whole = [rule for rule in rules if rule.path == "/" and rule.verdict == "allow"]
    good = hosts.where(best_rule(whole, F.col("host"), F.lit("/"), "verdict").isNotNull()).join(bad, "host", "left_anti")
    seeds = (bad.withColumn("kind", F.explode(F.array(F.lit(DISTRUST), F.lit(RISK))))
             .union(good.withColumn("kind", F.lit(TRUST))))
    of_kind = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)).otherwise(0.0))
    return (spread_standing(seeds, standing_edges(links, sites)).groupBy("host")
            .agg(of_kind(RISK, "seed").alias("seed"), of_kind(RISK, "score").alias("risk"),
                 of_kind(DISTRUST, "score").alias("distrust"), of_kind(TRUST, "score").alias("trust"))
            .where((F.col("seed") > 0) | (F.col("risk") >= MOST) & (F.col("distrust") >= CLEARLY * F.col("trust")))
            .select("host"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, blocked_names: Sequence[str] = BLOCKED_NAMES,
               listed: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page; a page without a host is allowed.

    The longest fitting rule decides; other pages follow their host. ``listed`` is a block list of
    any length with a column ``host``, which covers subdomains too. Repeated rows are judged
    alike, and columns other than page_id, url and html are ignored.
    """
    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    blocked = blocked_hosts(pages, rules, blocked_names, listed).withColumn("by_host", F.lit("block"))
    rule = lambda field: best_rule(rules, F.col("host"), F.col("path"), field)
    return (found.join(blocked, "host", "left")
            .select("page_id", "host", "path", rule("name").alias("rule"),
                    F.coalesce(rule("verdict"), "by_host", F.lit("allow")).alias("verdict")))
