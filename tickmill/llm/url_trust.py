"""Which URLs to keep: host and path rules, and trust spread over the links between hosts.

Rules decide what they cover.  For all other pages the hosts' link graph decides.  Hosts that the
rules mostly allow are trusted seeds, and a personalised PageRank from them follows the links:
what trusted hosts link to gains trust.  Hosts that the rules mostly block are distrusted seeds,
and the same walk follows the links backwards: who links to blocked hosts gains distrust.  A host
with more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.llm.common import materialise

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Absolute and scheme-relative links; relative ones stay on their host.
_LINK = r"""(?is)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: str) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case, or ''."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _URL, 1)
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to `?`, `#` or the end, or ''."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _URL, 2)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits columns host and path, or null.

    The list is a configuration, so it is part of the expression and needs no join.
    """
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}"))
                   & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.text))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """source and target of the links between different hosts, each pair once."""
    linked = pages.select(url_host("url").alias("source"),
                          F.explode(F.array_distinct(F.regexp_extract_all(
                              F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1)))).alias("to"))
    return (linked.select("source", F.translate("to", _UPPER, _LOWER).alias("target"))
            .where((F.col("source") != "") & (F.col("source") != F.col("target"))).distinct())


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
           cut_every: int = 6) -> DataFrame:
    """Personalised PageRank of several walks at once: walk, host and score.

    `links` has walk, source and target; `seeds` has walk, host and weight.  In every round a host
    passes `damping` of its score on to its targets in equal parts, and seeds get the rest.  Scores
    of hosts without links end there.  Scores only grow from round to round; the walk ends once
    `cut_every` rounds reach no new host and raise no host's score by more than the share
    `tolerance`, so hosts far from every seed are settled as well as near ones.
    """
    out = links.groupBy("walk", "source").agg(F.count("*").alias("targets"))
    flow = materialise(links.join(out, ["walk", "source"]), "host-links")
    start = seeds.select("walk", "host", ((1 - damping) * F.col("weight")).alias("score"))
    scores, moving = start, True
    while moving:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(cut_every):
            passed = (flow.join(scores.withColumnRenamed("host", "source"), ["walk", "source"])
                      .select("walk", F.col("target").alias("host"),
                              (damping * F.col("score") / F.col("targets")).alias("score")))
            scores = passed.union(start).groupBy("walk", "host").agg(F.sum("score").alias("score"))
        scores = materialise(scores, "host-scores")
        moving = not (scores.join(before, ["walk", "host"], "left")
                      .where(F.col("before").isNull()
                             | (F.col("score") > F.col("before") * (1 + tolerance))).isEmpty())
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    `rule` is null where no rule fits.  Null URLs and those without `://` have an empty host and
    path; an empty host takes no part in the graph and is allowed, like hosts no walk reaches.
    Repeated rows are judged one by one.
    """
    judged = materialise(
        pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
        .withColumn("found", matching_rule(rules))
        .select("page_id", "host", "path", "found.rule", "found.verdict"), "judged-urls")

    def share(verdict: str) -> Column:
        return F.avg((F.coalesce("verdict", F.lit("")) == verdict).cast("double"))

    hosts = (judged.where("host != ''").groupBy("host")
             .agg(share("allow").alias("allowed"), share("block").alias("blocked")))
    seeds = materialise(reduce(DataFrame.union, [
        hosts.where(F.col(part) > 0.5).select(F.lit(walk).alias("walk"), "host",
                                              F.lit(1.0).alias("weight"))
        for walk, part in (("trust", "allowed"), ("distrust", "blocked"))]), "seeds")
    links = materialise(host_links(pages), "links")
    both = (links.select(F.lit("trust").alias("walk"), "source", "target")
            .union(links.select(F.lit("distrust"), "target", "source")))

    def score(walk: str) -> Column:
        return F.sum(F.when(F.col("walk") == walk, F.col("score")).otherwise(0.0))

    bad = materialise(spread(both, seeds).groupBy("host")
                      .agg((score("distrust") > score("trust")).alias("bad")).where("bad"), "bad-hosts")
    return (judged.join(bad, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("bad"), "block").otherwise("allow"))
                    .alias("verdict")))
