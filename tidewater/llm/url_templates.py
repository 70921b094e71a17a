"""URL verdicts from host and path rules and from a tree of path templates per host.

The tree grows from the host downwards. Below each node, segment values that enough pages have
become branches of their own, and a wildcard stands for all others. Branches are then merged
from the deepest segments up to the host: siblings that differ in one segment
only give way to a wildcard where their shares of bad pages among the labelled ones
differ from the siblings' median by no more than chance. A template is rejected when its
share of bad pages, smoothed towards the overall share, reaches a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import saved
from tidewater.session import broadcast_if_small

#: A segment value is a branch if so many pages have it below its parent; fewer never differ by more than chance.
LEAST_PAGES = 4
#: Levels of a tree. What is left of a longer path counts as one segment.
MOST_LEVELS = 12
#: Labelled pages that the overall share counts as.
PRIOR_PAGES = 20
REJECT_SHARE = 0.5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and all paths that start alike, written host/path."""

    text: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.text.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL, both empty where it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def _templates(pages: DataFrame) -> tuple[DataFrame, int]:
    """``pages`` (page_id, host, path, bad) with the names on their way down the tree, and its depth."""
    # A path is empty or starts with a slash, so its first segment is empty.
    found = pages.select("*", F.split("path", "/", MOST_LEVELS + 1).alias("segments"), F.array(F.lit("")).alias("names"))
    depth = found.agg(F.max(F.size("segments"))).first()[0] or 0
    for place in range(1, depth):
        below = found.withColumn("segment", F.get("segments", F.lit(place)))
        branches = (below.where("segment <> ''").groupBy("host", "names", "segment").count()
                    .where(F.col("count") >= LEAST_PAGES).select("host", "names", "segment", F.lit(True).alias("branch")))
        known = below.join(broadcast_if_small(saved(branches, "url-branches")), ["host", "names", "segment"], "left")
        name = F.when((F.col("segment") == "") | F.col("branch"), F.col("segment")).otherwise("*")
        longer = F.when(F.col("segment").isNull(), F.col("names")).otherwise(F.concat("names", F.array(name)))
        found = known.select(*pages.columns, "segments", longer.alias("names"))
    return found.drop("segments"), depth


def _merged(branches: DataFrame, depth: int) -> DataFrame:
    """``branches`` (host, names, labelled, bad) with those of the group that each one ends up in."""
    own = branches.withColumn("group", F.col("names"))
    for place in range(depth - 1, 0, -1):
        wild = F.transform("group", lambda x, i: F.when((i == place) & (x != ""), "*").otherwise(x))
        group = (own.groupBy("host", "group").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
                 .withColumn("wild", wild))
        siblings = group.groupBy("host", "wild").agg(
            F.coalesce(F.percentile_approx(F.try_divide("b", "n"), 0.5), F.lit(0.0)).alias("share"), F.count("*").alias("siblings"))
        # Within three standard deviations of what the siblings' median share lets expect, one page granted.
        alike = ((F.col("b") - F.col("n") * F.col("share")) ** 2
                 <= 9 * (F.col("n") * F.col("share") * (1 - F.col("share")) + 1))
        moved = group.join(siblings, ["host", "wild"]).select(
            "host", "group", F.when(alike & (F.col("siblings") > 1), F.col("wild")).otherwise(F.col("group")).alias("next"))
        own = saved(own.join(moved, ["host", "group"]).drop("group").withColumnRenamed("next", "group"), "url-groups")
    whole = Window.partitionBy("host", "group")
    return own.select("host", "names", "group", F.sum("labelled").over(whole).alias("labelled"),
                      F.sum("bad").over(whole).alias("bad"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Verdicts for ``pages`` (page_id, url, and bad: true, false or null where unlabelled).

    Returns page_id, host, path, rule, template and verdict (``allow`` or ``block``) for
    every row. The longest rule that fits decides; without one the path's template does.
    A URL that is null or has no ``://`` has an empty host and path and is judged with
    the others like it. Without labels every template is allowed. Other columns are ignored.
    """
    host, path = split_url(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("bad").cast("int").alias("bad"))
    found, depth = _templates(saved(parts, "url-parts"))
    found = saved(found, "url-pages")
    branches = saved(found.groupBy("host", "names").agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "url-templates")
    labelled, bad = branches.agg(F.sum("labelled"), F.sum("bad")).first()
    overall = bad / labelled if labelled else 0.0
    share = (F.col("bad") + PRIOR_PAGES * overall) / (F.col("labelled") + PRIOR_PAGES)
    judged = _merged(branches, depth).select(F.col("host").alias("h"), F.col("names").alias("t"),
                                             F.array_join("group", "/").alias("group"),
                                             F.when(share >= REJECT_SHARE, "block").otherwise("allow").alias("judged"))
    rule, verdict = F.lit(None).cast("string"), F.col("judged")
    for x in sorted(rules, key=lambda x: len(x.text)):
        fits = x.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, x.text).otherwise(rule), F.when(fits, x.verdict).otherwise(verdict)
    return (found.join(broadcast_if_small(saved(judged, "url-verdicts")),
                       (F.col("host") == F.col("h")) & (F.col("names") == F.col("t")), "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.col("group").alias("template"),
                    verdict.alias("verdict")))
