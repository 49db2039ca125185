"""URL verdicts from a tree of path templates per host.

Level by level, each frequent segment below a template stays literal, and the
rare ones, which vary from URL to URL, share a wildcard.  This goes on until no
template holds different paths with further segments.  Literal branches whose labelled
rates do not differ significantly from that of their node are merged, and of the others
those in the same tenth.  A template is rejected when the
smoothed share of bad ones among its labelled URLs reaches a bound.  Explicit
rules go first.

Null URLs and those without ``://`` have an empty host and path and form one
template.  Repeated URLs count as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.text import lower_ascii, written


#: Segments of a literal branch that its template names; of the others it gives the number.
NAMED = 8


@dataclass(frozen=True)
class Rule:
    """``site`` is a host, a slash and the start of a path, such as ``example.net/en/``."""

    verdict: str
    site: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.site.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


@dataclass(frozen=True)
class TreeConfig:
    """min_urls, min_share: a segment stays literal if it has so many URLs of its node,
    or this share of them and at least two; more data never blend it with others.  z: branches whose rates differ from their node's by fewer
    standard errors are merged.  weight: labelled URLs that the overall rate counts for.
    max_bad: bound on the smoothed bad share."""

    min_urls: int = 20
    min_share: float = 1 / 32
    z: float = 1.96
    weight: float = 10.0
    max_bad: float = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, found, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def _segments() -> Column:
    return F.filter(F.split("path", "/"), lambda s: s != "")


def _next_level(paths: DataFrame, level: int, config: TreeConfig, rate: float) -> DataFrame:
    """Extend the templates of the ``paths`` that have a segment at ``level``."""
    paths = paths.withColumn("segment", F.get(_segments(), F.lit(level)))
    node = ["host", "template"]
    branches = (
        paths.where(F.col("segment").isNotNull())
        .groupBy(*node, "segment")
        .agg(F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    )
    totals = branches.groupBy(*node).agg(
        F.sum("n").alias("n_urls"), ((F.sum("bad") + config.weight * rate) / (F.sum("labelled") + config.weight)).alias("pooled")
    )
    frequent = (F.col("n") >= config.min_urls) | (F.col("n") >= F.greatest(F.lit(2), config.min_share * F.col("n_urls")))
    smooth = (F.col("bad") + config.weight * rate) / (F.col("labelled") + config.weight)
    error = F.sqrt(F.col("pooled") * (1 - F.col("pooled")) / (F.col("labelled") + config.weight))
    apart = F.abs(F.col("p") - F.col("pooled")) > config.z * error
    literal = (
        branches.join(totals, node)
        .where(frequent)
        .withColumn("p", smooth)
        .withColumn("branch", F.when(apart, F.floor(F.col("p") * 10)))
        .groupBy(*node, "branch")
        .agg(F.sort_array(F.collect_list("segment")).alias("segments"))
    )
    # A segment is in one branch only, so the first ones tell long branches apart.
    more = F.size("segments") - NAMED
    name = F.concat(F.array_join(F.slice("segments", 1, NAMED), "|"), F.when(more > 0, F.concat(F.lit("|+"), more)).otherwise(F.lit("")))
    names = literal.select(*node, name.alias("name"), F.explode("segments").alias("segment"))
    step = F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.coalesce("name", F.lit("*"))))
    return paths.join(names, [*node, "segment"], "left").withColumn("template", F.concat("template", step)).drop("segment", "name")


def _can_split(paths: DataFrame, level: int) -> bool:
    """Whether a template holds several paths that have a segment at ``level``."""
    nodes = paths.where(F.size(_segments()) > level).groupBy("host", "template").agg(F.count(F.lit(1)).alias("paths"))
    return not nodes.where("paths > 1").isEmpty()


def template_table(urls: DataFrame, config: TreeConfig = TreeConfig()) -> DataFrame:
    """One row per (host, path) with its ``template``, its ``bad_share`` and ``rejected``.

    ``urls`` holds ``host``, ``path`` and ``bad`` (boolean, null where unlabelled).
    """
    paths = urls.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    paths = written(paths.withColumn("template", F.lit("")), "url-paths")
    total = paths.agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).first()
    rate = (total["bad"] or 0) / max(total["labelled"] or 0, 1)
    level = 0
    while _can_split(paths, level):
        paths = written(_next_level(paths, level, config, rate), "url-templates")
        level += 1
    deeper = F.size(_segments()) > level
    paths = paths.withColumn("template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))
    share = (F.sum("bad") + config.weight * rate) / (F.sum("labelled") + config.weight)
    templates = paths.groupBy("host", "template").agg(share.alias("bad_share"))
    return paths.join(templates, ["host", "template"]).select(
        "host", "path", "template", "bad_share", (F.col("bad_share") >= config.max_bad).alias("rejected")
    )


def judge_urls(pages: DataFrame, rules: list[Rule], config: TreeConfig = TreeConfig()) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``, ``bad``): by the longest fitting rule, else by its template.

    Returns ``page_id, host, path, rule, verdict, template, bad_share``.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    table = template_table(urls.select("host", "path", "bad"), config)
    rule = F.coalesce(
        *(
            F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.site).alias("site"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.site))
        ),
        F.lit(None).cast("struct<site: string, verdict: string>"),
    )
    return urls.join(table, ["host", "path"]).withColumn("_rule", rule).select(
        "page_id", "host", "path",
        F.col("_rule.site").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        "template", "bad_share",
    )
