"""Allows or blocks web pages by host and path rules, carried over to their aliases.

A page that redirects to another or names it as canonical is the same page under a second
address, and so is one whose address differs only in scheme, a leading "www.", a final slash
or the fragment. Connected components over these links give the groups of aliases. A page
without a rule of its own is blocked when an alias is, unless an alias is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, lower-cased; else empty."""
    host = F.substring_index(F.substring_index(F.substring_index(_after_scheme(url), "#", 1), "?", 1), "/", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    place = F.substring_index(F.substring_index(_after_scheme(url), "#", 1), "?", 1)
    return F.substring(place, F.length(F.substring_index(place, "/", 1)) + 1, F.length(place))


def address(url: Column) -> Column:
    """The part of a url that tells pages apart: host without www., path without its final slash, query."""
    rest = F.substring_index(_after_scheme(url), "#", 1)
    query = F.substring(rest, F.length(F.substring_index(rest, "?", 1)) + 1, F.length(rest))
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/$", ""), query)


def _without_dots(path: Column) -> Column:
    """A path that begins with / after its steps . and .. are taken."""

    def step(parts: Column, x: Column) -> Column:
        parent = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
        return F.when(x == ".", parts).when(x == "..", parent).otherwise(F.concat(parts, F.array(x)))

    ended = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    parts = F.split(F.substring(ended, 2, F.length(ended)), "/", -1)
    return F.concat(F.lit("/"), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/"))


def completed(target: Column, url: Column) -> Column:
    """The full address of a link target on the page `url`; null if it names no other page."""
    place = F.substring_index(F.substring_index(target, "#", 1), "?", 1)
    query = F.substring(target, F.length(place) + 1, F.length(target))
    folder = F.concat(F.lit("/"), F.regexp_replace(path_of(url), "^/|[^/]*$", ""))
    path = F.when(place == "", path_of(url)).when(F.startswith(place, F.lit("/")), _without_dots(place)).otherwise(_without_dots(F.concat(folder, place)))
    scheme = F.substring_index(url, "://", 1)
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | target.rlike("^(?:#|[A-Za-z][A-Za-z0-9+.-]*:)") | (host_of(url) == ""), None)
        .when(F.startswith(target, F.lit("//")), F.concat(scheme, F.lit(":"), target))
        .otherwise(F.concat(scheme, F.lit("://"), host_of(url), path, query))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """(url, target) from the canonical links and refresh redirects in the pages' html, with
    relative targets completed from the page's own url."""
    tag = r"(?i)<{}\b(?=[^>]*\b{}\s*=\s*[\"']?{}\b)[^>]*\b{}[\"']?([^\"'\s>]+)"
    canonical = F.regexp_extract("html", tag.format("link", "rel", "canonical", r"href\s*=\s*"), 1)
    redirect = F.regexp_extract("html", tag.format("meta", "http-equiv", "refresh", r"url\s*="), 1)
    found = pages.select("url", F.explode(F.filter(F.array(canonical, redirect), lambda x: x != "")).alias("target"))
    return found.select("url", completed(F.col("target"), F.col("url")).alias("target")).where("target is not null")


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """`pages` (url) plus host, path, rule and rule_verdict, null where no rule fits.

    `rules` has host, path and verdict ("allow" or "block"). A rule fits its host and all
    subdomains when the page's path starts with the rule's. The longest rule wins, at equal
    length an allowing one.
    """
    placed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    placed = placed.fillna("", ["host", "path"])
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct(
        F.length(F.concat("path", "rule_host")).alias("length"),
        (F.col("verdict") == "allow").alias("allow"),
        F.concat("rule_host", "path").alias("rule"),
        "path",
    )
    own = (
        placed.select("host").distinct()
        .withColumn("rule_host", F.explode(parents))
        .join(rules.withColumnRenamed("host", "rule_host"), "rule_host")
        .groupBy("host").agg(F.collect_set(rule).alias("host_rules"))
    )
    best = F.array_max(F.filter("host_rules", lambda x: F.startswith("path", x["path"])))
    return (
        placed.join(own, "host", "left")
        .withColumn("best", best)
        .withColumns({"rule": F.col("best.rule"), "rule_verdict": F.when(F.col("best.allow"), "allow").when(~F.col("best.allow"), "block")})
        .drop("host_rules", "best")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of `pages` (page_id, url).

    `links` (url, target) names aliases. The page's own rule decides; without one, an allowed
    alias allows, a blocked alias blocks, and anything else is allowed. A null url, or one
    without "://", has an empty host and path and no aliases.
    """
    matched = match_rules(pages.select("page_id", "url"), rules)
    matched = matched.withColumn("node", F.when(F.col("host") != "", address(F.col("url"))))
    links = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b")).where("a <> '' and b <> ''")
    groups = connected_components(links)
    grouped = matched.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    decided = grouped.where("rule_verdict is not null and group is not null").groupBy("group").agg(F.min("rule_verdict").alias("alias_verdict"))
    return grouped.join(decided, "group", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict")
    )
