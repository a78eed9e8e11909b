"""Allow and block decisions for page addresses, shared by addresses that lead to the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsift.llm.components import connected_components
from chatsift.session import written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
# Query fields that name the visitor's way to a page, not the page.
TRACKING = r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(&|$)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """What identifies the page behind a URL: all but its scheme, fragment and tracking fields; null without ``://``."""
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, AFTER_SCHEME, 3), TRACKING, ""), "[?&]$", "")
    return F.when(url.contains("://"), F.concat(host_of(url), path_of(url), query))


def without_dots(path: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(step))))
    return F.when(path.contains("/."), F.array_join(taken, "/")).otherwise(path)


def resolved(target: Column, url: Column) -> Column:
    """The full URL of a link target on the page at ``url``; null for a relative one if the page has no address, and for mail and scripts."""
    scheme, site = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)?", 1))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | ~url.contains("://"), None)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(path == "", F.concat(site, path_of(url), F.when(rest.startswith("?"), rest).otherwise(F.regexp_extract(url, AFTER_SCHEME, 3))))
        .otherwise(F.concat(site, without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), rest))
    )


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path prefix) that fits, as a struct of rule and verdict; null if none does."""
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
               F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for v, h, p in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def stated_links(pages: DataFrame) -> DataFrame:
    """Links (url, target) that pages state themselves: canonical addresses and redirects in their HTML."""
    canonical = F.regexp_extract("html", r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        "html", r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    stated = pages.select("url", F.explode(F.array(canonical, refresh)).alias("target")).where("target != ''")
    return stated.withColumn("target", F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block) of each url.

    ``rules`` is a policy list of (verdict, host, path prefix); a rule fits its host and all
    subdomains, and the longest that fits decides. Redirects (url, target; from crawl logs)
    and canonical links in the HTML, relative ones too, join addresses into groups of aliases; a group with one
    blocked address is blocked. An address that a rule allows stays allowed whatever its aliases say. All others are allowed.

    A null url or one without ``://`` has an empty host and path and no aliases;
    repeated rows are judged each; columns of ``pages`` with the new names are
    replaced; an empty table gives no rows. DataFrame functions alone do the work.
    """
    spark = pages.sparkSession
    links = stated_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    side = lambda c: F.struct(address_of(F.col(c)).alias("address"), longest_rule(host_of(F.col(c)), path_of(F.col(c)), rules)["verdict"].alias("verdict"))
    links = links.select("url", resolved(F.col("target"), F.col("url")).alias("target"))
    links = links.select(side("url").alias("a"), side("target").alias("b")).where("a.address is not null and b.address is not null")
    links = written(spark, links, "aliases")

    groups = connected_components(links.select("a.address", "b.address").toDF("a", "b"))
    judged = links.select("a.*").unionByName(links.select("b.*")).where("verdict = 'block'").distinct()
    blocked = groups.join(judged.withColumnRenamed("address", "node"), "node").select("component").distinct()
    aliases = written(spark, groups.join(blocked, "component").select(F.col("node").alias("blocked_address")).distinct(), "blocked")

    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    found = pages.select(*own, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = found.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("_address", address_of(F.col("url")))
    joined = found.join(aliases, F.col("_address") == F.col("blocked_address"), "left")
    by_alias = F.when(F.col("blocked_address").isNotNull(), "block").otherwise("allow")
    return joined.select(*own, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", by_alias).alias("verdict"))
