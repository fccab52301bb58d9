"""Allow and block decisions for URLs that also hold for their redirects and canonical addresses.

Rules decide URLs by host and path.  Redirects and canonical links say that two
addresses are the same resource; connected components over these links carry a
decision to all aliases of a URL.  A rule always decides the URLs that it fits;
among aliases an allowed one outweighs blocked ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.operators.components import connected_components
from holdwise.sources.tables import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: str) -> Column:
    """Host of a URL in lower case; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """Path of a URL as it stands, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def resource(url: str) -> Column:
    """What two spellings of an address share: host, path and query, without scheme and fragment."""
    return F.concat(url_host(url), url_path(url), F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit("")))


def matching_rule(host: str, path: str, rules: list[tuple[str, str, str]], value: Column | None = None) -> Column:
    """The longest of ``rules`` (host, path, verdict) that fits, as ``hostpath``, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))
    fits = [((F.col(host) == name) | F.endswith(F.col(host), F.lit("." + name))) & F.startswith(F.col(path), F.lit(start))
            for name, start, _ in ordered]
    return F.coalesce(*[F.when(fit, F.lit(name + start)) for fit, (name, start, _) in zip(fits, ordered)], F.lit(None).cast("string"))


def resolved(target: str, url: str) -> Column:
    """The address that ``target`` stands for on the page at ``url``; one with a scheme stands as it is.

    On a page whose own address has no host, a relative target stays without one.
    """
    path, rest = F.regexp_extract(target, "^[^?#]*", 0), F.regexp_extract(target, "(?s)[?#].*", 0)
    folder = F.regexp_extract(url_path(url), "(?s)^.*/", 0)
    full = (F.when(F.startswith(path, F.lit("/")), path).when(path == "", url_path(url))
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path)))
    # A dot segment at the end names a folder.
    parts = F.split(F.regexp_replace(F.regexp_replace(full, r"(/\.\.?)$", "$1/"), "^/", ""), "/")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))))
    return (F.when(F.rlike(target, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")), F.col(target))
            .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
            .when(url_host(url) == "", F.col(target))
            .when(F.startswith(target, F.lit("#")), F.col(url))
            .otherwise(F.concat(F.lit("http://"), url_host(url), F.lit("/"), F.array_join(kept, "/"), rest)))


def declared_links(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) of every canonical link and immediate refresh in ``pages`` (url, html).

    Relative targets are resolved against the page's own URL.
    """
    found = pages.select("url", F.explode(F.array(*[
        F.when(F.contains(F.lower("html"), F.lit(word)), F.regexp_extract("html", pattern, 1))
        for word, pattern in (("canonical", _CANONICAL), ("http-equiv", _REFRESH))])).alias("target"))
    return (found.where("target <> '' and url is not null")
            .select(F.col("url").alias("from_url"), resolved("target", "url").alias("to_url")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``links`` (from_url, to_url) are redirects and canonical links.  ``rule``
    is the rule that fits the URL itself.  A URL that none fits takes the
    verdict of its aliases: allow if a rule allows one of them, else block if a
    rule blocks one, else ``default``.  A null URL has no alias; links with an
    end that is null or has no ``://`` are left out.
    """
    kinds = {host + path: verdict for host, path, verdict in rules}
    verdict = lambda rule: reduce(lambda out, kind: F.when(F.col(rule) == kind[0], kind[1]).otherwise(out), kinds.items(), F.lit(None))
    judged = (pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                           F.when(F.col("url").contains("://"), resource("url")).alias("resource"))
              .withColumn("rule", matching_rule("host", "path", rules)))
    edges = links.select(resource("from_url").alias("a"), resource("to_url").alias("b")).where("a <> '' and b <> ''")
    known = saved(connected_components(edges, "a", "b"), "url-aliases")
    parts = known.select("component", F.regexp_extract("node", "^[^/?#]*", 0).alias("host"),
                         F.regexp_extract("node", r"(?s)^[^/?#]*([^?]*)", 1).alias("path"))
    votes = (parts.withColumn("rule", matching_rule("host", "path", rules)).withColumn("verdict", verdict("rule"))
             .groupBy("component").agg(F.min("verdict").alias("inherited")).where("inherited is not null"))  # allow sorts first
    aliases = known.join(votes, "component").select(F.col("node").alias("resource"), "inherited")
    return (judged.join(aliases, "resource", "left")
            .select("page_id", "host", "path", "rule", F.coalesce(verdict("rule"), "inherited", F.lit(default)).alias("verdict")))
