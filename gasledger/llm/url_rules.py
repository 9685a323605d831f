"""Judging web addresses by rules that also hold for their aliases.

A site can leave a block list by answering under another name. Redirects and
canonical links tell which addresses are the same page: they are the edges of a
graph whose connected components are groups of aliases. An address that a rule
fits gets the rule's verdict. Any other one is allowed if an alias is
explicitly allowed, blocked if an alias is blocked, and allowed if no rule fits
any alias.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.llm.components import connected_components
from gasledger.llm.text import ascii_lower, quoted
from gasledger.session import stage

ALLOW, BLOCK = "allow", "block"
TARGETS = (  # where a page says that it is found, or sends its readers
    r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
)


def host(url: Column) -> Column:
    """From the first ``://`` to the path, lower-cased; empty if there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """From the host to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What tells pages apart: without scheme, ``www.``, fragment, closing slash
    and tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.startswith("utm_")), "&")
    return F.when(host(url) == "", url).otherwise(F.concat(
        F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/$", ""),
        F.lit("?"), query))


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each different ``url``: ``url``, ``rule``, ``verdict``.

    A rule has a ``host``, the start of a ``path`` and a ``verdict``, and fits
    the host's subdomains too. Addresses that no rule fits are left out.
    """
    labels = F.split(host(F.col("url")), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = urls.select("url", F.explode(above).alias("host")).filter("host != ''")
    fits = hosts.join(rules, "host").filter(path(F.col("url")).startswith(F.col("path")))
    rule = F.concat("host", "path")
    return fits.groupBy("url").agg(F.max(F.struct(
        F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best")).select(
        "url", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None,
          id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``.

    Aliases come from the pages' canonical links and refresh targets and from
    ``redirects``, a table of addresses in two columns, such as a crawl log.
    Relative links are no aliases. A NULL or malformed address has an empty
    host and path; no rule fits it.
    """
    table = pages.select(quoted(id_col).alias("id"), quoted(url_col).alias("url"),
                         quoted(html_col).alias("html"))
    targets = F.array(*[F.regexp_extract("html", t, 1) for t in TARGETS])
    edges = table.select("url", F.explode(targets).alias("target"))
    if redirects is not None:
        a, b = redirects.columns
        edges = edges.unionByName(redirects.select(F.col(a).alias("url"), F.col(b).alias("target")))
    edges = stage(edges.filter(F.col("url").isNotNull() & F.col("target").contains("://")),
                  "url_rules")
    urls = stage(table.select("url").unionByName(edges.select("url"))
                 .unionByName(edges.select(F.col("target").alias("url"))).dropna().distinct()
                 .withColumn("address", address(F.col("url"))), "url_rules")
    ruled = matched(urls, rules)
    aliases = connected_components(edges.select(address(F.col("url")).alias("a"),
                                                address(F.col("target")).alias("b")))
    known = stage(urls.join(ruled, "url", "left").join(
        aliases, F.col("address") == F.col("node"), "left").select(
        "url", "rule", "verdict", F.coalesce("component", "address").alias("page")), "url_rules")
    spread = stage(known.filter("verdict is not null").groupBy("page").agg(
        F.max(F.col("verdict") == ALLOW).alias("allowed")), "url_rules")
    inherited = F.when(~F.col("allowed"), BLOCK).otherwise(ALLOW)
    judged = stage(known.join(spread, "page", "left").select(
        "url", "rule", F.coalesce("verdict", inherited).alias("verdict")), "url_rules")
    return table.select("id", "url").join(judged, "url", "left").select(
        F.col("id").alias(id_col), host(F.col("url")).alias("host"),
        path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
