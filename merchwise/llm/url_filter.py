"""Allow and block decisions for pages, shared by all addresses of the same page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchwise.operators.components import connected_components

# A rule: host, path and verdict.  It fits the host, its subdomains and longer paths.
Rule = tuple[str, str, str]
ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host in lower case, or empty text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to a query or fragment, or empty text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or NULL."""
    fitting = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _without_dots(path: Column) -> Column:
    """A path in which ``.`` and ``..`` have been followed."""

    def follow(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.array_append(done, part))

    # Dots at the end name a folder, so a slash follows them.
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    first = F.slice(parts, 1, 1)
    followed = F.array_join(F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), first, follow), "/")
    return F.when(path.contains("/."), followed).otherwise(path)


def resolve(link: Column, url: Column) -> Column:
    """The address that a page at ``url`` means by ``link``, without query and fragment.

    NULL if the page has no address, or the link is empty or of a kind such as ``mailto:``.
    """
    path = F.regexp_extract(link, r"(?s)^[^?#]*", 0)
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)?", 1))
    return F.when((site == "") | (link == ""), None).otherwise(
        F.when(path.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), path)
        .when(path.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(path.startswith("//"), F.concat(F.regexp_extract(url, "(?s)^(.*?:)//", 1), path))
        .when(path.startswith("/"), F.concat(site, _without_dots(path)))
        .when(path == "", F.concat(site, path_of(url)))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, path))))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(source, target)``: the canonical address and the redirect that pages themselves name.

    Relative links are resolved against the page's own url; see ``resolve``.
    """
    html = F.col(html_col)
    canonical = F.regexp_extract(
        F.regexp_extract(html, r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0),
        r"(?i)\bhref=[\"']?([^\"'\s>]+)",
        1,
    )
    refresh = F.regexp_extract(
        F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>", 0),
        r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)",
        1,
    )
    found = pages.select(F.col(url_col).alias("source"), F.explode(F.array(canonical, refresh)).alias("link"))
    return found.select("source", resolve(F.col("link"), F.col("source")).alias("target")).filter(
        "target IS NOT NULL"
    )


def judge_pages(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Decide for every page whether it may be used.

    ``links`` holds redirects and canonical links from ``source`` to ``target``
    urls.  Addresses (host and path) that links connect, however many steps
    apart, are the same page.  A page's own rule decides first.  Without one it
    is allowed if a rule allows any of its other addresses, blocked if rules
    only block them, and allowed if no rule fits any.

    Returns the id, ``host``, ``path``, ``rule`` (NULL if none fits) and
    ``verdict``.  ``rules`` are few and become part of the plan.  Urls that are
    NULL or have no ``://`` have no address, no rule and no links.
    """
    host, path = F.col("host"), F.col("path")
    ends = links.select(
        *(F.concat(host_of(F.col(c)), path_of(F.col(c))).alias(c) for c in ("source", "target"))
    ).filter("source != '' AND target != ''")
    groups = connected_components(ends, "source", "target")
    members = groups.union(groups.select("component", "component")).distinct()
    # The host ends where the path starts, at the first slash.
    ruled = members.select(
        "node",
        "component",
        rule_for(
            F.regexp_extract("node", "^[^/]*", 0), F.regexp_extract("node", "(?s)/.*", 0), rules
        ).verdict.alias("verdict"),
    )
    # "allow" sorts before "block", so the smaller verdict is the one that counts.
    verdicts = ruled.groupBy("component").agg(F.min("verdict").alias("shared")).filter("shared IS NOT NULL")
    aliases = members.join(verdicts, "component").select("node", "shared")
    judged = pages.select(
        F.col(id_col).alias("id"),
        host_of(F.col(url_col)).alias("host"),
        path_of(F.col(url_col)).alias("path"),
    ).withColumn("own", rule_for(host, path, rules))
    return judged.join(aliases, F.concat(host, path) == F.col("node"), "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "shared", F.lit(ALLOW)).alias("verdict"),
    )
