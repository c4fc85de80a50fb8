"""Allow and block rules for urls, with block decisions that reach redirects and canonical aliases.

Every url is judged by its longest fitting rule.  A url without one shares the fate of its aliases:
redirects, canonical links and spellings of the same address are links between urls, and a blocked
url in a connected component blocks the rest of it, except urls that a rule allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.session import cut_lineage

CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """One spelling for urls that name the same page: no scheme, fragment, campaign tags or closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, r"(?<=[?&])utm_[^&]*(&|$)", ""), "[?&]$", "")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), kept)


def _target(tag: Column, attribute: str, url: Column) -> Column:
    """The address in a tag's attribute, completed from ``url`` if it starts with a slash; null if there is none."""
    link = F.regexp_replace(F.regexp_extract(tag, rf"(?i)\b{attribute}\s*=\s*[\"']?\s*([^\"'\s>]+)", 1), "&amp;", "&")
    scheme, site = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    full = F.when(link.startswith("//"), F.concat(scheme, link)).when(link.startswith("/"), F.concat(site, link)).otherwise(link)
    return F.when(full.contains("://"), full)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``url`` and ``target`` of every canonical link and redirecting meta tag in the pages."""
    tags = pages.select(F.col(url).alias("url"), F.regexp_extract(html, CANONICAL, 0).alias("link"), F.regexp_extract(html, REFRESH, 0).alias("meta"))
    tags = tags.where("url is not null and (link <> '' or meta <> '')")
    targets = F.array(_target(F.col("link"), "href", F.col("url")), _target(F.col("meta"), "url", F.col("url")))
    return tags.select("url", F.explode(targets).alias("target")).where("target is not null")


def _matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of every url that has one: ``url``, ``rule`` and ``blocked``.

    Rules are looked up by key, so their number doesn't matter: a url is asked for under each
    parent domain of its host and each beginning of its path as long as some rule's path.
    """
    known = rules.select(ascii_lower(F.col("host")).alias("_host"), F.col("path").alias("_path"), (F.col("action") == "block").alias("blocked"))
    known = known.where("_host is not null and _path is not null and blocked is not null").groupBy("_host", "_path").agg(F.min("blocked").alias("blocked"))
    lengths = F.lit(known.agg(F.coalesce(F.collect_set(F.length("_path")), F.array().cast("array<int>")).alias("n")).scalar())
    parts = urls.select("url", host_of(F.col("url")).alias("_site"), path_of(F.col("url")).alias("_whole"))
    dots = F.length("_site") - F.length(F.replace("_site", F.lit(".")))
    keys = parts.withColumn("_labels", F.explode(F.sequence(F.lit(1), dots + 1))).withColumn("_n", F.explode(lengths)).where(F.length("_whole") >= F.col("_n"))
    host, path = F.expr("substring_index(_site, '.', -_labels)"), F.substring(F.col("_whole"), F.lit(1), F.col("_n"))
    fits = keys.select("url", host.alias("_host"), path.alias("_path")).join(known, ["_host", "_path"])
    rule = F.concat("_host", "_path")
    best = F.max(F.struct(F.length(rule).alias("n"), (~F.col("blocked")).alias("allowed"), rule.alias("rule"))).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", (~F.col("best.allowed")).alias("blocked"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Verdict on the url of every page, one row per input row.

    ``rules`` has ``action`` (``allow`` or ``block``), ``host`` and ``path``: a rule fits its host
    and all its subdomains if the url's path starts with the rule's.  The longest rule wins, and of
    equally long ones an allowing one.  ``redirects`` (``url``, ``target``) adds links seen by a
    crawler to those in the pages.  A url that no rule fits is blocked if an alias is, else allowed.

    Returns ``key``, ``host``, ``path``, ``rule`` (host and path; null without one), ``verdict`` and
    ``inherited`` (whether the verdict comes from an alias).  A null url, or one without ``://``,
    has neither host nor path and is allowed.
    """
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target").where("url is not null and target is not null"))
    links = cut_lineage(links)
    named = pages.select(F.col(url).alias("url")).union(links.select("url")).union(links.select("target")).where("url like '%://%'")
    urls = cut_lineage(named.distinct())
    matched = cut_lineage(_matched(urls, rules))

    node = lambda name: F.unhex(F.md5(name))
    address = lambda name: node(F.concat(F.lit("="), plain_address(F.col(name))))  # never equal to a url's own node
    spelled = urls.select(node("url").alias("a"), address("url").alias("b"))
    roots = components(spelled.unionByName(links.select(node("url").alias("a"), node("target").alias("b"))))
    told = matched.where("blocked").select(node("url").alias("node")).join(roots, "node")
    blocked = cut_lineage(roots.join(told.select("root").distinct(), "root", "left_semi").select("node"))
    inherited = urls.join(matched, "url", "left_anti").withColumn("node", node("url")).join(blocked, "node", "left_semi")
    verdicts = matched.unionByName(inherited.select("url", F.lit(None).cast("string").alias("rule"), F.lit(True).alias("blocked")))

    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("url"))
    return rows.join(cut_lineage(verdicts), "url", "left").select(
        F.col("_key").alias(key),
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "rule",
        F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"),
        (F.col("rule").isNull() & F.coalesce("blocked", F.lit(False))).alias("inherited"),
    )
