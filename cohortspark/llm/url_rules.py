"""Judge urls by allow and block rules, and let blocks reach the aliases of a page."""

from __future__ import annotations

import html as markup
from collections.abc import Sequence
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a url; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def address(url: Column) -> Column:
    """Host, path and query of a url in one, without its fragment."""
    return F.concat(host_and_path(url)[0], F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def resolved(url: str, target: str) -> str:
    """Where a link of the page ``url`` leads; empty if it can't be read."""
    try:
        return urljoin(url, markup.unescape(target))
    except ValueError:
        return ""


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null.

    A rule, like ``example.com/en/``, fits its host and all subdomains where the path starts with
    the rule's path. Of equally long ones an allowing rule wins.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[1] == "allow", r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses (host, path and query) of pages and of the targets that they name as their
    canonical address or send their readers on to."""
    html = F.col("html").cast("string")
    canonical = F.regexp_extract(html, r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    onward = F.regexp_extract(html, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    told = F.lower(html)
    links = pages.select(
        "url",
        F.explode(
            F.array(
                F.when(told.contains("canonical"), canonical).otherwise(F.lit("")),
                F.when(told.contains("http-equiv"), onward).otherwise(F.lit("")),
            )
        ).alias("target"),
    ).where("target != ''")
    links = links.where(host_and_path(F.col("url"))[0] != "").withColumn("target", F.udf(resolved, "string")("url", "target"))
    return links.where(host_and_path(F.col("target"))[0] != "").select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` of every page.

    The longest fitting rule decides. Addresses that redirects and canonical links connect are one
    page under several names: where no rule fits, a page is blocked if a rule blocks one of its
    names and none allows another, and allowed otherwise. Scheme and fragment are not part of an
    address, and rules don't look at its query. Null urls and urls without ``://`` have no host, and no rule fits them. Rows
    count one by one, also if a ``page_id`` or url is null or repeated.
    """
    groups = connected_components(alias_links(pages))
    name, way = (F.regexp_extract("node", r"(?s)^([^/?]*)([^?]*)", i) for i in (1, 2))
    judged = groups.withColumn("verdict", rule_for(name, way, rules)["verdict"])
    blocked = (
        judged.groupBy("component")
        .agg(F.max((F.col("verdict") == "allow").cast("int")).alias("allows"), F.max((F.col("verdict") == "block").cast("int")).alias("blocks"))
        .where("blocks = 1 and allows = 0")
    )
    names = written(groups.join(blocked, "component").select(F.col("node").alias("address"), F.lit(True).alias("is_blocked")), "blocked-names")
    host, path = host_and_path(F.col("url"))
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), path.alias("path"))
    own = own.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)).withColumn("address", address(F.col("url")))
    by_name = F.when(F.col("is_blocked"), F.lit("block")).otherwise(F.lit("allow"))
    return own.join(names, "address", "left").select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_name).alias("verdict")
    )
