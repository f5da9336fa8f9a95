"""Judging urls by host and path rules and by a large list of urls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflux.llm.bloom import FILTER_BLOCKS, bloom_filter, probe
from metroflux.llm.text import LOWER, UPPER

#: Host prefixes that name another door to the same site.
SAME_SITE = r"^(www|m)\."


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One spelling for the urls of a page: no scheme, query, fragment, ``www.`` or ``m.``, ``.html`` or last slash."""
    return F.concat(F.regexp_replace(host, SAME_SITE, ""), F.regexp_replace(path, r"(\.html)?/*$", ""))


def judge_urls(
    pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]], blocks: int = FILTER_BLOCKS, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Return ``id, host, path, rule, verdict, listed`` for every url.

    ``rules`` are (``host/path``, ``allow`` or ``block``): a rule fits its host and all
    subdomains where the path starts with the rule's, and the longest wins. Other urls
    are blocked when ``listed`` (column ``url``) holds the same page. A Bloom filter of
    the list, of bounded size, picks possible hits; only those are joined with the list.

    Null urls and texts without ``://`` have empty host and path, fit no rule and are
    allowed. Repeated rows, and urls listed twice, give one result a row.
    """
    host, path = host_and_path(F.col(url_col))
    seen = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    fits, says = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        hit = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit(slash + rest))
        fits, says = F.when(hit, F.lit(rule)).otherwise(fits), F.when(hit, F.lit(verdict)).otherwise(says)
    seen = seen.select("id", "host", "path", fits.alias("rule"), says.alias("says"), canonical(F.col("host"), F.col("path")).alias("page"))

    listed_host, listed_path = host_and_path(F.col("url"))
    pages_listed = listed.select(canonical(listed_host, listed_path).alias("page")).where("page <> ''").distinct()
    probed = probe(seen, "page", bloom_filter(pages_listed, "page", blocks), blocks)
    exact = probed.where("_possible").join(pages_listed.withColumn("listed", F.lit(True)), "page", "left")
    columns = ["id", "host", "path", "rule", "says", F.coalesce("listed", F.lit(False)).alias("listed")]
    judged = exact.select(*columns).union(probed.where("not _possible").withColumn("listed", F.lit(False)).select(*columns))
    verdict = F.coalesce("says", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("id", "host", "path", "rule", verdict.alias("verdict"), "listed")
