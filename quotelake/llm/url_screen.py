"""Screen URLs against long lists of addresses.

A blocked Bloom filter of all listed entries goes to every task and lets through
the few addresses that may be listed.  Only these meet the list itself, in an
exact hash join that removes the filter's false positives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.bloom import bloom_filter, may_contain

TRACKING = re.compile(r"(?:utm_[^=&]*|ref|fbclid|gclid)(?:=[^&]*)?$")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, its letters A to Z lower-cased, and path without query and fragment; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda letters: letters[0].lower(), host), slash + path


def canonical(url: str | None) -> str:
    """One form for the addresses of one page: no scheme, fragment, tracking parameters or last slash."""
    host, path = split_url(url)
    _, _, query = (url or "").partition("#")[0].partition("?")
    kept = sorted(part for part in query.split("&") if part and not TRACKING.match(part))
    return re.sub(":(80|443)$", "", host) + path.rstrip("/") + ("?" + "&".join(kept) if kept else "")


def address_keys(url: str | None, labels: int, depth: int) -> list[str]:
    """List entries that would cover ``url``: itself, and folders on its host and parent domains.

    ``labels`` and ``depth`` are the most labels and folders of any listed rule.
    """
    host, path = split_url(url)
    parts, folders = host.split("."), path.split("/")[:-1]
    domains = [".".join(parts[at:]) for at in range(max(len(parts) - labels, 0), len(parts))]
    paths = ["/".join(folders[:at]) + "/" for at in range(1, min(len(folders), depth) + 1)]
    return ["=" + canonical(url), *(domain + path for domain in domains if domain for path in paths)]


def _entries(listed: DataFrame, rules: dict[str, str]) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(["=" + canonical(url) for url in batch.column(0).to_pylist()], pa.string())], ["key"])

    urls = (listed.where("instr(url, '://') > 0").select(F.col("url").cast("string")).mapInArrow(work, "key string").distinct()
            .select("key", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict")))
    if not rules:
        return urls
    given = listed.sparkSession.createDataFrame([(rule, rule, verdict) for rule, verdict in rules.items()], urls.schema)
    return urls.union(given)


def screen_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Decide for every page whether its address is allowed.

    ``listed`` has a column ``url`` of blocked addresses, which count in their
    canonical form.  ``rules`` maps a domain and folder, such as
    ``example.com/en/``, to ``allow`` or ``block``; a rule covers the folder on
    that domain and all its subdomains, and the longest one wins.  Rules come
    before listed addresses, and what neither covers is allowed.

    Returns for every row ``page_id, host, path, rule, verdict, listed``.  A
    null address, or one without ``://``, has an empty host and path and is
    allowed.
    """
    if wrong := [rule for rule in rules if not rule.endswith("/") or rule.startswith("/")]:
        raise ValueError(f"a rule is a domain and a folder that ends in a slash, not {wrong}")
    labels = max((rule.partition("/")[0].count(".") + 1 for rule in rules), default=0)
    depth = max((rule.count("/") for rule in rules), default=0)
    entries = _entries(listed, rules)
    words = bloom_filter(entries)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = batch.column(1).to_pylist()
            found = [split_url(url) for url in urls]
            hits = [[key for key in address_keys(url, labels, depth) if may_contain(words, key)] if host else []
                    for url, (host, _) in zip(urls, found)]
            yield pa.record_batch([batch.column(0), pa.array([host for host, _ in found], pa.string()),
                                   pa.array([path for _, path in found], pa.string()), pa.array(hits, pa.list_(pa.string()))],
                                  ["page_id", "host", "path", "hits"])

    seen = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
            .mapInArrow(look, "page_id long, host string, path string, hits array<string>"))
    possible = seen.where(F.size("hits") > 0).select("hits").distinct().withColumn("key", F.explode("hits"))
    longest = F.max(F.struct(F.coalesce(F.length("rule"), F.lit(0)), "rule", "verdict"))
    decided = (possible.join(entries, "key").groupBy("hits")
               .agg(longest.alias("best"), F.bool_or(F.col("rule").isNull()).alias("listed"))
               .select("hits", "best.rule", "best.verdict", "listed"))
    return (seen.join(decided, "hits", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"),
                    F.coalesce("listed", F.lit(False)).alias("listed")))
