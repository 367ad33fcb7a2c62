"""URL policy: host and path rules first, then a list of blocked URLs.

The list may hold billions of URLs.  A blocked Bloom filter (four 64-bit words per
block, one bit in each) passes listed URLs and a few others; an exact join of the
passed ones with the list removes the false hits.  Everything is DataFrame functions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletally.llm.common import staged

KEYS_PER_BLOCK = 16
DECIDED_PLACES = 1 << 16
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and port, path without closing slashes, and query without tracking fields, in one key."""
    host = F.regexp_replace(url_host(url), r"^www\.|:[0-9]*$", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    fields = F.filter(F.split(query, "&"), lambda field: ~field.rlike("^(utm_[a-z]*|ref|fbclid|gclid)=") & (field != ""))
    return F.concat(host, path, F.lit("?"), F.array_join(F.array_sort(fields), "&"))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule (host, path, verdict) that fits; null if none does.

    A rule fits its host and all subdomains, and paths that start with its path.
    """
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path))
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return name, verdict


def _places(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """Block of a key, and the bit it sets in each of the block's words."""
    bits = F.xxhash64(F.lit(1), key)
    one = F.lit(1).cast("long")
    words = [F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return F.pmod(F.xxhash64(key), F.lit(blocks).cast("long")), words


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """Filter of the column ``key``: block, w0 .. w3.  Blocks without keys are absent."""
    block, words = _places(F.col("key"), blocks)
    rows = keys.select(block.alias("block"), *[w.alias(f"w{i}") for i, w in enumerate(words)])
    return rows.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(4)])


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every row of ``pages``.

    ``listed`` has a column ``url`` of blocked URLs, with nulls and repeats allowed; both
    sides are compared by :func:`canonical_url`.  URLs that no rule fits are blocked if
    listed.  Null URLs and those without ``://`` have empty host and path and are allowed.
    Columns of ``pages`` with the names of added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    keys = staged(listed.where(url_host(F.col("url")) != "").select(canonical_url(F.col("url")).alias("key")).distinct(), "listed-urls")
    blocks = max(1, ceil(keys.count() / KEYS_PER_BLOCK))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in added]).alias("row")
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    key = canonical_url(F.col(f"row.{url}"))
    judged = pages.select(row, host.alias("host"), path.alias("path")).withColumns({"rule": rule, "verdict": verdict, "key": key})
    block, words = _places(F.col("key"), blocks)
    is_open = F.col("verdict").isNull() & (F.col("host") != "")
    # URLs already decided get places of no block, so that they match nothing and fill no single task.
    nowhere = -1 - F.monotonically_increasing_id() % DECIDED_PLACES
    probed = judged.withColumn("block", F.when(is_open, block).otherwise(nowhere)).join(bloom_blocks(keys, blocks), "block", "left")
    passes = is_open
    for i, word in enumerate(words):
        passes &= F.coalesce(F.col(f"w{i}").bitwiseAND(word) != 0, F.lit(False))
    probed = staged(probed.select("row", *added, "key", passes.alias("passes")), "probed-urls")
    hits = probed.where("passes").join(keys.withColumn("listed", F.lit(True)), "key", "left")
    hits = hits.withColumn("verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    rest = probed.where("not passes").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    return hits.select("row.*", *added).unionByName(rest.select("row.*", *added))
