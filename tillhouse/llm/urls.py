"""URL filtering with allow/block rules on host and path, and a blocklist of individual URLs."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.columns import expand_struct_once

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for referral and campaign tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid|msclkid|ref)(=|\z)"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no ``://``.

    Strips the scheme, user info, ``www.``, ports 80 and 443, trailing dots and slashes, tracking parameters and the
    fragment. The remaining query parameters are sorted. Path case is preserved.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = F.concat(host, F.rtrim(extract_path(url), F.lit("/")))
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(url.contains("://"), F.concat_ws("?", base_url, query))


def build_blocklist(urls: DataFrame, bits_per_key: float = 16) -> BlockedBloomFilter:
    """Build a Bloom filter of canonical ``url`` values for ``apply_url_rules``, ignoring nulls and duplicates."""
    return BlockedBloomFilter(
        urls.select(canonicalize_url(F.col("url").cast("string"))), bits_per_key
    )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], blocklist: BlockedBloomFilter
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` for each row.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a page is blocked
    when its canonical URL is on the blocklist. A null or malformed URL has an empty host and path, and is allowed.
    Rows are not deduplicated.
    """
    url = F.col("url").cast("string")
    row = F.struct(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    parsed = pages.select(
        expand_struct_once(
            F.struct(row.alias("row"), canonicalize_url(url).alias("key"))
        )
    )
    flagged = (
        blocklist.mark(parsed)
        .select("row.*", "key", "listed")
        .withColumn("fit", _longest_matching_rule(rules))
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("listed"), "block"), F.lit("allow")
    )
    return flagged.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        F.col("key").alias("canonical_url"),
        "listed",
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
