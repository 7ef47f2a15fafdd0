"""Allow or block pages using host and path rules and a large blocklist of individual URLs.

Every task probes a size-bounded blocked Bloom filter built from the blocklist. Only possible
matches are shuffled for an exact hash join against the blocklist; all other pages skip the shuffle.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_url_decode,
    when,
)

from tillhouse.llm.bloom import build_bloom_filter
from tillhouse.llm.documents import pack_rows, or_empty, unpack_rows
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Tracking query parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, scoped to a `path` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as results show it, such as `example.com/en/`."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
    max_filter_bytes: int | None = None,
) -> DataFrame:
    """Add host, path, canonical_url, listed, rule and verdict columns based on each row's `url`.

    The longest matching rule applies, with ties broken by longer host, then block over allow. If no
    rule matches, a page is blocked when its canonical URL matches that of a `url` in `blocklist`.

    A null URL or one without `://` has an empty host and path, is never listed, and is allowed.
    Duplicate pages are each classified; nulls and duplicates in the blocklist have no effect.
    """
    canonical_blocklist_df = blocklist.select(
        canonicalize_url("url").alias("canonical_url")
    )
    blocked_urls_df = materialize(canonical_blocklist_df.distinct()).dropna()
    bloom_filter = build_bloom_filter(
        blocked_urls_df, "canonical_url", bits_per_url, max_filter_bytes
    )

    canonical_pages_df = pack_rows(pages).withColumn(
        "canonical_url", canonicalize_url("row.url")
    )
    probed_df = bloom_filter.probe(canonical_pages_df, "canonical_url")
    lookup_df = blocked_urls_df.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined_df = probed_df.filter("possible").join(lookup_df, "canonical_url", "left")
    flagged_df = joined_df.unionByName(
        probed_df.filter("NOT possible"), allowMissingColumns=True
    )

    host, path = extract_host_and_path("row.url")
    flagged_df = flagged_df.withColumns(
        {"host": host, "path": path, "listed": isnotnull("listed")}
    )
    return unpack_rows(
        flagged_df.withColumn(
            "rule", _match_longest_rule(col("host"), col("path"), rules)
        ),
        host="host",
        path="path",
        canonical_url="canonical_url",
        listed="listed",
        rule="rule.name",
        verdict=coalesce("rule.verdict", when(col("listed"), BLOCK).otherwise(ALLOW)),
    )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return the host (the full authority after the first `://`, A-Z lowercased) and the path."""
    host, path = (
        regexp_extract(or_empty(url), "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, `www.`, index file, duplicate and trailing slashes,
    tracking parameters and fragment, and sorts the remaining query parameters. The path keeps its
    case, with percent escapes decoded and `.` and `..` resolved.
    """
    host, path = extract_host_and_path(url)
    canonical_host = regexp_replace(
        host, r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?$", ""
    )
    canonical_path = regexp_replace(
        _resolve_dot_segments(_percent_decode_path(path)), r"/(?:index\.html?)?$", ""
    )
    query_params = split(regexp_extract(or_empty(url), r"^[^?#]*\?([^#]*)", 1), "&")
    canonical_params = sort_array(
        F.filter(
            query_params,
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    canonical_url = concat(
        canonical_host, canonical_path, lit("?"), array_join(canonical_params, "&")
    )
    return when(host != "", rtrim(canonical_url, lit("?")))


def _percent_decode_path(path: Column) -> Column:
    """Percent-decode a path, except for escaped delimiters. Paths with invalid UTF-8 are unchanged."""
    escaped_path = regexp_replace(path, "(?i)%(?=2[35f]|3f)", "%25")
    decoded = try_url_decode(replace(escaped_path, lit("+"), lit("%2B")))
    return when(path.contains("%") & ~decoded.contains("\ufffd"), decoded).otherwise(
        path
    )


def _resolve_dot_segments(path: Column) -> Column:
    """Remove empty and `.` segments, and resolve each `..` by dropping the preceding segment."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, greatest(size(stack) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(stack, segment))

    segments = array_remove(array_remove(split(path, "/"), ""), ".")
    collapsed = aggregate(segments, array().cast("array<string>"), apply_segment)
    resolved = when(array_contains(segments, ".."), collapsed).otherwise(segments)
    return concat(lit("/"), array_join(resolved, "/"))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
