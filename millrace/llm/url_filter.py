"""URL filtering by host/path rules and a blocklist, using only built-in Spark functions.

The blocklist may be far too large to broadcast, so a blocked Bloom filter is broadcast instead and rules out most
pages map-side. Only candidate matches are shuffled into an exact hash join, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import lower_ascii, text_or_empty
from millrace.llm.steps import skew_join, store
from millrace.operators.reshape import compute_once

# Each rule is a host followed by a path prefix.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Each Bloom filter block is one cache line of eight 64-bit lanes. A URL sets one bit in each lane of its block.
BLOOM_LANES = 8
URLS_PER_BLOCK = 40

# Caps the filter at 32 MB. A larger blocklist raises the false positive rate, which only affects performance.
MAX_BLOCKS = 1 << 19

# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Mapping[str, str] = RULES,
    most_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path prefix. The longest
    matching rule determines the verdict, with ties broken by code point order. If no rule matches, a page is blocked
    when its canonical URL equals that of a ``url`` in ``blocklist_df``, and allowed otherwise.

    A URL that is null or lacks ``://`` gets an empty host and path and a null canonical URL, and is allowed. In the
    blocklist, such a URL blocks nothing. Duplicate pages and null IDs are preserved, while the blocklist is
    deduplicated. Other columns are ignored. An empty blocklist blocks nothing, and empty input returns no rows.
    """
    blocked_urls_df = store(
        _parse_urls(blocklist_df).select("canonical_url").dropna().distinct(), "listed"
    )
    probed_df = store(
        probe_bloom_filter(
            _parse_urls(pages_df, "page_id"), blocked_urls_df, most_blocks
        ),
        "probed",
    )
    candidates_df = probed_df.filter("possible")

    url_counts_df = candidates_df.groupBy("canonical_url").agg(
        F.count("*").alias("uses")
    )
    lookup_df = url_counts_df.hint("shuffle_hash").join(
        blocked_urls_df.withColumn("listed", F.lit(True)), "canonical_url", "left"
    )
    verified_df = skew_join(
        candidates_df, store(lookup_df, "answers"), "canonical_url", ["page_id"]
    )
    flagged_df = (
        probed_df.filter("NOT possible")
        .unionByName(verified_df, allowMissingColumns=True)
        .fillna({"listed": False})
    )

    rule_conditions = [
        (rule, _matches_rule(rule))
        for rule in sorted(rules, key=lambda rule: (-len(rule), rule))
    ]
    matched_rule = F.coalesce(
        *(F.when(matches, rule) for rule, matches in rule_conditions),
        F.lit(None).cast("string"),
    )
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    verdict = F.coalesce(
        *(F.when(matches, rules[rule]) for rule, matches in rule_conditions),
        blocklist_verdict,
    )
    return flagged_df.select(
        "page_id",
        "host",
        "path",
        matched_rule.alias("rule"),
        verdict.alias("verdict"),
        "canonical_url",
        "listed",
    )


def probe_bloom_filter(
    df: DataFrame, blocked_urls_df: DataFrame, most_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add a ``possible`` flag that is true for every blocked ``canonical_url``, with about 0.5% false positives."""
    num_blocks = min(blocked_urls_df.count() // URLS_PER_BLOCK + 1, most_blocks)
    url = F.col("canonical_url")
    hashes = {
        "block": F.pmod(F.xxhash64(url), F.lit(num_blocks)),
        "bits": F.xxhash64(url, F.lit(1)),
    }
    lane_masks = {
        f"lane_{i}": F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63))")
        for i in range(BLOOM_LANES)
    }

    bloom_df = (
        blocked_urls_df.withColumns(hashes)
        .groupBy("block")
        .agg(*(F.bit_or(mask).alias(lane) for lane, mask in lane_masks.items()))
    )
    all_bits_set = reduce(
        Column.__and__,
        (F.col(lane).bitwiseAND(mask) != 0 for lane, mask in lane_masks.items()),
    )
    might_contain = F.coalesce(url.isNotNull() & all_bits_set, F.lit(False))
    return (
        df.withColumns(hashes)
        .join(F.broadcast(bloom_df), "block", "left")
        .select(*df, might_contain.alias("possible"))
    )


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``url`` into ``host``, ``path`` and ``canonical_url``.

    Canonicalization removes the scheme, user info, default port, ``www.`` or ``m.`` prefix, repeated and trailing
    slashes, index page, tracking parameters and fragment, and sorts the remaining query parameters.
    """
    host, path, query = (
        F.regexp_extract(text_or_empty("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    parts = F.struct(
        lower_ascii(host).alias("host"), path.alias("path"), query.alias("query")
    )
    df = compute_once(df.select(*passthrough_cols, "url"), "parts", parts).select(
        *passthrough_cols, "parts.*"
    )

    canonical_host = F.regexp_replace(
        "host", r"^(.*@)?((www|m)\.(?=.*\.[^.:]))?|\.?(:80|:443)?$", ""
    )
    canonical_path = F.regexp_replace(
        F.regexp_replace("path", "//+", "/"), r"/(index\.html?)?$", ""
    )
    query_params = F.sort_array(
        F.filter(
            F.split("query", "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    canonical_url = F.concat_ws(
        "?",
        F.concat(canonical_host, canonical_path),
        F.nullif(F.array_join(query_params, "&"), F.lit("")),
    )
    return compute_once(
        df, "canonical_url", F.when(F.col("host") != "", canonical_url)
    ).drop("query")


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col(
        "path"
    ).startswith(slash + path)
