"""Allow or block pages using site rules and a URL blocklist.

A small set of site rules takes precedence. Other pages are blocked if their canonical URL is on the
blocklist. The blocklist can be any size: it is summarised by a blocked Bloom filter (Putze, Sanders
and Singler, 2007) that never exceeds the broadcast limit. Only Bloom filter hits go through an
exact hash join, which removes false positives. The remaining pages are never shuffled.

A URL that is null, empty or missing `://` has an empty host and path, matches no rule or blocklist
entry, and is allowed. Such URLs are ignored in the blocklist. Long URLs are not truncated. Each
input row is classified independently, and duplicate blocklist entries have no effect. If matching
rules have equal length, `block` takes precedence. An empty blocklist blocks nothing, and empty
input produces no rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.llm.bloom import BlockedBloomFilter
from corkwise.llm.expressions import ascii_lower, expand_struct
from corkwise.operators.joins import SALT, salted
from corkwise.sources.scratch import scratch_table

ALLOW, BLOCK = "allow", "block"

# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid|msclkid|ref)(=|\z)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class SiteRule(NamedTuple):
    """A rule matching URLs by path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and the next `/`, `?` or `#`."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL so that equivalent URLs compare equal, or return null if it has no host.

    Drops the scheme, user info, default port, a leading `www.` or `m.`, index files, redundant
    slashes, tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"^([^@]*@)?((www|m)\.)?|\.?(:(80|443))?\z", ""
    )
    path = F.regexp_replace(extract_path(url), "/{2,}", "/")
    path = F.regexp_replace(path, r"/(index\.(html?|php))?\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        _extract_url_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query)
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`) by the longest matching rule, else `blocklist` (`url`).

    Returns `page_id`, `host`, `path`, `rule` (null if none matches), `verdict`, `canonical_url` and
    `listed`.
    """
    url = F.col("url")
    blocked_urls = blocklist.select(canonical_url(url).alias("canonical_url"))
    blocked_urls = scratch_table(blocked_urls.distinct().dropna())
    url_parts = F.struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    bloom = BlockedBloomFilter(blocked_urls, "canonical_url", bits_per_url)
    probed = bloom.probe(pages.select("page_id", expand_struct(url_parts)), "possible")
    lookup = blocked_urls.withColumn("listed", F.lit(True))
    salted_hits, salted_lookup = salted(
        probed.where("possible"), lookup, ["canonical_url"]
    )
    joined = salted_hits.join(
        salted_lookup.hint("shuffle_hash"), ["canonical_url", SALT], "left"
    )
    all_pages = joined.unionByName(
        probed.where("NOT possible"), allowMissingColumns=True
    )

    rule = _longest_matching_rule(rules)
    is_listed = F.col("listed").isNotNull()
    return all_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule.verdict, F.when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching columns `host` and `path`."""

    def build_rule_expr(rule: SiteRule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}: {rule}")
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        decision = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), decision)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(build_rule_expr, sorted_rules), no_match)
