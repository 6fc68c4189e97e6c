"""Allow or block pages by URL, and propagate blocks to the aliases of blocked pages.

A blocked page often stays reachable at other URLs: short links, mirrors and moved domains.
Redirects and canonical links form a graph of those URLs, whose connected components are the alias
classes. Everything uses native Spark expressions, and the rules table can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
)

from modelmill import storage
from modelmill.errors import raise_on_invalid_rows
from modelmill.llm import urls
from modelmill.llm.components import connected_components
from modelmill.operators.skew import salted_join
from modelmill.scratch import ScratchSpace

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"


def _extract_host_and_path(url_column: str) -> Column:
    """Return a `place` struct of the URL's host and path, the only parts used for rule matching."""
    return struct(
        urls.extract_host(col(url_column)).alias("host"),
        urls.extract_path(col(url_column)).alias("path"),
    ).alias("place")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Validate the rules and deduplicate them by `scope` (host and path). Allow takes precedence over block."""
    is_valid = col("verdict").isin(ALLOW, BLOCK) & col("host").rlike(r"\A[^/?#]+\z")
    raise_on_invalid_rows(
        rules.filter(~coalesce(is_valid, lit(False))),
        "a rule needs a host and the verdict allow or block",
    )
    host = urls.extract_host(concat(lit("://"), "host"))
    path = coalesce("path", lit(""))
    scope = struct(host.alias("host"), path.alias("path"))
    return (
        rules.select(scope.alias("scope"), "verdict")
        .groupBy("scope")
        .agg(F.min("verdict").alias("verdict"))
    )


def _match_longest_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `ruling` (verdict and longest matching rule) for each host and path that matches a rule.

    Looks up only the host's suffixes, and only path prefixes whose length equals that of a rule for the suffix.
    """
    path_lengths = collect_set(length("scope.path")).alias("lengths")
    lengths_by_host = rules.groupBy(col("scope.host").alias("ending")).agg(path_lengths)
    max_labels = rules.agg(F.max(size(split("scope.host", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(
            *[substring_index("place.host", ".", -n) for n in range(1, max_labels + 1)]
        )
    )
    host_matches = salted_join(
        host_paths.select("place", explode(suffixes).alias("ending")),
        lengths_by_host,
        "ending",
        ["place"],
        "inner",
    )
    scope = struct(
        col("ending").alias("host"), left("place.path", "length").alias("path")
    )
    candidate_scopes = host_matches.withColumn("length", explode("lengths")).select(
        "place", scope.alias("scope")
    )
    rule = concat("scope.host", "scope.path")
    rank = struct(-length(rule), struct("verdict", rule.alias("rule")).alias("ruling"))
    rule_matches = salted_join(candidate_scopes, rules, "scope", ["place"], "inner")
    return rule_matches.groupBy("place").agg(F.min(rank)["ruling"].alias("ruling"))


def _resolve_alias_verdicts(
    edges: DataFrame, rule_matches: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each linked `address` with its `alias_class` and the verdict and rule inherited from that class, if any."""
    normalized_edges = edges.select(
        *[urls.normalize_url(col(name)).alias(name) for name in edges.columns]
    )
    alias_classes = connected_components(normalized_edges, scratch).toDF(
        "address", "alias_class"
    )
    endpoints = edges.select(explode(array(*edges.columns)).alias("url"))
    members = endpoints.select(
        urls.normalize_url(col("url")).alias("address"), _extract_host_and_path("url")
    ).distinct()
    matched_members = salted_join(
        members, rule_matches, "place", ["address"], "inner"
    ).join(alias_classes, "address")
    # "allow" sorts before "block", so taking the minimum gives an explicit allow precedence.
    class_verdicts = scratch.store(
        matched_members.groupBy("alias_class").agg(F.min("ruling").alias("inherited"))
    )
    return scratch.store(
        salted_join(alias_classes, class_verdicts, "alias_class", ["address"])
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign a verdict to each page (`page_id`, `url`, `html`) using the rules (`verdict`, `host`, `path`).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    matching rule applies, and allow wins ties. An unmatched page is blocked if a rule blocks one of its
    aliases and no rule allows any of them; otherwise it is allowed. Aliases come from the pages'
    canonical links and meta refresh redirects, and from `redirects` (`source_url`, `target_url`). They
    are transitive and bidirectional, including through URLs that were never fetched.

    Returns one row per input row: `page_id`, `host`, `path`, `rule` (the direct match, or null), `verdict`,
    `alias_class` (the class's smallest normalized URL, or null without aliases) and `alias_rule` (the rule
    inherited from the class).

    A URL that is null or has no `://` gets an empty host and path, has no aliases, and is allowed. Null
    HTML and null link endpoints produce no edges; cycles and duplicates are harmless. A rule with a null
    path matches every path. A rule with a missing host or an unknown verdict raises an error.
    """
    with ScratchSpace(pages.sparkSession, "url-filters") as scratch:
        parsed_pages = scratch.store(
            pages.select(
                "page_id", "url", urls.extract_alias_links(col("html")).alias("links")
            )
        )
        page_links = parsed_pages.select(
            col("url").alias("source_url"), explode("links").alias("link")
        )
        edges = page_links.select(
            "source_url",
            urls.resolve_url(col("source_url"), col("link")).alias("target_url"),
        )
        edges = scratch.store(
            edges
            if redirects is None
            else edges.union(redirects.select(*edges.columns))
        )
        all_urls = parsed_pages.select("url").union(
            edges.select(explode(array(*edges.columns)))
        )
        host_paths = scratch.store(
            all_urls.select(_extract_host_and_path("url")).distinct()
        )
        # Force a sort-merge join: the matches grow with the page count, but compress so well that Spark would broadcast them.
        rule_matches = scratch.store(
            _match_longest_rules(host_paths, scratch.store(_normalize_rules(rules)))
        ).hint("merge")

        keyed_pages = parsed_pages.select(
            "page_id",
            _extract_host_and_path("url"),
            urls.normalize_url(col("url")).alias("address"),
        )
        pages_with_rules = salted_join(keyed_pages, rule_matches, "place", ["page_id"])
        page_verdicts = salted_join(
            pages_with_rules,
            _resolve_alias_verdicts(edges, rule_matches, scratch),
            "address",
            ["page_id"],
        ).select(
            "page_id",
            "place.host",
            "place.path",
            "ruling.rule",
            coalesce("ruling.verdict", "inherited.verdict", lit(ALLOW)).alias(
                "verdict"
            ),
            "alias_class",
            col("inherited.rule").alias("alias_rule"),
        )
        return storage.checkpoint(page_verdicts)
