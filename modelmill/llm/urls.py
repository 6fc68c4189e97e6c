"""Column functions for parsing URLs and extracting redirects and canonical links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

# Captures the host, path and query of a URL.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Also matches comments and scripts, so that tags inside them are skipped.
LINK_AND_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
CANONICAL_TAG_PATTERN = (
    r"""(?is)^link.*?\srel\s*=\s*(?:["'](?:[^"']*\s)?)?canonical\b"""
)
REFRESH_TAG_PATTERN = r"""(?is)^meta.*?\shttp-equiv\s*=\s*["']?refresh\b"""
CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
REFRESH_TARGET_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]*)"""
)
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group_index), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters. Empty if there is no `://`."""
    return translate(
        _extract_url_part(url, 1), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to its host, path and query, dropping the scheme and fragment. Null if there is no host."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(nullif(extract_host(url), lit("")), path, _extract_url_part(url, 3))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), resolved).otherwise(path)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve a link against the `base` URL."""
    scheme, link_path = substring_index(base, "://", 1), regexp_extract(
        link, r"^[^?#]*", 0
    )
    base_dir = regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    path = (
        when(link_path == "", extract_path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, lit("/"), link_path))
    )
    query_and_fragment = substr(link, length(link_path) + 1)
    return (
        when(link.rlike(SCHEME_PATTERN), link)
        .when(link.startswith("//"), concat(scheme, lit(":"), link))
        .when((link == "") | link.startswith("#"), base)
        .otherwise(
            concat(
                scheme,
                lit("://"),
                extract_host(base),
                _remove_dot_segments(path),
                query_and_fragment,
            )
        )
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects. Null if `html` is null."""

    def extract_target(tag: Column) -> Column:
        canonical = when(
            tag.rlike(CANONICAL_TAG_PATTERN),
            regexp_extract(tag, CANONICAL_TARGET_PATTERN, 1),
        )
        link = canonical.when(
            tag.rlike(REFRESH_TAG_PATTERN),
            regexp_extract(tag, REFRESH_TARGET_PATTERN, 1),
        )
        return replace(link, lit("&amp;"), lit("&"))

    return array_compact(
        transform(
            regexp_extract_all(html, lit(LINK_AND_META_TAG_PATTERN), 1), extract_target
        )
    )
