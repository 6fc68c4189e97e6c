"""Tests for URL rule matching and propagation of block verdicts to aliases, using synthetic hosts and pages."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from modelmill.errors import DataError
from modelmill.llm import urls
from modelmill.llm.queries import URL_RULES
from modelmill.llm.url_filters import RULES_SCHEMA, apply_url_rules
from modelmill.session import create_local_df
from tests.llm.corpus import documents, to_sorted_tuples

REDIRECTS_SCHEMA = "source_url string, target_url string"


def _create_pages_df(spark, rows):
    pages_df = documents(spark, rows, "page_id bigint, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys(
            ["host", "path", "rule", "verdict", "place", "links"], lit("extra")
        )
    )


def _make_canonical_link_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://a.test/b/c/d?q=1"
    links = [
        "g",
        "./g",
        "/g",
        "//other.test/g",
        "?y",
        "g?y/../x#s",
        "..",
        "../g",
        "../../../g",
        "g/./h/..",
    ]
    links += [".hidden", "", "http://x.test"]
    resolved_df = create_local_df(spark, zip(links), "link string").select(
        urls.resolve_url(lit(base_url), col("link"))
    )
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(base_url, link) for link in links
    ]


def test_extracts_only_valid_canonical_and_meta_refresh_links(spark):
    expected = {
        "<LINK HREF='/a?x=1&amp;y=2' REL=Canonical>": ["/a?x=1&y=2"],
        '<meta content="0; URL=\'/b\'" http-equiv="Refresh"><link\nrel="alternate canonical"\nhref=/c>': [
            "/b",
            "/c",
        ],
        f"<!-- {_make_canonical_link_html('/d')} --><script>'{_make_canonical_link_html('/e')}'</script>": [],
        '<link rel="stylesheet" href="/canonical.css">': [],
        "<link rel=icon title=canonical href=/f><a rel=canonical href=/g>": [],
        "<link " * 50_000 + _make_canonical_link_html("/late"): ["/late"],
        "": [],
        None: None,
    }
    links_df = create_local_df(spark, zip(expected), "html string").select(
        urls.extract_alias_links(col("html"))
    )
    assert [row[0] for row in links_df.collect()] == list(expected.values())


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://Blog.Example.COM/en/x?y=/#z": (
            "blog.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com?to=https://a.net/es/": ("example.com", "", None, "allow"),
        "https://a.net/es": ("a.net", "/es", None, "allow"),
        "https://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        f"x://{'a.' * 20_000}net/es/": (
            f"{'a.' * 20_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "https://both.test/x": ("both.test", "/x", "both.test", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        *URL_RULES,
        ("block", "both.test", None),
        ("allow", "BOTH.test", ""),
    ]
    verdicts_df = apply_url_rules(
        _create_pages_df(spark, [(None, url, None) for url in expected] * 2),
        create_local_df(spark, rules, RULES_SCHEMA),
    )
    assert to_sorted_tuples(
        verdicts_df.select("host", "path", "rule", "verdict").collect()
    ) == to_sorted_tuples([*expected.values()] * 2)


@pytest.mark.usefixtures("every_group_is_hot")
def test_block_verdicts_propagate_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        (
            "https://mirror.test/1",
            _make_canonical_link_html("//spam.net/es/1"),
            "block",
        ),
        ("http://MIRROR.test/1#top", None, "block"),
        (
            "https://mirror.test/sub/2",
            '<meta http-equiv="refresh" content="0;url=../1">',
            "block",
        ),
        ("https://mirror.test/1?other", None, "allow"),
        ("https://short.test", None, "block"),
        ("https://landing.test/", None, "block"),
        (
            "https://shop.com/",
            _make_canonical_link_html("https://spam.net/fr/2"),
            "allow",
        ),
        ("https://spam.net/fr/2", None, "block"),
        (
            "https://partner.test/",
            _make_canonical_link_html("https://shop.com/"),
            "allow",
        ),
        ("https://loop.test/a", _make_canonical_link_html("b"), "allow"),
        (
            "https://loop.test/b",
            _make_canonical_link_html("a") + _make_canonical_link_html("b"),
            "allow",
        ),
        (None, _make_canonical_link_html("https://spam.net/es/1"), "allow"),
    ]
    redirect_chain = [
        ("https://short.test/", "https://unseen.test/"),
        ("https://unseen.test/", "https://mirror.test/sub/2"),
    ]
    redirects = [
        *redirect_chain,
        *redirect_chain,
        ("https://spam.net/es/9", "https://landing.test/"),
        (None, "https://loop.test/a"),
    ]
    pages_df = _create_pages_df(
        spark, [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    )
    rules_df = create_local_df(spark, URL_RULES, RULES_SCHEMA)
    result = sorted(
        apply_url_rules(
            pages_df, rules_df, create_local_df(spark, redirects, REDIRECTS_SCHEMA)
        ).collect()
    )
    assert [row.verdict for row in result] == [verdict for *_, verdict in cases]
    assert (result[4].rule, result[4].alias_class, result[4].alias_rule) == (
        None,
        "mirror.test/1",
        "net/es/",
    )


def test_empty_input_returns_no_rows_and_invalid_rules_raise(spark):
    assert apply_url_rules(
        _create_pages_df(spark, []), create_local_df(spark, [], RULES_SCHEMA)
    ).isEmpty()
    with pytest.raises(DataError, match="allow or block"):
        apply_url_rules(
            _create_pages_df(spark, []),
            create_local_df(spark, [("maybe", "a.test", "/")], RULES_SCHEMA),
        )
