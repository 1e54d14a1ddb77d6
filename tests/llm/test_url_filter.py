"""Tests for URL filter rules and path templates, using synthetic URLs."""

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    collect_in_input_order,
    with_conflicting_columns,
)
from tonesieve.llm.inputs import URL_RULES
from tonesieve.llm.url_filter import filter_urls, learn_template_tree
from tonesieve.sources.tables import create_small_dataframe


def make_pages_df(spark, rows):
    return create_small_dataframe(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        "row long, url string, bad boolean",
    )


@pytest.fixture(scope="module")
def tree(spark):
    rows = [(f"http://a.test/news/{n}.html", n == 0) for n in range(40)]
    rows += [(f"http://a.test/tag/word-{n}/feed", n > 0) for n in range(30)]
    rows += [
        (f"http://a.test/label/other-{n}/feed", True if n == 0 else None)
        for n in range(3)
    ]
    rows += [(f"http://a.test/drafts/{n}", None) for n in range(5)]
    rows += [
        (f"http://b.test/{section}/{n}", n % 100 < bad_pct)
        for section, bad_pct in [("x", 100), ("y", 76)]
        for n in range(200)
    ]
    rows += [("http://c.test/once", True)] * 50 + [
        (f"http://d.test/a/b/c/d/e{n}", True) for n in range(9)
    ]
    rows += [(f"http://e.test/{n}", False) for n in range(1000)]
    return learn_template_tree(
        make_pages_df(spark, [*rows, (None, None), ("http://ok.com/", True)]),
        max_depth=4,
    )


def test_templates_are_generalised_merged_and_smoothed(spark, tree, without_broadcasts):
    def smoothed_rate(n_bad: int, n_labelled: int):
        return pytest.approx((n_bad + 2 * 394 / 1482) / (n_labelled + 2))

    expected = {
        "https://A.test/news/999.html?x=/tag/": (
            "/news/*",
            smoothed_rate(1, 40),
            "allow",
        ),
        "http://a.test/tag/never-seen/feed/": (
            "/tag/*/feed",
            smoothed_rate(30, 31),
            "block",
        ),
        "http://a.test/label/other-1/feed": (
            "/tag/*/feed",
            smoothed_rate(30, 31),
            "block",
        ),
        "http://a.test/tag/word-1": ("/tag/*", smoothed_rate(0, 0), "allow"),
        "http://a.test/drafts/1": ("/drafts/*", smoothed_rate(0, 0), "allow"),
        "http://b.test/x/7": ("/x/*", smoothed_rate(200, 200), "block"),
        "http://b.test/y/7": ("/y/*", smoothed_rate(152, 200), "block"),
        "http://c.test/once": ("/*", smoothed_rate(1, 1), "allow"),
        "http://d.test/a/b/c/d/x/y/z": ("/a/b/c/d/**", smoothed_rate(9, 9), "block"),
        "http://unknown.test/tag/word-1/feed": ("/*/*/*", smoothed_rate(0, 0), "allow"),
    }
    result = filter_urls(
        make_pages_df(spark, [(url, None) for url in expected]), [], tree
    )
    assert collect_in_input_order(result, "template", "bad_share", "verdict") == list(
        expected.values()
    )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark, tree):
    expected = {
        "http://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "a/b://net/es/x://com/": ("net", "/es/x://com/", "net/es/", "block"),
        "://É.net/fr/\n1#/": ("É.net", "/fr/\n1", "net/fr/", "block"),
        "http://long.test" + "/x" * 50_000: ("long.test", "/x" * 50_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(url, None) for url in expected] * 2), "host", "shape"
    )
    result = filter_urls(pages_df, URL_RULES, tree)
    assert (
        collect_in_input_order(result, "host", "path", "rule", "verdict")
        == list(expected.values()) * 2
    )
    assert_columns_preserved(result, "shape")


def test_tree_grows_to_depth_needed_to_separate_labels(spark):
    prefix = "/a/b/c/d/e/f/g/h"
    long_path = "/x" * 5_000
    sections = [
        ("casino", True, 300),
        ("news", False, 1000),
        ("i/j/poker", True, 30),
        ("i/j/sport", False, 100),
    ]
    rows = [
        (f"http://a.test{prefix}/{section}/{n}", is_bad)
        for section, is_bad, count in sections
        for n in range(count)
    ]
    rows += [(f"http://a.test{prefix}", False), ("http://b.test/about", False)]
    rows += [(f"http://pure.test{long_path}/page-{n}", True) for n in range(20)]
    inseparable_rows = [
        (f"http://mixed.test{long_path}/{n}", n % 2 == 0) for n in range(20)
    ]
    deep_tree = learn_template_tree(make_pages_df(spark, rows + inseparable_rows))
    actual = collect_in_input_order(
        filter_urls(make_pages_df(spark, rows), [], deep_tree), "verdict", "template"
    )
    assert [verdict for verdict, _ in actual] == [
        "block" if is_bad else "allow" for _, is_bad in rows
    ]
    blocked_templates = {template for verdict, template in actual if verdict == "block"}
    assert blocked_templates == {
        f"{prefix}/casino/**",
        f"{prefix}/i/j/poker/**",
        "/x" * 8 + "/**",
    }
    assert deep_tree.depth == 11


def test_handles_empty_tables(spark):
    empty_tree = learn_template_tree(make_pages_df(spark, []))
    assert filter_urls(make_pages_df(spark, []), URL_RULES, empty_tree).collect() == []
    assert collect_in_input_order(
        filter_urls(make_pages_df(spark, [("http://a.test/x", None)]), [], empty_tree),
        "verdict",
    ) == [("allow",)]
