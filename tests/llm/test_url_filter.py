"""Tests for URL rules and path templates. All URLs and pages are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import SYLLABLES, plan
from tests.support.compare import assert_rows
from tests.support.frames import create_df
from tiffin.llm.jobs import URL_RULES
from tiffin.llm.url_filter import TreeSettings, classify_urls, is_likely_spam


def pages(spark, rows):
    ddl = "page_id bigint, url string, is_bad boolean, host string, verdict string"
    return create_df(spark, ddl, [(*row, "spare", "spare") for row in rows])


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/x" * 3000
    cases = {
        "http://A.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://net/\n://b": ("net", "/\n://b", "net/", "block"),
        "x://É.example.com/de/#/": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "x://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        f"x://internet{deep_path}": ("internet", deep_path, None, "allow"),
        **dict.fromkeys(["example.net/", "", None], ("", "", None, "allow")),
    }
    classified_df = classify_urls(
        pages(spark, [(None, url, None) for url in cases] * 2), URL_RULES
    )
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )
    assert not any(
        node in plan(classified_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_templates_merge_only_similar_branches(spark):
    labelled_paths = [
        (f"user/{name}/ads/{n}", True) for n, name in enumerate(SYLLABLES)
    ]
    labelled_paths += [
        (f"user/{name}/posts/{n}.html", False) for n, name in enumerate(SYLLABLES)
    ]
    labelled_paths += [(f"news/{n}", False) for n in range(80)]
    rows = [(0, f"http://a.invalid/{path}", is_bad) for path, is_bad in labelled_paths]
    rows += [
        (1, "http://a.invalid/user/newcomer/ads/77", None),
        (2, "http://a.invalid/user/newcomer/posts/0123456789abcdef0.html", None),
        (3, "http://b.invalid/user/ka/ads/1", None),
        (4, "http://c.invalid/only", True),
    ]
    classified_df = classify_urls(pages(spark, rows)).filter("page_id > 0")
    assert_rows(
        classified_df.select("page_id", "template", "verdict"),
        [
            (1, "/user/*/ads/*", "block"),
            (2, "/user/*/posts/*.html", "allow"),
            (3, "/user/ka/ads/*", "allow"),
            (4, "/only", "allow"),
        ],
    )
    assert classified_df.filter("page_id = 1").first().purity == pytest.approx(
        (12 + 2 * 13 / 105) / 14
    )


def test_final_pass_generalises_all_path_depths(spark):
    rows = [
        (0, f"x://h/{a}/{b}/{c}", True) for a in "pq" for b in "rs" for c in "tu"
    ] * 4
    classified_df = classify_urls(pages(spark, rows), settings=TreeSettings(passes=1))
    assert_rows(classified_df.select("template", "verdict"), [("/*/*/*", "block")] * 32)


def test_weak_labels_use_only_visible_text(spark):
    cases = {
        "<p>A plain page.</p>": False,
        '<a href="/casino?$$$$$">Alphabets</a>': False,
        "<p>Best CASINO in town</p>": True,
        "<p>buy!! now!! $$$</p>": True,
        "": False,
        None: None,
    }
    html_df = create_df(spark, "html string", zip(cases))
    assert_rows(html_df.select("html", is_likely_spam(col("html"))), cases.items())
