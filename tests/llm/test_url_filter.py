"""Tests for URL rule matching, alias links and verdict propagation across aliases. All URLs are fictitious."""

import random
import re
from dataclasses import astuple

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from heliovane.llm import urls
from heliovane.llm.recipe import URL_RULES
from heliovane.llm.url_filter import filter_urls
from heliovane.llm.url_rules import ALLOW, BLOCK, UrlRule, build_rule_matcher
from tests.llm.corpus import table
from tests.support import assert_rows_equal, get_executed_plan, settings

RULES_SCHEMA = "verdict string, host string, path string"


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        table("pages", [(page_id, *row) for page_id, row in enumerate(rows)])
    )


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


@pytest.fixture(params=["list", "table"])
def given_as(request, spark):
    return (
        list
        if request.param == "list"
        else lambda rules: spark.createDataFrame([*map(astuple, rules)], RULES_SCHEMA)
    )


def test_longest_rule_for_host_or_parent_domain_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://b.com/de/": ("example.org", "", None, "allow"),
        "ftp://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "http://b.com:80/de/": ("b.com:80", "/de/", None, "allow"),
        "b.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = filter_urls(
        make_pages_df(spark, [(url, None) for url in [*cases] * 2]), URL_RULES
    ).drop("alias_rule")
    assert_rows_equal(
        verdicts_df,
        [(page_id, *result) for page_id, result in enumerate([*cases.values()] * 2)],
    )


def test_extracts_only_valid_canonical_links_and_meta_refreshes(spark):
    cases = {
        "<LINK HREF=' /a?b&amp;c ' REL='alternate Canonical'>": ["/a?b&c"],
        "<link\nrel=canonical href=/plain>": ["/plain"],
        """<meta content="0; URL='/next'" http-equiv="Refresh">""": ["/next"],
        '<link rel="stylesheet" href="/s"><a rel="canonical" href="/a"><meta name="refresh">': [],
        f"<!-- {make_canonical_link_html('/old')} --><script>'{make_canonical_link_html('/js')}'</script>{make_canonical_link_html('/new')}": [
            "/new"
        ],
        "<p>" * 300_000
        + "<!--"
        + "x" * 900_000
        + "-->"
        + make_canonical_link_html("/late"): ["/late"],
        None: None,
    }
    assert evaluate(spark, urls.declared_targets, cases) == cases


def test_resolves_links_against_base_url(spark):
    cases = {
        "HTTPS://B.test": "b.test/",
        "//b.test/x#top": "b.test/x",
        "/x?utm_source=feed&id=1&gclid=2": "a.test/x?id=1",
        "other": "a.test/one/two/other",
        "../up/./here": "a.test/one/up/here",
        "../../../..": "a.test/",
        "?page=2": "a.test/one/two/page?page=2",
        "mailto:someone@a.test": None,
        "#top": None,
        "": None,
    }
    base_url = F.lit("http://a.test/one/two/page?q")
    assert (
        evaluate(spark, lambda link: urls.resolve_link(base_url, link), cases) == cases
    )


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark, given_as):
    rules = [
        UrlRule(BLOCK, "bad.test"),
        UrlRule(ALLOW, "good.test"),
        UrlRule(BLOCK, "good.test"),
        UrlRule(BLOCK, "www.m.test"),
    ]
    blocked_by_alias = ("block", "bad.test/")
    allowed_by_alias = ("allow", "good.test/")
    unaffected = ("allow", None)
    cases = [
        *(
            (
                (
                    f"http://hop{hop}.test/",
                    make_canonical_link_html(f"https://hop{hop + 1}.test"),
                ),
                blocked_by_alias,
            )
            for hop in range(12)
        ),
        (
            (
                "http://hop12.test/",
                '<meta http-equiv="refresh" content="0;url=//bad.test/never-fetched">',
            ),
            blocked_by_alias,
        ),
        *(
            (
                (
                    f"http://leaf{leaf}.test/",
                    make_canonical_link_html("http://hub.test/"),
                ),
                blocked_by_alias,
            )
            for leaf in range(200)
        ),
        (
            ("http://bad.test/page", make_canonical_link_html("http://hub.test/")),
            ("block", None),
        ),
        (("http://short.test/x#top", None), blocked_by_alias),
        (
            ("http://bad.test/copy", make_canonical_link_html("http://good.test/a")),
            ("block", None),
        ),
        (
            ("http://mirror.test/a", make_canonical_link_html("http://good.test/a")),
            allowed_by_alias,
        ),
        (("http://good.test/a", ""), unaffected),
        (("http://www.m.test/a/index.html", None), ("block", None)),
        (("http://m.test/a", None), ("block", "www.m.test/")),
        (("http://self.test/", make_canonical_link_html("/")), unaffected),
        ((None, make_canonical_link_html("http://bad.test/")), unaffected),
    ]
    redirect_rows = [("https://short.test/x", "http://bad.test/y"), (None, "x")]
    redirects_df = spark.createDataFrame(redirect_rows, ["from_url", "to_url"])
    verdicts_df = filter_urls(
        make_pages_df(spark, [page for page, _ in cases]), given_as(rules), redirects_df
    )
    expected = [(page_id, *result) for page_id, (_, result) in enumerate(cases)]
    assert_rows_equal(verdicts_df.select("page_id", "verdict", "alias_rule"), expected)


def test_empty_rule_set_allows_all_urls(spark, given_as):
    verdicts_df = filter_urls(
        make_pages_df(spark, [("http://a.test/", None)]), given_as([])
    )
    assert_rows_equal(verdicts_df, [(0, "a.test", "/", None, "allow", None)])


def test_matcher_selects_highest_priority_matching_rule(spark, given_as):
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 4))
        path_chars = rng.choices("/é", k=rng.randint(0, 4))
        return ".".join(labels), "".join(path_chars)

    def find_best_rule(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        matching_rules.sort(
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict,
                rule.host + rule.path,
            )
        )
        return astuple(matching_rules[0]) if matching_rules else (None, None, None)

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), host, path)
        for host, path in (generate_host_and_path() for _ in range(90))
        if host
    ]
    url_rows = [generate_host_and_path() for _ in range(900)]
    matched_df = build_rule_matcher(given_as(rules))(
        spark.createDataFrame(url_rows, "host string, path string")
    )
    assert_rows_equal(
        matched_df.select("host", "path", "fit.*"),
        [(*row, *find_best_rule(*row)) for row in url_rows],
    )


def test_skewed_host_does_not_cause_join_explosion(spark):
    host = F.lit("video.test").alias("host")
    path = F.format_string("/watch/%d/", "id").alias("path")
    rules_df = spark.range(0, 300_000, 3).select(
        F.lit(BLOCK).alias("verdict"), host, path
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = build_rule_matcher(rules_df)(
            spark.range(300_000).select("id", host, path)
        )
        counts_df = matched_df.groupBy(F.col("id") % 3 == 0, "fit.verdict").count()
        assert_rows_equal(counts_df, [(True, BLOCK, 100_000), (False, None, 200_000)])
        assert not re.search(
            "Python|Arrow|Broadcast|Cartesian|NestedLoop", get_executed_plan(counts_df)
        )


def test_rule_row_with_null_path_matches_entire_host(spark):
    match_rules = build_rule_matcher(
        spark.createDataFrame([(BLOCK, "a.test", None)] * 2, RULES_SCHEMA)
    )
    matched_df = match_rules(
        spark.createDataFrame(
            [("." * 100_000 + "a.test", "/x")], "host string, path string"
        )
    )
    assert_rows_equal(matched_df.select("fit.*"), [(BLOCK, "a.test", "/")])


@pytest.mark.parametrize(
    "row",
    [
        ("deny", "a.test", "/"),
        (None, "a.test", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "", "/"),
    ],
)
def test_rejects_invalid_rule_row(spark, row):
    with pytest.raises(PySparkException, match="not a rule"):
        build_rule_matcher(spark.createDataFrame([row], RULES_SCHEMA))
