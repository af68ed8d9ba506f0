from collections import Counter

from pyspark.sql.functions import lit

from fleetloom.llm import url_filter
from fleetloom.llm.queries import SITE_RULES, url_verdicts
from fleetloom.llm.url_filter import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from fleetloom.plain_sql import render_definition
from fleetloom.sources.tables import create_literal_df
from tests.compare import assert_matches_sql, collect_rows

# All URLs and rules are synthetic.
SITES = [
    ("block", "Tie.test", None),
    ("allow", "tie.test", ""),
    ("block", "a.test", "/p.d"),
    (None, "x", "/"),
]
PATTERNS = [
    ("block", "^ads^"),
    ("allow", "^ads^*/kind"),
    ("block", "asin"),
    ("block", None),
]
CASES = [
    (
        "https://WWW.Example.NET/en/1?x=/#y",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
    (
        "http://ads.example.net/en/",
        "ads.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net?next=/", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://planet/a.net/", "planet", "/a.net/", None, "allow"),
    (
        "x?y://É.example.com/de/\nhttp://z",
        "É.example.com",
        "/de/\nhttp://z",
        "example.com/de/",
        "block",
    ),
    ("http://tie.test", "tie.test", "", "tie.test", "block"),
    ("http://tie.tests/test", "tie.tests", "/test", None, "allow"),
    ("http://a.test/p.dfs", "a.test", "/p.dfs", "a.test/p.d", "block"),
    ("http://a.test/p-dfs", "a.test", "/p-dfs", None, "allow"),
    ("http://b.test/ADS", "b.test", "/ADS", "^ads^", "block"),
    ("http://ads.test/very/kindly", "ads.test", "/very/kindly", "^ads^*/kind", "allow"),
    ("http://b.test/go?to=ADS&x=1", "b.test", "/go", "^ads^", "block"),
    ("http://b.test/go#casino", "b.test", "/go", "asin", "block"),
    ("b.test/ads", "", "", "^ads^", "block"),
    ("http://b.test/?to=roads&via=www.tie.test", "b.test", "/", None, "allow"),
    ("http://tie.test?x=1", "tie.test", "", "tie.test", "block"),
    ("http://roads.test/", "roads.test", "/", None, "allow"),
    ("http://casinos.test/", "casinos.test", "/", "asin", "block"),
    (
        "http://b.test/" + "long/" * 20_000,
        "b.test",
        "/" + "long/" * 20_000,
        None,
        "allow",
    ),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_rules(spark):
    site_rules = build_site_rules(
        create_literal_df(
            spark, SITE_RULES + SITES, "verdict string, host string, path string"
        )
    )
    return site_rules.union(
        build_pattern_rules(
            create_literal_df(spark, PATTERNS, "verdict string, pattern string")
        )
    )


def test_handles_edge_case_urls_duplicate_rows_and_rule_ties(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages = create_literal_df(
        spark,
        [(page_id, case[0]) for page_id, case in cases],
        "page_id long, url string",
    )
    pages = pages.withColumns(
        {name: lit("extra") for name in ("host", "rule", "subject")}
    )
    result_df = classify_urls(pages, make_rules(spark)).drop("kind")
    assert Counter(collect_rows(result_df)) == Counter(
        (page_id, *case[1:]) for page_id, case in cases
    )
    assert classify_urls(pages.limit(0), make_rules(spark)).count() == 0
    assert {
        row.verdict
        for row in classify_urls(
            pages, make_rules(spark).limit(0), default="block"
        ).collect()
    } == {"block"}


def test_verdicts_are_unchanged_when_rules_exceed_broadcast_limit(
    spark, monkeypatch, hot_keys_everywhere
):
    monkeypatch.setattr(url_filter, "_MAX_BROADCAST_RULES", 0)
    pages = create_literal_df(
        spark,
        [(page_id, case[0]) for page_id, case in enumerate(CASES)],
        "page_id long, url string",
    )
    result_df = classify_urls(pages, make_rules(spark)).drop("kind")
    assert sorted(collect_rows(result_df)) == [
        (page_id, *case[1:]) for page_id, case in enumerate(CASES)
    ]


def test_indexes_rules_by_rarest_whole_token(spark):
    tokens = (
        [""] * 9 + ["example"] * 9 + ["net"] * 5 + ["en"] * 3 + ["de"] * 3 + ["com"]
    )
    index = index_rules(
        make_rules(spark),
        create_literal_df(spark, [(token,) for token in tokens], "token string"),
    )
    token_by_rule = dict(collect_rows(index.select("rule", "token")))
    expected = {
        "example.net/en/": "en",
        "example.com/de/": "com",
        "^ads^*/kind": "ads",
        "asin": "",
    }
    assert expected.items() <= token_by_rule.items()


def test_query_matches_reference_sql(spark, medium_dir, tables):
    assert_matches_sql(
        url_verdicts(spark, medium_dir), render_definition("url_verdicts"), tables
    )
