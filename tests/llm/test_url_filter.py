"""Tests for URL rules against regex and SQL references. All URLs are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_df, rows_of, run_sql
from wardflow.llm import jobs, statements
from wardflow.llm.url_filter import Rule, WildcardAutomaton, apply_url_rules

PAGES_SCHEMA = "page_id bigint, url string, verdict int"


@settings(deadline=None)
@given(
    st.lists(st.text("abé#*?", max_size=9), max_size=40), st.lists(st.text("abcé🙂#\0"))
)
def test_automaton_finds_first_matching_glob(globs, texts):
    patterns = [glob.replace("*", "[^#]*").replace("?", "[^#]") for glob in globs]
    assert WildcardAutomaton(globs).first_matches(texts).tolist() == [
        next((n for n, pattern in enumerate(patterns) if re.match(pattern, text)), -1)
        for text in texts
    ]


def test_state_bits_carry_across_machine_words():
    globs = [f"site{n}/*/{'x' * (n % 150)}end" for n in range(500)]
    texts = [f"site{n}/a/b/{'x' * (n % 150)}end" for n in range(0, 500, 7)]
    assert WildcardAutomaton(globs).first_matches(texts).tolist() == list(
        range(0, 500, 7)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "a" * 500_000
    cases = [
        (
            "x://WWW.Example.com/en/A?x",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://awww.example.com/en/#/a",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://a.com?to=http://b.net/es/", "a.com", "", None, "allow"),
        ("http://É.org/b.net/es/\n", "É.org", "/b.net/es/\n", None, "allow"),
        ("://net/fr/", "net", "/fr/", "net/fr/", "block"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/es/", "block"),
        *((url, "", "", None, "allow") for url in (None, None, "", "a.net/es/")),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n or None, case[0], 7) for n, case in enumerate(cases)]
    )
    columns = ("page_id", "host", "path", "rule", "verdict")
    actual = rows_of(apply_url_rules(pages_df, jobs.URL_RULES), *columns)
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        Rule("allow", "shop?.org"),
        Rule("block", "Shop*.org"),
        Rule("allow", "*", "/*.pdf"),
    ]
    urls = [
        "x://shop1.org",
        "x://a.shopping.org/",
        "x://shop.net/a.org",
        "x://b.de/a/b.pdf",
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, enumerate(urls))
    assert [
        row[1:]
        for row in rows_of(apply_url_rules(pages_df, rules, "block"), "page_id", "rule")
    ] == [
        ("Shop*.org",),
        ("Shop*.org",),
        (None,),
        ("*/*.pdf",),
    ]
    assert set(rows_of(apply_url_rules(pages_df, [], "block"), "verdict")) == {
        ("block",)
    }
    assert rows_of(apply_url_rules(make_df(spark, PAGES_SCHEMA, []), rules)) == []
    with pytest.raises(ValueError):
        apply_url_rules(pages_df, [Rule("maybe", "org")])


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, statements.URL_VERDICTS_SQL)
    assert_same_rows(jobs.url_verdicts(spark, medium_dir), expected)
