"""Tests for URL rules and the weighted vocabulary. All URLs are synthetic."""

import pytest

from idcohort.llm import UrlRule, UrlVocabulary, judge_urls
from idcohort.llm.queries import URL_RULES
from tests.helpers import explain_plan
from tests.llm.corpora import assert_passed_through, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string"


@pytest.fixture
def judge(frame):
    def classify_urls(urls, *args):
        return judge_urls(frame(list(enumerate(urls)), PAGE_SCHEMA), *args).collect()

    return classify_urls


def test_longest_matching_rule_takes_precedence(judge):
    cases = {
        "https://WWW.Example.com/en/xxx": ("www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://awww.example.com/en/": ("example.com/en/", "block"),
        "https://example.com/en/1": ("example.com/en/", "block"),
        "https://example.com/EN/1": ("com/", "allow"),
        "https://myexample.com/en/1": ("com/", "allow"),
        "https://example.net/es/": ("net/es/", "block"),
        "https://example.net/es": (None, "allow"),
        "https://example.net/?to=/es/": (None, "allow"),
        "https://example.com": (None, "allow"),
        "https://example.com:80/en/xxx": (None, "block"),
    }
    assert {
        row.url: (row.rule, row.verdict) for row in judge(cases, URL_RULES)
    } == cases


def test_block_rule_takes_precedence_on_tie(judge):
    rules = [UrlRule("allow", "org"), UrlRule("block", "ORG")]
    assert (
        judge(["http://example.org/"], rules, UrlVocabulary([], {}))[0].verdict
        == "block"
    )


def test_blocks_on_strict_term_or_distinct_soft_term_threshold(judge):
    vocabulary = UrlVocabulary(
        ["Sex"], {"casino": 3, "bet": 1, "bets": 1, "free": 0.5, "win": 0.5}
    )
    cases = {
        "a.example/SEX2": "block",
        "a.example/?q=%73ex": "block",
        "essex.example/sextant/ésex": "allow",
        "casino.example/casino": "allow",
        "casino.example/free": "block",
        "bets.example/free-win": "block",
        "bets.example/free": "allow",
        "bets.example/alphabet": "allow",
    }
    assert {row.url: row.verdict for row in judge(cases, [], vocabulary)} == cases


def test_handles_edge_case_rows(frame):
    cases = {
        None: ("", "", "allow"),
        "": ("", "", "allow"),
        "example.com/en/": ("", "", "allow"),
        "://": ("", "", "allow"),
        "a/b?c=x://Ü.Example#/x://y": ("Ü.example", "", "allow"),
        "ftp://U@a.example:21/a\nb?c": ("u@a.example:21", "/a\nb", "allow"),
        f"http://a.example/?{'a-' * 500_000}xxx": ("a.example", "/", "block"),
    }
    rows = [(None, url) for url in cases] * 2
    verdicts = judge_urls(
        with_clashing_columns(frame(rows, PAGE_SCHEMA), "host", "verdict"), URL_RULES
    )
    result = verdicts.collect()
    assert_passed_through(result, rows)
    assert {row.url: (row.host, row.path, row.verdict) for row in result} == cases
    assert "Exchange" not in explain_plan(verdicts)
