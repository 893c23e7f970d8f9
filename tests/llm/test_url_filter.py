"""Tests for URL rule matching and block propagation across aliases. All URLs are fictitious."""

import random
import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from loadbay import ConfigError
from loadbay.llm import jobs
from loadbay.llm.url_filter import UrlRules, apply_url_rules
from loadbay.llm.urls import extract_alias_links, resolve_url
from tests.comparing import to_multiset, fetch_sql_rows
from tests.llm import corpus

PAGE_SCHEMA = "page_id bigint, url string, html string"
LINK_SCHEMA = "url string, target string"


def compute_expected_verdict(url):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (corpus.lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    )

    def matches_url(rule):
        domain, _, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")

    rules = jobs.URL_RULES
    rule = max(filter(matches_url, [*rules.allow, *rules.block]), key=len, default=None)
    return host, path, rule, "block" if rule in rules.block else "allow"


def test_applies_longest_matching_rule_to_each_page(spark, data_dir):
    pages = fetch_sql_rows(data_dir, "SELECT page_id, url FROM pages")
    verdicts_df = jobs.build_url_verdicts(spark, data_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (page_id, *compute_expected_verdict(url)[:3]) for page_id, url in pages
    )


def test_handles_edge_case_urls_and_conflicting_columns(documents, frame):
    rng = random.Random(8)
    prefixes = ["https://", "://", "a?b://", "", "http://x://"]
    hosts = [
        "WWW.Example.COM",
        "m.www.example.com",
        "awww.example.com",
        "myexample.com",
        "com",
        "",
    ]
    hosts += ["É.net", ".net", "a.net.", "a.net:80", "me@a.net", "anet"]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/a",
        "/es/\n",
        "?/fr/",
        "#/fr/",
        "/fr/a?b#c",
        "/fr/" * 9000,
    ]
    urls = [
        None,
        "",
        *("".join(map(rng.choice, (prefixes, hosts, suffixes))) for _ in range(900)),
    ]
    rows = [(rng.choice([None, n // 2]), url, None) for n, url in enumerate(urls)] * 2
    pages_df = corpus.with_conflicting_columns(documents(rows, PAGE_SCHEMA))
    verdicts_df = apply_url_rules(
        pages_df, jobs.URL_RULES, extract_alias_links(pages_df)
    )
    expected = [(page_id, *compute_expected_verdict(url)) for page_id, url, _ in rows]
    assert to_multiset(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)
    corpus.assert_extra_columns_preserved(verdicts_df, "host")
    assert corpus.has_no_python_udfs(verdicts_df)


def test_block_propagates_to_aliases_unless_explicitly_allowed(
    documents, frame, as_if_large
):
    def make_canonical_html(target):
        return f'<head><link href="{target}" rel="canonical"></head>'

    refresh_html = '<meta http-equiv=refresh content="0;url=http://mirror.org/a">'
    pages = {
        "http://start.org/#top": (None, "block"),
        "https://mirror.org/a": (make_canonical_html("//hop.org/3"), "block"),
        "https://moved.org/": (refresh_html, "block"),
        "https://good.com/copy": (make_canonical_html("https://hop.org/0"), "allow"),
        "https://behind-good.org/": (
            make_canonical_html("https://good.com/copy"),
            "block",
        ),
        "https://start.org/?other": (None, "allow"),
        "https://loop.org/a": (make_canonical_html("b"), "allow"),
        "https://loop.org/b": (make_canonical_html("/a"), "allow"),
    }
    chain = [
        "https://START.org",
        *(f"https://hop.org/{n}" for n in range(12)),
        "http://x.net/fr/",
    ]
    redirects_df = frame(
        [*zip(chain, chain[1:]), (None, chain[-1]), ("junk", chain[-1])] * 2,
        LINK_SCHEMA,
    )
    rows = [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())]
    report_df = jobs.build_url_report(
        documents([*rows, (8, None, None), (9, "junk", "")], PAGE_SCHEMA), redirects_df
    )
    verdicts = [verdict for _, verdict in pages.values()] + ["allow"] * 2
    expected = [
        (n, v, "x.net/fr/" if v == "block" else None) for n, v in enumerate(verdicts)
    ]
    assert to_multiset(
        report_df.select("page_id", "verdict", "blocked_alias")
    ) == to_multiset(expected)


def test_extracts_links_only_from_valid_canonical_and_refresh_tags(frame):
    html = """
        <!-- <link rel="canonical" href="/comment"> -->
        <script>"<link rel=canonical href=/script>"</script>
        <link rel="stylesheet" href="/style"><link rel="canonical"><meta content="0; url=/no">
        <LINK data-href="/data" REL='Canonical' HREF=' /yes?a=1&amp;b=2 '/>
        <meta content="5; URL='next'" http-equiv="Refresh"><meta http-equiv="refresh" content="9">
    """
    links_df = extract_alias_links(
        frame([(1, "https://a.org/d/p", html), (2, None, html)], PAGE_SCHEMA)
    )
    targets = ["https://a.org/yes?a=1&b=2", "https://a.org/d/next"]
    assert to_multiset(links_df) == to_multiset(
        ("https://a.org/d/p", target) for target in targets
    )


def test_relative_url_resolution_matches_urljoin(frame):
    hrefs = (
        "g ./g g/ /g //h/g ?y g?y#s #s . .. ../g ../../../g a/../b http://o/x".split()
    )
    pairs = [
        (base, href) for base in ("https://a/b/c/d?q", "http://a") for href in hrefs
    ]
    df = frame([*pairs, ("http://a", "mailto:x")], "base string, href string")
    resolved = df.select(resolve_url(col("base"), col("href"))).collect()
    assert [url for (url,) in resolved] == [*(urljoin(*pair) for pair in pairs), None]


def test_prefers_allow_on_tie_and_handles_empty_input(documents, frame):
    rules = UrlRules(allow=["a.org/"], block=["a.org/", "org/xy"])
    empty_links_df = frame([], LINK_SCHEMA)
    page_df = documents([(1, "http://a.org/xy", None)], PAGE_SCHEMA)
    assert apply_url_rules(page_df, rules, empty_links_df).first().verdict == "allow"
    assert apply_url_rules(page_df, UrlRules(), empty_links_df).first().rule is None
    assert jobs.build_url_report(documents([], PAGE_SCHEMA)).collect() == []
    with pytest.raises(ConfigError):
        UrlRules(block=["a.org"])
