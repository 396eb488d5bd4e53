"""Tests for URL rules on handwritten cases and for trust propagation against an exact solution.

All hosts and pages are synthetic.
"""

from __future__ import annotations

import numpy as np
import pytest

from tailback.llm import urls
from tailback.llm.queries import URL_RULES
from tests.llm import corpus
from tests.planning import get_physical_plan

PAGE_SCHEMA = "page_id long, url string, html string"


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)


def test_parses_urls_and_matches_rules(spark):
    cases = {
        None: ("", "", None),
        "example.net/en/": ("", "", None),
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "://net/": ("net", "/", "net/"),
        "http://a.net?x=/y": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "x://É.org/fr/a://b.net/\n": ("É.org", "/fr/a://b.net/\n", "org/fr/"),
        "http://example.com/de": ("example.com", "/de", None),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)] + [
        (None, None, "<a " * 100_000)
    ] * 2
    classified_df = urls.classify_urls(
        corpus.with_conflicting_columns(corpus.create_df(spark, rows, PAGE_SCHEMA)),
        URL_RULES,
    )
    actual = classified_df.orderBy("page_id").collect()
    assert [row[1:4] for row in actual] == [("", "", None)] * 2 + list(cases.values())
    for row in actual:
        assert row.verdict == (
            "block" if row.rule in ("net/", "example.com/de/") else "allow"
        )
    assert not any(
        keyword in get_physical_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_builds_host_graph_from_links(spark):
    html = (
        make_html_links("B.test", "b.test", "a.test")
        + "<A class=x\nHREF = '//c.test?x'><a href=http://d.test><a href='/e.test'>"
        + "<a href='mailto://f.test'><a data-href='//g.test'><link href='//h.test'>"
        + f"<!-- {make_html_links('i.test')} --><script>{make_html_links('j.test')}</script>"
    )
    rows = [
        (1, "http://a.test/", html),
        (2, "http://a.test/2", make_html_links("b.test")),
        (3, None, html),
    ]
    assert corpus.sort_rows(
        urls.build_host_graph(corpus.create_df(spark, rows, PAGE_SCHEMA)).collect()
    ) == [("a.test", "b.test", 2), ("a.test", "c.test", 1), ("a.test", "d.test", 1)]


def test_propagates_distrust_backward_and_trust_forward(spark):
    pages = {
        "http://spam.net/": make_html_links("victim.test"),
        "http://farm.test/": make_html_links("spam.net"),
        "http://feeder.test/": make_html_links("farm.test"),
        "http://victim.test/": "",
        "http://library.org/fr/": make_html_links("news.test"),
        "http://news.test/": make_html_links("spam.net"),
        "http://listed.test/": "",
    }
    pages_df = corpus.create_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages.items())],
        PAGE_SCHEMA,
    )
    seeds_df = corpus.create_df(
        spark, [("listed.test", "block")], "host string, verdict string"
    )
    blocked = (
        urls.classify_urls(pages_df, URL_RULES, seeds_df)
        .where("verdict = 'block'")
        .collect()
    )
    assert {row.host for row in blocked} == {
        "spam.net",
        "farm.test",
        "feeder.test",
        "listed.test",
    }


def get_url_verdicts(spark, pages: dict[str, str]) -> dict:
    pages_df = corpus.create_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages.items())],
        PAGE_SCHEMA,
    )
    return dict(
        zip(pages, urls.classify_urls(pages_df, URL_RULES).orderBy("page_id").collect())
    )


def test_blocks_large_link_farm_but_allows_incidental_spam_link(spark):
    farm_pages = {
        f"http://farm{i}.test/": make_html_links("spam.net") for i in range(500)
    }
    other_pages = {
        "http://spam.net/": "",
        "http://feeder.test/": make_html_links("farm0.test"),
        "http://portal.test/": make_html_links(
            "spam.net", *(f"site{i}.test" for i in range(50))
        ),
    }
    verdicts = get_url_verdicts(spark, farm_pages | other_pages)
    assert [url for url, row in verdicts.items() if row.verdict == "allow"] == [
        "http://portal.test/"
    ]


def test_partially_blocked_host_is_seeded_with_blocked_fraction(spark):
    pages = {
        f"http://example.com/{language}/": "" for language in ("de", "en", "es", "fr")
    }
    verdicts = get_url_verdicts(
        spark, pages | {"http://fan.test/": make_html_links("example.com")}
    )
    seed_page = verdicts["http://example.com/en/"]
    linking_page = verdicts["http://fan.test/"]
    assert (seed_page.distrust, linking_page.distrust) == pytest.approx(
        (0.25, 0.85 * 0.25)
    )
    assert (seed_page.verdict, linking_page.verdict) == ("allow", "block")


def test_scores_solve_the_pagerank_equations(spark):
    rng, damping = np.random.default_rng(0), 0.2
    weights = rng.integers(1, 5, (30, 30)) * (rng.random((30, 30)) < 0.1)
    weights[:, 7], weights[7] = 1, 0
    edges = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    seeds = [
        ("0", "allow"),
        ("1", "allow"),
        ("1", "allow"),
        ("7", "block"),
        (None, "block"),
    ]
    scores = urls.propagate_trust(
        corpus.create_df(spark, edges, "source string, target string, weight long"),
        corpus.create_df(spark, seeds, "host string, verdict string"),
        urls.PropagationSettings(damping, tolerance=1e-5),
    ).collect()
    for score_col, adjacency, seed_hosts in (
        ("trust", weights, [0, 1]),
        ("distrust", weights.T, [7]),
    ):
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - damping * transitions.T, np.isin(range(30), seed_hosts)
        )
        actual = {int(row.host): row[score_col] for row in scores}
        assert [actual.get(host, 0) for host in range(30)] == pytest.approx(
            expected, abs=1e-5
        )


def test_empty_table(spark):
    assert (
        urls.classify_urls(corpus.create_df(spark, [], PAGE_SCHEMA), []).collect() == []
    )
