"""Tests for URL filtering. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.url_filter import UrlRule, filter_urls, host_links, propagate_trust
from tests.llm import corpus

SCHEMA = "url string, html string"


def make_html_links(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_trust_and_distrust_match_dense_power_iteration(spark, nothing_is_small):
    rng = random.Random(0)
    edges = {
        (rng.randrange(1, 30), rng.choice([0, rng.randrange(30)])) for _ in range(120)
    }
    adjacency = np.zeros((30, 30))
    seeds = np.zeros((2, 30))
    adjacency[tuple(zip(*edges, strict=True))] = seeds[0, 1:4] = seeds[1, 0] = 1
    links = corpus.make_df(
        spark, [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    rows = [(str(host), *seeds[:, host].tolist()) for host in range(30)]
    actual = np.zeros((2, 30))
    seeds_df = corpus.make_df(spark, rows, "host string, trust double, distrust double")
    for row in propagate_trust(links, seeds_df, damping=0.8, iterations=4).collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    for direction, matrix in enumerate([adjacency, adjacency.T]):
        scores = seeds[direction]
        for _ in range(4):
            scores = (
                0.2 * seeds[direction]
                + 0.8 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        np.testing.assert_allclose(actual[direction], scores, atol=1e-11)


def test_host_links_builds_edges_from_links_and_subdomains(spark):
    html = """<A HREF='//B.org'> <a href=http://c.org?x> <a href="/own">"""
    html += '<img src="http://d.org"> <a data-href="//e.org">' + make_html_links(
        "www.a.org"
    )
    pages = corpus.make_df(
        spark, [("http://www.a.org/", html), ("http://10.0.0.1/", None)], SCHEMA
    )
    assert set(map(tuple, host_links(pages).collect())) == {
        ("www.a.org", "b.org"),
        ("www.a.org", "c.org"),
        ("www.a.org", "a.org"),
        ("a.org", "www.a.org"),
    }


def test_rules_take_precedence_over_link_graph_scores(spark):
    cases = [
        (
            "https://good.com/",
            make_html_links("vouched.org"),
            "good.com",
            "/",
            "com/",
            "allow",
        ),
        (
            "https://bad.net/es/1",
            make_html_links("victim.org"),
            "bad.net",
            "/es/1",
            "net/es/",
            "block",
        ),
        (
            "https://farm.org/a",
            make_html_links("bad.net"),
            "farm.org",
            "/a",
            None,
            "block",
        ),
        (
            "https://feeder.org/",
            make_html_links("farm.org"),
            "feeder.org",
            "/",
            None,
            "block",
        ),
        (
            "https://vouched.org/",
            make_html_links("bad.net"),
            "vouched.org",
            "/",
            None,
            "allow",
        ),
        ("https://victim.org/", "x" * 500_000, "victim.org", "/", None, "allow"),
        (
            "HTTP://M.Example.COM/en/x?u=a://b#c",
            None,
            "m.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "", "myexample.com", "/en/", "com/", "allow"),
        ("http://É.com?/", "", "É.com", "", None, "allow"),
        ("http://x.net:80/fr/", "", "x.net:80", "/fr/", None, "allow"),
        ("http://tie.io/", "", "tie.io", "/", "tie.io/", "block"),
        ("bad.net/es/", make_html_links("bad.net"), "", "", None, "allow"),
        *[(None, None, "", "", None, "allow")] * 2,
    ]
    pages = corpus.with_clashing_columns(
        corpus.make_df(spark, [case[:2] for case in cases], SCHEMA)
    )
    rules = [*queries.URL_RULES, UrlRule("allow", "tie.io"), UrlRule("block", "tie.io")]
    result = filter_urls(pages.withColumn("host", pages.url), rules, iterations=4)
    result_rows = result.collect()
    actual = [
        (row.url, row.html, row.host, row.path, row.rule, row.verdict)
        for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(cases, key=str)
    assert corpus.preserves_clashing_columns(
        result_rows
    ) and not corpus.uses_python_udf(result)


def test_blocks_link_farms_of_any_size(spark):
    blocked = {f"bad{size}.net/es/": "" for size in (3, 30, 500)}
    blocked |= {
        f"farm{size}-{n}.org/": make_html_links(f"bad{size}.net")
        for size in (3, 500)
        for n in range(size)
    }
    blocked |= {f"feeder{n}.org/": make_html_links("farm500-0.org") for n in range(50)}
    ring_hosts = [f"ring{n}.org" for n in range(30)]
    blocked |= {
        f"{host}/": make_html_links("bad30.net", *ring_hosts) for host in ring_hosts
    }
    blocked |= {"spam.blogs.net/es/": ""}
    allowed = {
        "good.com/": make_html_links("vouched.org"),
        "vouched.org/": make_html_links("bad500.net"),
        "apart.org/": "",
    }
    allowed |= {f"user{n}.blogs.net/": "" for n in range(50)}
    pages = corpus.make_df(
        spark,
        [(f"http://{url}", html) for url, html in (blocked | allowed).items()],
        SCHEMA,
    )
    result_rows = filter_urls(pages, queries.URL_RULES, iterations=4).collect()
    assert {
        row.host + row.path for row in result_rows if row.verdict == "allow"
    } == set(allowed)


@pytest.mark.parametrize("rows", [[], [("http://a.org/", make_html_links("b.org"))]])
def test_blocks_nothing_with_empty_pages_or_rules(spark, rows):
    result_rows = filter_urls(
        corpus.make_df(spark, rows, SCHEMA), [], iterations=1
    ).collect()
    assert [row.verdict for row in result_rows] == ["allow"] * len(rows)


def test_url_verdicts_applies_longest_matching_rule(spark, site_dir):
    urls = {
        row["page_id"]: row["url"] for row in corpus.read_table_rows(site_dir, "pages")
    }
    for row in queries.url_verdicts(spark, site_dir).collect():
        host, path = re.search("://([^/?#]*)([^?#]*)", urls.pop(row.page_id)).groups()
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            rule and rule.host + rule.path,
        )
        assert row.verdict == (
            rule.verdict
            if rule
            else "block" if row.distrust > max(row.trust, 0.05) else "allow"
        )
    assert not urls
