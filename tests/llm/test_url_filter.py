"""Tests for URL filtering rules and host reputation. All hosts and pages are synthetic."""

import numpy as np
import pytest

from finishline.llm.jobs import URL_RULES
from finishline.llm.url_filter import (
    RULE_SCHEMA,
    PropagationSettings,
    extract_host_links,
    classify_urls,
    rank_hosts,
)
from finishline.session import create_small_dataframe
from tests.compare import rows_by_key
from tests.llm.made_up import (
    LONG_TEXT,
    sort_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)


def run_url_filter(spark, rows, rules, *args):
    pages = with_clashing_columns(
        spark, rows, "page_id bigint, url string, html string"
    )
    return classify_urls(
        pages,
        create_small_dataframe(spark, rules, RULE_SCHEMA),
        extract_host_links(pages),
        *args,
    )


def solve_page_rank(adjacency, seeds, damping):
    teleport_vector = np.isin(np.arange(len(adjacency)), seeds) / len(seeds)
    transition_matrix = np.array(
        [row / row.sum() if row.any() else teleport_vector for row in adjacency]
    )
    return np.linalg.solve(
        np.eye(len(adjacency)) - damping * transition_matrix.T,
        (1 - damping) * teleport_vector,
    )


def test_host_ranks_match_exact_page_rank_solution(spark, without_broadcasts):
    adjacency = np.random.default_rng(3).random((30, 30)) < 0.06
    adjacency[10:, 2] = True
    links = [(f"h{source}", f"h{target}") for source, target in np.argwhere(adjacency)]
    np.fill_diagonal(adjacency, False)
    seeds = [
        ("h0", "allow"),
        ("h11", "allow"),
        ("h11", "allow"),
        ("h2", "block"),
        (None, "block"),
        ("h3", None),
    ]
    ranks = rank_hosts(
        create_small_dataframe(
            spark,
            [*links, *links[:9], ("h0", "h0"), ("h0", None)],
            "source string, target string",
        ),
        create_small_dataframe(spark, seeds, "host string, verdict string"),
        PropagationSettings(damping=0.4, tolerance=1e-3),
    )
    ranks = rows_by_key(ranks, "host")
    for column, graph, seed_nodes in (
        ("trust", adjacency, [0, 11]),
        ("distrust", adjacency.T, [2]),
    ):
        actual = [ranks.get(f"h{host}", {column: 0})[column] for host in range(30)]
        assert actual == pytest.approx(
            solve_page_rank(graph, seed_nodes, 0.4), abs=5e-4
        )


def test_blocks_hosts_linking_to_spam_unless_trusted(spark):
    rows = [
        (1, "http://big-casino.test/", '<a href="http://victim.test/">'),
        (2, "http://farm.test/", "<A class=x HREF='HTTPS://Big-Casino.test/win'>"),
        (3, "http://feeder.test/", "<a href=//farm.test>"),
        (
            4,
            "http://victim.test/",
            '<a href="/big-casino.test"> http://big-casino.test/',
        ),
        (5, "http://good.test/", '<a href="http://news.test?x">'),
        (6, "http://news.test/", '<a href="http://big-casino.test">'),
        (7, "http://casinos.test/", None),
    ]
    verdicts = run_url_filter(spark, rows, [("good.test", None, "allow")], ["casino"])
    assert [
        page_id
        for page_id, verdict in collect_sorted_tuples(verdicts, "page_id", "verdict")
        if verdict == "block"
    ] == [1, 2, 3]


def test_applies_longest_matching_rule_to_edge_case_urls(spark, without_broadcasts):
    long_host = "a." * 20_000 + "org"
    cases = [
        (
            1,
            "HTTP://WWW.Example.NET/en/A?q=/x#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        (2, "http://www.example.net/EN/", "www.example.net", "/EN/", "net/", "block"),
        (3, "http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (3, "http://badexample.net/", "badexample.net", "/", "net/", "block"),
        (
            4,
            "http://badexample.net?next=http://a.org/fr/",
            "badexample.net",
            "",
            None,
            "block",
        ),
        (5, "http://a.internet/", "a.internet", "/", None, "allow"),
        (6, "://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", "allow"),
        (7, f"http://{long_host}/fr/", long_host, "/fr/", "org/fr/", "allow"),
        (8, "http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        (9, "example.net/en/", "", "", None, "allow"),
        (9, "example.net/en/", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    rules = [*URL_RULES, ("tie.test", "/", "allow"), ("tie.test", "/", "block")]
    rules += [(None, "/", "block"), ("org", "/", None)]
    verdicts = run_url_filter(
        spark,
        [
            (page_id, url, LONG_TEXT if page_id == 1 else "")
            for page_id, url, *_ in cases
        ],
        rules,
    )
    assert collect_sorted_tuples(
        verdicts, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows((c[0], *c[2:]) for c in cases)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert run_url_filter(spark, [], []).isEmpty()
