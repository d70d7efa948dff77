"""URL rules take precedence over link-based trust scores. All hosts are fictitious."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ordermill.llm import queries
from ordermill.llm.plain_sql import URL_RULE_MATCHES_SQL
from ordermill.llm.urls import (
    ALLOW,
    BLOCK,
    classify_pages,
    propagate_trust,
    create_url_rules,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import select, with_clashing_columns
from tests.shop import make_df


def pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, ALLOW),
        "x://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", ALLOW),
        "http://bare.net?/": ("bare.net", "", None, ALLOW),
        f"http://{'a.' * 50_000}net/": ("a." * 50_000 + "net", "/", "net/", BLOCK),
        "example.net/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = pages(spark, [(None, url, None) for url in cases] * 2)
    classified_df = classify_pages(
        pages_df, create_url_rules(spark, [*queries.URL_RULES, (BLOCK, None, "/")])
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    links = {
        "spam": [],
        "scam": ["victim"],
        "shill": ["spam"],
        "fan": ["shill"],
        "victim": [],
    }
    links |= {"paper": ["critic"], "critic": ["scam"]}
    rows = [
        (
            n,
            f"http://{host}.test/",
            "".join(
                f'<A id=1 HREF="//{target.title()}.test/x">' for target in outlinks
            ),
        )
        for n, (host, outlinks) in enumerate(links.items())
    ]
    rules = [
        (BLOCK, "spam.test", "/"),
        (BLOCK, "scam.test", "/"),
        (ALLOW, "paper.test", "/"),
    ]
    classified_df = classify_pages(pages(spark, rows), create_url_rules(spark, rules))
    blocked = {
        row.host.removesuffix(".test")
        for row in classified_df.collect()
        if row.verdict == BLOCK
    }
    assert blocked == {"spam", "scam", "shill", "fan"}


@pytest.mark.parametrize("threshold, farm_verdict", [(0.5, ALLOW), (4e-4, BLOCK)])
def test_distrust_split_across_link_farm_accumulates_at_owner(
    spark, threshold, farm_verdict
):
    farms = [f"farm{n}" for n in range(2000)]
    links = {"hub": [], "owner": farms} | dict.fromkeys(farms, ["hub"])
    rows = [
        (
            n,
            f"http://{host}.test/",
            "".join(f'<a href="//{target}.test/">' for target in outlinks),
        )
        for n, (host, outlinks) in enumerate(links.items())
    ]
    rules_df = create_url_rules(spark, [(BLOCK, "hub.test", "/")])
    classified_df = classify_pages(pages(spark, rows), rules_df, threshold)
    hosts = {row.host.removesuffix(".test"): row for row in classified_df.collect()}
    assert (hosts["owner"].distrust, hosts["owner"].verdict) == (
        pytest.approx(0.85**2),
        BLOCK,
    )
    assert [hosts[farm].distrust for farm in farms] == pytest.approx(
        [0.85 / 2000] * 2000
    )
    assert {hosts[farm].verdict for farm in farms} == {farm_verdict}


def test_scores_match_linear_system_solution(spark):
    rng = random.Random(11)
    hosts = range(12)
    damping = 0.3
    edges = {tuple(rng.sample(hosts, 2)) for _ in range(25)}
    links_df = make_df(
        spark, "source string, target string", [(str(a), str(b)) for a, b in edges]
    )
    seeds_df = make_df(
        spark, "host string, trust double, distrust double", [("0", 1, 0), ("1", 0, 1)]
    )
    scores = {
        int(row.host): row
        for row in propagate_trust(links_df, seeds_df, damping, 1e-3).collect()
    }
    adjacency = np.array([[(a, b) in edges for b in hosts] for a in hosts], float)
    for seed, score_col, graph in (
        (0, "trust", adjacency),
        (1, "distrust", adjacency.T),
    ):
        transition = (graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)).T
        expected = np.linalg.solve(
            np.eye(len(hosts)) - damping * transition, np.eye(len(hosts))[seed]
        )
        actual = [scores[host][score_col] if host in scores else 0 for host in hosts]
        assert actual == pytest.approx(expected, abs=1e-3)


def test_query_rule_verdicts_match_reference_sql(spark, medium_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    classified_df = queries.url_verdicts(spark, medium_dir)
    actual_df = classified_df.select("page_id", "host", "path", "rule", rule_verdict)
    assert_same_rows(actual_df, select(medium_dir, URL_RULE_MATCHES_SQL))


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_pages(pages(spark, []), create_url_rules(spark, [])).isEmpty()
