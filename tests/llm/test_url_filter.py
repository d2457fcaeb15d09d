"""URL rules against plain Python, and standing over a small made-up link graph."""

from __future__ import annotations

import re

import numpy as np

from duelstat.llm import url_filter
from duelstat.llm.url_filter import RULES

SCHEMA = "page_id long, url string, html string, host string, score double"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "zzz", 0.0) for i, (url, html) in enumerate(rows)], SCHEMA)


def expected(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_rules_match_brute_force(spark, corpus_dir):
    urls = [None, "", "no scheme", "http://", "HTTP://ORG/", "http://a.org", "http://a.org/?q", "x://myexample.org/es/", "x://É.Example.ORG/es/#f",
            "x://example.org/en/12?a://b", "http://s.com/fr/", "http://com/de/x", "http://a.com?x/de/", "http://user@a.com:80/fr/\nq"]
    for frame in (pages(spark, [(u, None) for u in urls]), spark.read.parquet(f"{corpus_dir}/pages.parquet")):
        given = {r.page_id: r.url for r in frame.collect()}
        rows = url_filter.judge_urls(frame).collect()
        assert len(rows) == len(given)
        for r in rows:
            host, path, rule, verdict = expected(given[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")


def test_distrust_runs_against_links(spark):
    link = '<a HREF="https://{}/x">'.format
    frame = pages(spark, [
        ("http://casino.net/", None), ("http://feeder.net/", link("casino.net") * 3), ("http://good.org/", link("liked.net")),
        ("http://liked.net/", "<a href='/own'>"), ("http://lone.net/", ""), ("http://www.casino.net/", ""), ("http://lone.net/", "")])
    verdicts = {r.host: r.verdict for r in url_filter.judge_urls(frame).collect()}
    assert {h for h, v in verdicts.items() if v == "block"} == {"casino.net", "feeder.net", "www.casino.net"}
    assert url_filter.judge_urls(frame.where("false")).count() == 0


def test_one_bad_link_blocks_no_clean_host(spark):
    link = '<a href="https://{}/x">'.format
    frame = pages(spark, [
        ("http://large.net/", "<a href='/own'>" * 50 + link("casino.net")), ("http://fan.net/", link("large.net")),
        ("http://casino.net/", None), ("http://casino.host.net/", None), ("http://host.net/", None), ("http://news.host.net/", None),
        ("http://a.b.listed.net/", None), ("http://feeder.net/", link("Listed.net") * 2 + "<a href='/own'>"),
        *[(f"http://good{i}.org/", None) for i in range(30)]])
    listed = spark.createDataFrame([("listed.NET",)], "host string")
    blocked = {r.host for r in url_filter.judge_urls(frame, listed=listed).collect() if r.verdict == "block"}
    assert blocked == {"casino.net", "casino.host.net", "a.b.listed.net", "feeder.net"}


def test_standing_equals_personalised_pagerank_in_numpy(spark):
    # A made-up graph with a cycle, a link inside a host and a site with a subdomain.
    names = ["a", "b", "c", "d", "x.d"]
    weights = np.zeros((5, 5))
    for source, target, n in [(0, 1, 3), (1, 2, 1), (2, 0, 2), (2, 3, 2), (3, 3, 5), (0, 3, 1), (4, 1, 1)]:
        weights[source, target] = n
    rows = [(names[i], names[j], int(weights[i, j])) for i, j in zip(*np.nonzero(weights))]
    links = spark.createDataFrame(rows, "source string, target string, links long")
    sites = spark.createDataFrame([("d", "x.d")], "site string, subdomain string")
    seeds = spark.createDataFrame([("a", "trust"), ("d", "distrust")], "host string, kind string")
    found = {(r.kind, r.host): r.score for r in url_filter.spread_standing(seeds, url_filter.standing_edges(links, sites), 1e-5).collect()}
    np.fill_diagonal(weights, 0)
    for kind, moves, seed in (("trust", weights.copy(), 0), ("distrust", weights.T.copy(), 3)):
        moves[3, 4] += 1  # a site passes standing on to its subdomain
        moves /= np.maximum(moves.sum(axis=1, keepdims=True), 1)
        start = np.eye(5)[seed] * (1 - url_filter.DAMPING)
        exact = np.linalg.solve(np.eye(5) - url_filter.DAMPING * moves.T, start)
        assert all(abs(found.get((kind, name), 0) - exact[i]) < 1e-3 for i, name in enumerate(names))


def test_seed_names_are_whole_words(spark):
    hosts = ["adulteducation.edu", "antispam.net", "spamassassin.apache.net", "spam.net", "my-casino.net"]
    verdicts = {r.host: r.verdict for r in url_filter.judge_urls(pages(spark, [(f"http://{h}/", None) for h in hosts])).collect()}
    assert [verdicts[h] for h in hosts] == ["allow"] * 3 + ["block"] * 2
