"""Host reputation against a plain version of the same shrinkage, and the domains it rests on."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import url_reputation


def shrunk(rows, means):
    """Posterior rate and weight of each (key -> (labelled, bad)), given each key's prior mean."""
    over = sum(n * (bad / n - means[k]) ** 2 / (means[k] * (1 - means[k])) - 1 for k, (n, bad) in rows.items() if n > 1)
    of = sum(n - 1 for n, _ in rows.values() if n > 1)
    between = over / of if of else 0
    weight = min(1000, max(1, 1 / between - 1)) if between > 0 else 1000
    return {k: ((bad + weight * means[k]) / (n + weight), n + weight) for k, (n, bad) in rows.items()}


def summed(rows, parent):
    out = defaultdict(lambda: (0, 0))
    for k, (n, bad) in rows.items():
        out[parent[k]] = out[parent[k]][0] + n, out[parent[k]][1] + bad
    return dict(out)


def test_shrinkage_equals_a_plain_version(spark):
    rng = random.Random(3)
    hosts, domain, suffix = {}, {}, {}
    for top in ("org", "co.uk", "com"):
        for d in range(12):
            rate = rng.random()
            for h in ("", "www.", "shop."):
                host = f"{h}site{d}.{top}"
                n = rng.choice([0, 1, 3, 40])
                hosts[host] = n, sum(rng.random() < rate for _ in range(n))
                domain[host], suffix[f"site{d}.{top}"] = f"site{d}.{top}", top
    domains = summed(hosts, domain)
    suffixes = summed(domains, suffix)
    n, bad = (sum(x) for x in zip(*suffixes.values(), strict=True))
    by_suffix = shrunk(suffixes, dict.fromkeys(suffixes, (bad + 1) / (n + 2)))
    by_domain = shrunk(domains, {d: by_suffix[suffix[d]][0] for d in domains})
    want = shrunk(hosts, {h: by_domain[domain[h]][0] for h in hosts})
    table = spark.createDataFrame([(h, 1, *x) for h, x in hosts.items()], "host string, n_pages long, n_labelled long, n_bad long")
    found = {r.host: r for r in url_reputation.host_reputation(table).collect()}
    assert found.keys() == want.keys()
    for host, (rate, seen) in want.items():
        assert found[host].bad_rate == pytest.approx(rate)
        least = max(0, rate - 1.64 * (rate * (1 - rate) / (seen + 1)) ** 0.5) if domains[domain[host]][0] else 0
        assert found[host].bad_at_least == pytest.approx(least)


@pytest.mark.parametrize(
    ("host", "domain", "suffix"),
    [
        ("a.b.example.com", "example.com", "com"),
        ("shop.example.co.uk:8080", "example.co.uk", "co.uk"),
        ("co.uk", "co.uk", "co.uk"),
        ("me@example.org.", "example.org", "org"),
        ("10.0.0.1:80", "10.0.0.1", "10.0.0.1"),
        ("localhost", "localhost", "localhost"),
        ("x.y.city.kawasaki.jp", "y.city.kawasaki.jp", "city.kawasaki.jp"),
        ("", "", ""),
    ],
)
def test_registered_domains(spark, host, domain, suffix):
    names = url_reputation.domain_of(F.lit(host), (*url_reputation.PUBLIC_SUFFIXES, "city.kawasaki.jp"))
    assert tuple(spark.range(1).select(*names).first()) == (domain, suffix)


def test_good_shops_under_a_shared_suffix_are_not_judged_by_bad_ones(spark):
    pages = [(40 * d + k, f"https://shop{d}.co.uk/{k}") for d in range(40) for k in range(40)]
    outcomes = [(i, 1) for i, _ in pages if i < 39 * 40]  # the last shop has no outcomes
    pages, outcomes = spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, bad int")
    verdicts = {r.host: r.verdict for r in url_reputation.judge_urls(pages, outcomes).select("host", "verdict").distinct().collect()}
    assert verdicts == {f"shop{d}.co.uk": "block" if d < 39 else "allow" for d in range(40)}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_reputation.judge_urls(pages, spark.createDataFrame([], "page_id long, bad int")).count() == 0
