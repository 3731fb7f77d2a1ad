"""Tests for URL rules and host reputations. The hosts and their outcomes are synthetic."""

import numpy as np
from pyspark.sql.functions import lit

from backbeat.llm.jobs import URL_RULES
from backbeat.llm.url_filter import host_reputations, classify_urls
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_extra_columns_kept
from tests.support import assert_rows, frame

OUTCOME_SCHEMA = "url string, bad boolean"


def make_outcomes(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"https://{host}/{page}", page < n_bad) for page in range(n_bad + n_good)]


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark):
    long_path = "/" + "x" * 100_000
    expected = [
        (
            "http://A.Example.ORG/es/1?x=/",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19#top",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?u=ftp://x.com/de/", "example.org", "", None, "allow"),
        ("://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        (f"http://x.test{long_path}", "x.test", long_path, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = frame(spark, [row[:1] for row in expected], "url string")
    pages = pages.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "site", "host", "verdict"]}
    )
    classified = classify_urls(pages, frame(spark, [], OUTCOME_SCHEMA), URL_RULES)
    assert_rows(classified.select("url", "host", "path", "rule", "verdict"), expected)
    assert_extra_columns_kept(classified)
    assert classify_urls(pages.limit(0), frame(spark, [], OUTCOME_SCHEMA)).isEmpty()


def test_blocks_host_only_with_sufficient_evidence(spark):
    outcomes = [(None, True), ("https://unfetched.test/", None)]
    for i in range(30):
        for subdomain in "abc":
            outcomes += make_outcomes(f"{subdomain}.site{i}.test", i % 3, 20)
    for subdomain in "abcdef":
        outcomes += make_outcomes(f"{subdomain}.farm.co.uk", 19, 1) + make_outcomes(
            f"{subdomain}.fine.co.uk", 1, 19
        )
    outcomes += make_outcomes("unlucky.site1.test", 1, 0) + make_outcomes(
        "hacked.site2.test", 300, 10
    )
    outcomes += make_outcomes("spam.org", 200, 0)
    expected = [
        ("https://user@A.farm.co.uk.:8080/", "block"),
        ("https://unseen.farm.co.uk/", "block"),
        ("https://hacked.site2.test/", "block"),
        ("https://a.site2.test/", "allow"),
        ("https://unlucky.site1.test/", "allow"),
        ("https://unseen.fine.co.uk/", "allow"),
        ("https://unseen.co.uk/", "allow"),
        ("https://192.0.2.1/", "allow"),
        ("https://spam.org/allowed-by-rule", "allow"),
    ]
    pages = frame(spark, [row[:1] for row in expected], "url string")
    classified = classify_urls(pages, frame(spark, outcomes, OUTCOME_SCHEMA), URL_RULES)
    assert_rows(classified.select("url", "verdict"), expected)


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(3)
    true_rate_by_site = {}
    outcomes = []
    for domain, mean in enumerate(rng.beta(2, 5, 60)):
        for host, rate in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 10)):
            site = f"h{host}.d{domain}.test"
            n_pages = int(rng.integers(1, 25))
            true_rate_by_site[site], n_bad = rate, int(rng.binomial(n_pages, rate))
            outcomes += make_outcomes(site, n_bad, n_pages - n_bad)
    stats = host_reputations(frame(spark, outcomes, OUTCOME_SCHEMA)).toPandas()
    true_rates = stats.site.map(true_rate_by_site)
    assert ((stats.bad_rate - true_rates) ** 2).mean() < 0.4 * (
        (stats.n_bad / stats.n - true_rates) ** 2
    ).mean()
    assert 0.88 < (stats.bad_rate_floor < true_rates).mean() < 0.99
