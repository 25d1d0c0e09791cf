import numpy as np
import pytest
from pyspark.sql.functions import lit

from starfold.llm import queries
from starfold.llm.url_filter import (
    UrlRule,
    compute_host_reputation,
    classify_urls,
    estimate_prior_strength,
)
from starfold.llm.urls import COMPOUND_SUFFIXES, extract_domain_and_suffix
from tests.llm.corpus import make_dataframe, collect_results, write_corpus
from tests.support import assert_same_rows, collect_rows

# All URLs are synthetic test data.
OUTCOMES_SCHEMA = "url string, bad boolean"


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"http://{host}/{page}", page < num_bad)
        for host, (num_bad, num_pages) in host_counts.items()
        for page in range(num_pages)
    ]
    return spark.createDataFrame(rows, OUTCOMES_SCHEMA)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.ORG/es/X?q=/a#b",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/\na://b", "É.com", "/de/\na://b", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "http://" + "a." * 20_000 + "com/fr/",
            "a." * 20_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = make_dataframe(spark, [(None, case[0], None) for case in cases], "pages")
    invalid_outcomes_df = spark.createDataFrame(
        [(None, False), ("http://a.b/", None)], OUTCOMES_SCHEMA
    )
    classified_df = classify_urls(
        pages.withColumn("verdict", lit(0)), invalid_outcomes_df, queries.URL_RULES
    )
    assert_same_rows(
        collect_results(classified_df, "url", "host", "path", "rule", "verdict"), cases
    )


def test_extracts_registered_domain_and_suffix(spark):
    cases = [
        ("a.b.example.com", "example.com", "com"),
        ("me@www.shop.co.uk.:8080", "shop.co.uk", "co.uk"),
        ("disco.uk", "disco.uk", "uk"),
        ("10.0.0.1", "10.0.0.1", ""),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    hosts = spark.createDataFrame([case[:1] for case in cases], "host string")
    assert (
        collect_rows(
            hosts.select(
                "host", *extract_domain_and_suffix(hosts.host, COMPOUND_SUFFIXES)
            )
        )
        == cases
    )


def test_hosts_inherit_domain_reputation_until_they_have_enough_data(spark):
    host_counts = {f"h{n}.fine{n % 6}.com": (n % 4, 30) for n in range(24)}
    host_counts |= {f"h{n}.spam.com": (27 + n % 4, 30) for n in range(12)}
    host_counts |= {"unlucky.fine0.com": (1, 1), "rogue.fine1.com": (56, 60)}
    expected = {
        "http://unseen.spam.com/": "block",
        "http://unseen.spam.com/about": "allow",
        "http://unseen.spam.com/tie": "block",
        "http://unlucky.fine0.com/": "allow",
        "http://rogue.fine1.com/": "block",
        "http://unseen.fine1.com/": "allow",
        "http://unseen.elsewhere.net/": "allow",
    }
    rules = [
        UrlRule("allow", "spam.com", "/about"),
        UrlRule("allow", "spam.com", "/tie"),
        UrlRule("block", "spam.com", "/tie"),
    ]
    pages = make_dataframe(spark, [(1, url, "") for url in expected], "pages")
    classified_df = classify_urls(
        pages,
        make_outcomes_df(spark, host_counts),
        rules,
        max_bad_rate=0.3,
        credibility=0.8,
    )
    assert dict(collect_results(classified_df, "url", "verdict")) == expected


def test_two_bad_pages_do_not_block_domain_even_with_low_host_variance(spark):
    host_counts = {f"h{n}.{'ab'[n % 2]}.com": (2 + 36 * (n % 2), 40) for n in range(10)}
    urls = ["http://new.b.com/", "http://new.c.com/", "http://seen.c.com/"]
    pages = make_dataframe(spark, [(1, url, "") for url in urls], "pages")
    classified_df = classify_urls(
        pages, make_outcomes_df(spark, host_counts | {"seen.c.com": (2, 2)})
    )
    assert_same_rows(
        collect_results(classified_df, "url", "verdict"),
        zip(urls, ["block", "allow", "allow"]),
    )


def test_recovers_prior_strength_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    means = np.repeat([0.1, 0.4, 0.7], 700)
    page_counts = rng.integers(1, 80, len(means))
    bad_counts = rng.binomial(page_counts, rng.beta(20 * means, 20 * (1 - means)))
    counts_df = spark.createDataFrame(
        np.column_stack([means, page_counts, bad_counts]), ["parent", "pages", "bad"]
    )
    assert estimate_prior_strength(counts_df, ["parent"]) == pytest.approx(20, rel=0.15)


def test_lower_bound_increases_with_sample_size_and_stays_below_bad_rate(spark):
    host_counts = {"few.a.com": (4, 5), "many.b.com": (400, 500), "fine.c.com": (0, 50)}
    hosts = spark.createDataFrame([(host,) for host in host_counts], "host string")
    reputations = {
        row.host: row
        for row in compute_host_reputation(
            hosts, make_outcomes_df(spark, host_counts)
        ).collect()
    }
    quantile = np.quantile(np.random.default_rng(0).beta(401, 101, 100_000), 0.05)
    assert (
        reputations["few.a.com"].bad_rate_floor
        < 0.5
        < reputations["many.b.com"].bad_rate_floor
        < quantile
    )
    assert reputations["many.b.com"].bad_rate == pytest.approx(0.8, abs=0.01)


def test_pages_inherit_labels_from_source_documents(spark, tmp_path):
    pages = [(-n, f"http://{'ab'[n % 2]}.net/v2/{n}.html?p=7", "") for n in range(100)]
    labels = [(n, 1 if n % 4 else 0, int(n % 4 == 2)) for n in range(80)]
    classified_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=pages, labels=labels)
    )
    expected = [(-n, "allow" if n % 2 else "block") for n in range(100)]
    assert_same_rows(classified_df.select("page_id", "verdict"), expected)
