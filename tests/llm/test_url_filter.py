"""Tests for URL rules and host reputation, using synthetic hosts."""

from __future__ import annotations

from tests.comparison import as_dict, rows_of
from wakehouse.llm.queries import URL_RULES
from wakehouse.llm.url_filter import host_reputation, classify_urls, create_rule_table
from wakehouse.session import create_small_dataframe


def outcomes(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"https://{host}/", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]
    return create_small_dataframe(
        spark, [*rows, (None, None)], "url string, bad boolean"
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.ORG/es/x?q=/#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/17", "example.org", "/EN/17", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/a://b\nc#d", "É.com", "/de/a://b\nc", "com/de/", "block"),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "block"),
        (
            "://" + "a." * 50_000 + "com/fr/",
            "a." * 50_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        *[("example.org/es/", "", "", None, "allow")] * 2,
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = create_small_dataframe(
        spark,
        [(row[0], "old", "mine") for row in expected],
        "url string, host string, rules string",
    )
    rules = create_rule_table(
        spark,
        [
            *URL_RULES,
            ("allow", "tie.net", "/"),
            ("block", "TIE.net", "/"),
            (None, "org", "/EN"),
        ],
    )
    classified = classify_urls(pages, outcomes(spark, {}), rules)
    actual = rows_of(
        classified.where("rules = 'mine'").select(
            "url", "host", "path", "rule", "verdict"
        )
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_sparse_labels_are_smoothed_and_unseen_hosts_inherit_domain_reputation(spark):
    counts = {
        f"{subdomain}.site{i}.test": (i % 3, 20)
        for i in range(12)
        for subdomain in "ab"
    }
    counts |= {
        "a.spam.test": (38, 40),
        "b.spam.test": (29, 30),
        "once.site1.test": (1, 1),
        "lone.test": (1, 1),
    }
    expected = {
        "a.spam.test": "block",
        "new.spam.test": "block",
        "once.site1.test": "allow",
        "lone.test": "allow",
    }
    expected |= {"a.site2.test": "allow", "unheard.invalid": "allow"}
    pages = create_small_dataframe(
        spark, [(f"http://{host}/",) for host in expected], "url string"
    )
    classified = as_dict(
        classify_urls(pages, outcomes(spark, counts), create_rule_table(spark, [])),
        "host",
        "verdict",
        "bad_rate",
    )
    assert {host: verdict for host, (verdict, _) in classified.items()} == expected
    rates = {host: rate for host, (_, rate) in classified.items()}
    assert (
        rates["once.site1.test"]
        < rates["unheard.invalid"]
        < rates["lone.test"]
        < rates["new.spam.test"]
    )


def test_hosts_are_grouped_by_registered_domain(spark):
    expected = {
        "www.shop.co.uk": ("shop.co.uk", "co.uk"),
        "me@a.b.site.test.:8080": ("site.test", "test"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    hosts = create_small_dataframe(spark, [(host,) for host in expected], "host string")
    assert (
        as_dict(host_reputation(hosts, outcomes(spark, {})), "host", "domain", "suffix")
        == expected
    )


def test_empty_input_produces_no_verdicts(spark):
    empty_df = create_small_dataframe(spark, [], "url string, bad boolean")
    assert classify_urls(
        empty_df, empty_df, create_rule_table(spark, URL_RULES)
    ).isEmpty()
