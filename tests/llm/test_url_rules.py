"""Tests for URL verdicts against brute-force rule matching. All URLs are synthetic."""

import random
from collections import Counter

from stratiform.llm.url_rules import judge_urls, url_verdicts
from stratiform.llm.url_rules_sql import URL_VERDICTS
from tests.llm.corpus import (
    assert_matches_sql,
    row_counts,
    with_conflicting_columns,
    write_sample_with_extra_rows,
)

RULES_SCHEMA = "verdict string, host string, path string"

EDGE_CASE_URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?x=/en/": ("example.com", "", None, "allow"),
    "HTTP://WWW.Example.COM/en/A#b?c": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "://É..net/fr/\nhttp://x.com/": (
        "É..net",
        "/fr/\nhttp://x.com/",
        "net/fr/",
        "block",
    ),
    f"http://{'a.' * 9000}net/es/{'b' * 9000}": (
        f"{'a.' * 9000}net",
        f"/es/{'b' * 9000}",
        "net/es/",
        "block",
    ),
}


def test_overlapping_rules_match_brute_force(spark):
    rng = random.Random(4)

    def generate_host_and_path(max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            f"/{rng.choice(['', 'x', 'xy', 'é'])}"
            for _ in range(rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(300)
    ]
    host_path_pairs = [generate_host_and_path(4) for _ in range(2000)] + [
        (f"h{i}.a", "/") for i in range(1000)
    ]
    expected = Counter()
    for host, path in host_path_pairs:
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected[host, path, rule, verdict, "key"] += 1

    urls = [(f"https://{host}{path}", 0) for host, path in host_path_pairs]
    pages = with_conflicting_columns(
        spark.createDataFrame(urls, "url string, rule int")
    )
    invalid_rules = [(None, "a", "/"), ("block", None, "/"), ("perhaps", "b", "")]
    verdicts_df = judge_urls(
        pages,
        spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA),
        default="block",
    )
    assert (
        row_counts(verdicts_df.select("host", "path", "rule", "verdict", "key"))
        == expected
    )


def test_empty_pages_and_empty_rules(spark):
    pages = spark.createDataFrame([("http://a/",)], "url string")
    rules = spark.createDataFrame([("block", "A", None)], RULES_SCHEMA)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert row_counts(judge_urls(pages, rules.limit(0)).select("rule", "verdict")) == {
        (None, "allow"): 1
    }
    assert row_counts(judge_urls(pages, rules).select("rule", "verdict")) == {
        ("a", "block"): 1
    }


def test_query_matches_reference_sql_and_expected_edge_case_verdicts(
    spark, sample_dir, tmp_path
):
    rows = [{"page_id": None, "url": url} for url in [*EDGE_CASE_URLS, *EDGE_CASE_URLS]]
    data_dir = write_sample_with_extra_rows(tmp_path, sample_dir, "pages", rows)
    result = url_verdicts(spark, data_dir)
    assert_matches_sql(result, URL_VERDICTS, data_dir, "pages")
    assert row_counts(result.filter("page_id IS NULL").drop("page_id")) == Counter(
        2 * list(EDGE_CASE_URLS.values())
    )
