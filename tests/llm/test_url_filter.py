"""Test URL filtering against a brute-force match of every rule with every URL."""

from __future__ import annotations

import random

from floodgauge.catalog import get_expected_sql
from floodgauge.llm.queries import URL_RULES, url_verdicts
from floodgauge.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows
from tests.llm.builders import make_df, run_duckdb_query, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"


def collect_url_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages = make_df(spark, enumerate(urls), "page_id long, url string")
    pages = with_conflicting_columns(pages, "host", "rule", "_suffix", "prefix")
    rows = (
        apply_url_rules(pages, make_df(spark, rules, RULE_SCHEMA), **options)
        .orderBy("page_id")
        .collect()
    )
    assert all((row["_suffix"], row.prefix) == ("_suffix", "prefix") for row in rows)
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


def test_handles_url_edge_cases(spark):
    long_host = "a." * 50_000 + "com"
    long_path = "/de/" + "x" * 10**6
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.EXAMPLE.Org/es/#a": (
            "É.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/19?a": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
        f"http://{long_host}{long_path}": (long_host, long_path, "com/de/", "block"),
    }
    assert (
        collect_url_verdicts(spark, [*cases, *cases], URL_RULES)
        == [*cases.values()] * 2
    )


def test_handles_hash_prefix_collisions_and_tied_rules(spark):
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [random_host_and_path() for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((host, path, rule, verdict))
    urls = [f"https://{host}{path}" for host, path in url_parts]
    assert (
        collect_url_verdicts(spark, urls, rules, default="block", prefix_bytes=1)
        == expected
    )


def test_handles_incomplete_rules_and_empty_tables(spark):
    rules = [("NET", None, "block"), (None, "/", "block"), ("org", "/", None)]
    assert collect_url_verdicts(spark, ["x://a.net", "x://org/"], rules) == [
        ("a.net", "", "net", "block"),
        ("org", "/", None, "allow"),
    ]
    assert collect_url_verdicts(spark, ["x://org/"], []) == [
        ("org", "/", None, "allow")
    ]
    assert collect_url_verdicts(spark, [], rules) == []


def test_verdicts_match_expected_sql_on_stored_pages(spark, small_dir):
    expected = run_duckdb_query(small_dir, "pages", get_expected_sql(url_verdicts))
    assert_same_rows(url_verdicts(spark, small_dir), expected)
