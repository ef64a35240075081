"""Compare sorted-key URL rule matching with a brute-force reference. All sites are fictional."""

import random

import pytest

from cupel.llm.queries import URL_RULES
from cupel.llm.url_rules import apply_url_rules
from cupel.operators.frames import create_small_dataframe
from tests.llm.corpus import normalize_rows, with_extra_columns

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"

URL_RULE_CASES = [
    (
        "https://Blog.EXAMPLE.org/es/1?x#y",
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    (
        "x://É.example.com/de/\n://org/",
        "É.example.com",
        "/de/\n://org/",
        "com/de/",
        "block",
    ),
    ("http://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (f"a://{'b.' * 5000}org/", f"{'b.' * 5000}org", "/", "org/", "allow"),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_rules_match_hand_computed_cases(spark):
    pages = create_small_dataframe(
        spark, [(None, case[0]) for case in URL_RULE_CASES * 2], PAGES_SCHEMA
    )
    pages = with_extra_columns(pages, "host", "rule", "domain")
    result_df = apply_url_rules(
        pages, create_small_dataframe(spark, URL_RULES, RULES_SCHEMA)
    )
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert normalize_rows(actual) == normalize_rows(URL_RULE_CASES * 2)


def test_nested_rules_and_skewed_host_match_brute_force(spark, as_if_large):
    rng = random.Random(3)

    def generate_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices(["a", "ab", "a-b"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, max_path_chars)))

    def match_brute_force(host, path):
        matches = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matches)[2:] if matches else ("block", None)

    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    url_parts = [generate_host_and_path(4, 5) for _ in range(600)] + [
        ("ab.a", generate_host_and_path(1, 6)[1]) for _ in range(600)
    ]
    pages = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)]
    rules_df = create_small_dataframe(
        spark, [*rules, (None, "/", "allow"), ("", None, "allow")], RULES_SCHEMA
    )
    result_df = apply_url_rules(
        create_small_dataframe(spark, pages, PAGES_SCHEMA), rules_df, default="block"
    )
    assert normalize_rows(
        result_df.select("page_id", "verdict", "rule").collect()
    ) == normalize_rows(
        (n, *match_brute_force(*parts)) for n, parts in enumerate(url_parts)
    )


def test_empty_rules_use_default_and_unknown_verdict_raises(spark):
    pages = create_small_dataframe(spark, [(1, "http://example.org/")], PAGES_SCHEMA)
    assert (
        apply_url_rules(pages, create_small_dataframe(spark, [], RULES_SCHEMA))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(Exception, match="allow or block"):
        apply_url_rules(
            pages, create_small_dataframe(spark, [("org", "/", "deny")], RULES_SCHEMA)
        )
