"""Test URL allow/block verdicts against explicit cases and a brute-force reference."""

import random
import re
from collections import Counter

from postledger.llm.queries import URL_RULES
from postledger.llm.url_rules import filter_allowed_pages, evaluate_urls, rule_table
from postledger.sources.workspace import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support.results import get_executed_plan


def make_pages_df(spark, urls):
    return create_local_df(
        spark, [(None, url) for url in urls], "page_id long, url string"
    )


def test_longest_matching_rule_takes_precedence(spark):
    allow_rule = "www.example.com/en/"
    expected = [
        (
            "https://WWW.Example.COM/en/a?x#y",
            "www.example.com",
            "/en/a",
            allow_rule,
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            allow_rule,
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("://net/es/\n://b", "net", "/es/\n://b", "net/es/", "block"),
        (
            "x://É.net/fr/" + 100_000 * "é",
            "É.net",
            "/fr/" + 100_000 * "é",
            "net/fr/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [url for url, *_ in expected])
    )
    evaluated_df = evaluate_urls(pages_df, rule_table(spark, URL_RULES))
    assert count_rows_by(
        evaluated_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(expected)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_executed_plan(evaluated_df)
    )

    allowed_df = filter_allowed_pages(
        pages_df, rule_table(spark, URL_RULES), default="block"
    )
    assert allowed_df.count() == 4
    assert_extra_columns_preserved(allowed_df)


def test_many_nested_rules_match_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(7)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    rules += [
        ("a", "/" + depth * "x", ["allow", "block"][depth % 2]) for depth in range(40)
    ]
    host_path_pairs = [generate_host_and_path() for _ in range(1500)] + [
        ("b.a", "/" + n * "x" + "z") for n in range(45)
    ]
    host_path_pairs += 700 * [("b.a", "/xy")]

    def evaluate_brute_force(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        return (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "allow")
        )

    pages_df = make_pages_df(
        spark, [f"http://{host}{path}" for host, path in host_path_pairs]
    )
    evaluated_df = evaluate_urls(pages_df, rule_table(spark, rules))
    assert count_rows_by(evaluated_df, "host", "path", "rule", "verdict") == Counter(
        pair + evaluate_brute_force(*pair) for pair in host_path_pairs
    )


def test_handles_invalid_duplicate_and_conflicting_rules(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
    ]
    rules += [("B", None, "allow"), ("b", "", "block"), ("b", "", "block")]
    evaluated_df = evaluate_urls(
        make_pages_df(spark, ["x://a/", "x://b", None]), rule_table(spark, rules)
    )
    assert count_rows_by(evaluated_df, "rule", "verdict") == {
        (None, "allow"): 2,
        ("b", "block"): 1,
    }


def test_handles_empty_pages_or_rules(spark):
    assert (
        evaluate_urls(make_pages_df(spark, []), rule_table(spark, URL_RULES)).collect()
        == []
    )
    assert count_rows_by(
        evaluate_urls(make_pages_df(spark, ["x://a/"]), rule_table(spark, [])),
        "verdict",
    ) == {("allow",): 1}
