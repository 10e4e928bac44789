"""Tests for site rules on worked examples and mined rules against brute-force counts. All URLs are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from scorebook.llm import queries
from scorebook.llm.url_rules import classify_urls, mine_block_rules
from tests.llm.corpus import CLASHING_NAMES
from tests.support import assert_same_rows, explain_plan, collect_sorted

EXAMPLES = "url STRING, blocked BOOLEAN"


def labelled_urls(seed, count):
    """Yield ``(url, tokens, blocked)``, blocking casino hosts and bonus pages on free hosts, with 3% label noise."""
    rng = Random(seed)
    for n in range(count):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        page = rng.choice(["bonus", "a", "b", "c"])
        should_block = host == "casino" or (host, page) == ("free", "bonus")
        tokens = (f"host:{host}", "host:test", f"path:{page}")
        yield f"https://{host.upper()}.test/{page}/{n}", tokens, should_block != (
            rng.random() < 0.03
        )


def make_pages(spark, urls):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url STRING")
    return pages_df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_NAMES, "host", "antecedent"]}
    )


def assert_rules_match_brute_force(spark, examples):
    """Check rules mined from ``(url, tokens, blocked)`` against brute-force counts and return their antecedents."""
    totals, support = Counter(), Counter()
    for (tokens, is_blocked), count in Counter(
        (tokens, is_blocked) for _, tokens, is_blocked in examples
    ).items():
        for subset in (
            frozenset(subset)
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ):
            totals[subset] += count
            support[subset] += count * is_blocked
    candidates = {
        tokens: count / totals[tokens]
        for tokens, count in support.items()
        if count >= max(10, 0.6 * totals[tokens])
    }
    expected = [
        (sorted(tokens), support[tokens], confidence)
        for tokens, confidence in candidates.items()
        if not any(
            other < tokens and candidates[other] >= confidence for other in candidates
        )
    ]
    rules_df = mine_block_rules(
        spark.createDataFrame(
            [(url, is_blocked) for url, _, is_blocked in examples], EXAMPLES
        )
    )
    assert_same_rows(
        rules_df.withColumn("antecedent", F.sort_array("antecedent")), expected
    )
    return [tokens for tokens, *_ in expected]


@pytest.fixture(scope="module")
def rules(spark):
    rows = [(url, blocked) for url, _, blocked in labelled_urls(0, 2_000)]
    return mine_block_rules(
        spark.createDataFrame(
            [*rows, (None, True), ("https://news.test/a", None)], EXAMPLES
        )
    )


def test_mined_rules_are_frequent_confident_and_non_redundant(rules):
    totals, support = Counter(), Counter()
    for _, tokens, is_blocked in labelled_urls(0, 2_000):
        subsets = [
            frozenset(subset)
            for size in (1, 2, 3)
            for subset in combinations(tokens, size)
        ]
        totals.update(subsets)
        support.update(subsets * is_blocked)
    candidates = {
        tokens: count / totals[tokens]
        for tokens, count in support.items()
        if count >= max(10, 0.6 * totals[tokens])
    }
    expected = [
        (sorted(tokens), support[tokens], confidence)
        for tokens, confidence in candidates.items()
        if not any(
            other < tokens and candidates[other] >= confidence for other in candidates
        )
    ]
    assert ["host:free", "path:bonus"] in [tokens for tokens, *_ in expected]
    assert_same_rows(
        rules.withColumn("antecedent", F.sort_array("antecedent")), expected
    )


def test_mines_pair_of_low_confidence_tokens_among_higher_support_tokens(spark):
    common_tokens = "host:www host:example host:com path:en path:html query:utm query:source query:feed".split()
    examples = [
        (
            f"https://www.{host}.example.com/en/{page}/1.html?utm_source=feed",
            (f"host:{host}", f"path:{page}", *common_tokens),
            host == "casino" or (host, page) == ("free", "bonus"),
        )
        for host, count in {"casino": 200, "free": 20, "news": 400, "shop": 20}.items()
        for page in ("bonus", "a", "b", "c", "d")
        for _ in range(count)
    ]
    assert sorted(assert_rules_match_brute_force(spark, examples)) == [
        ["host:casino"],
        ["host:free", "path:bonus"],
    ]


def test_rules_match_brute_force_for_mixed_length_urls(spark):
    rng, examples = Random(2), []
    for _ in range(300):
        words = rng.sample("abcdefghijk", rng.randint(1, 11))
        is_blocked = rng.random() < (0.8 if {"a", "b"} <= set(words) else 0.3)
        tokens = ("host:test", *(f"path:{word}" for word in words))
        examples.append((f"https://test/{'/'.join(words)}", tokens, is_blocked))
    examples += [("https://test/short", ("host:test", "path:short"), True)] * 10
    antecedents = assert_rules_match_brute_force(spark, examples)
    assert ["path:short"] in antecedents and max(map(len, antecedents)) > 4


def test_mined_rules_classify_held_out_urls_without_python_udfs(spark, rules):
    held_out = {url: blocked for url, _, blocked in labelled_urls(1, 500)}
    classified_df = classify_urls(make_pages(spark, held_out), (), rules)
    assert (
        sum(
            held_out[url] == (verdict == "block")
            for url, verdict in collect_sorted(classified_df, "url", "verdict")
        )
        > 470
    )
    assert "Python" not in explain_plan(classified_df).split("\n\n")[0]


def test_longest_matching_site_rule_takes_precedence_over_mined_rules(spark, rules):
    long_path = "/" + "x/" * 50_000 + "bonus"
    expected = [
        (
            "https://A.Example.NET/en/1?q=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "https://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://net/#://org/fr/", "net", "/", "net/", "block"),
        ("https://example.net?/en/", "example.net", "", None, "allow"),
        (
            "https://example.com/de/x",
            "example.com",
            "/de/x",
            "example.com/de/",
            "block",
        ),
        ("https://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("https://casino.org/de/", "casino.org", "/de/", None, "block"),
        (f"https://free.test{long_path}", "free.test", long_path, None, "block"),
        *[("casino.net/", "", "", None, "allow")] * 2,
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_pages(spark, [url for url, *_ in expected]), queries.SITE_RULES, rules
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_frequent_url_with_many_tokens_yields_only_single_token_rules(spark):
    url = "https://spam.test/" + "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rules_df = mine_block_rules(spark.createDataFrame([(url, True)] * 20, EXAMPLES))
    assert (
        collect_sorted(rules_df.select(F.size("antecedent"), "support"))
        == [(1, 20)] * 66
    )


def test_empty_input(spark):
    rules_df = mine_block_rules(spark.createDataFrame([], EXAMPLES))
    assert (
        classify_urls(make_pages(spark, []), queries.SITE_RULES, rules_df).collect()
        == rules_df.collect()
        == []
    )


def test_url_verdicts_mines_rules_from_linked_document_labels(spark, tmp_path):
    urls = [
        (n, f"http://{'bad' if n % 2 else 'good'}.test/en/{n + 100}.html")
        for n in range(60)
    ]
    labels = [
        (n + 100, None if n % 4 == 1 else int(n % 4 != 3), int(n % 4 == 1))
        for n in range(40)
    ]
    spark.createDataFrame(urls, "page_id LONG, url STRING").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    verdicts = collect_sorted(
        queries.url_verdicts(spark, str(tmp_path)), "page_id", "verdict"
    )
    assert verdicts == [(n, "block" if n % 2 else "allow") for n in range(60)]
