"""Test listed URL rules against hand-computed cases and mined rules against a brute-force search."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_tuples
from tests.llm.corpus import assert_extras_unchanged, make_df, with_clashing_columns
from threadmill.llm import url_filter
from threadmill.llm.queries import URL_RULES, url_verdicts

LABELLED_SCHEMA = "url string, is_bad boolean"
# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "HTTP://A.Example.ORG/es/x?y#z",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://É.com/de/\n://x", "É.com", "/de/\n://x", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (f"://{'a.' * 9_000}com/de/", f"{'a.' * 9_000}com", "/de/", "com/de/", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://tie.net/", "tie.net", "/", "tie.net/", "block"),
] * 2


def test_longest_matching_listed_rule_takes_precedence(spark):
    entries = [*URL_RULES, ("allow", "tie.net", "/"), ("block", "TIE.net", "/")]
    rules = url_filter.build_listed_rules(url_filter.create_rule_table(spark, entries))
    urls_df = with_clashing_columns(
        make_df(spark, CASES, "url string"), "host", "verdict"
    )
    classified_df = url_filter.classify_urls(urls_df, rules)
    actual = collect_tuples(classified_df, "url", "host", "path", "rule", "verdict")
    assert sorted(actual, key=str) == sorted(CASES, key=str)
    assert_extras_unchanged(classified_df, classified_df.first())
    assert not re.search(
        "Python|Arrow", classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(spark, like_a_cluster):
    rng = random.Random(0)
    rows = [(None, True), ("http://pills.test/", None)]
    for _ in range(600):
        words = rng.sample(
            ["free", "bets", "news", "cheap", "shop", "pills", "wiki", "maps"], 3
        )
        is_bad = (
            {"free", "bets"} <= set(words[:2])
            or words[2] == "pills"
            or rng.random() < 0.05
        )
        rows.append(("http://{}-{}.test/{}".format(*words), is_bad))
    # Add a URL with many tokens that is labelled bad, although each half is benign on its own.
    halves = [
        "&".join(a + b for a, b in combinations(letters, 2))
        for letters in ("abcde", "vwxyz")
    ]
    rows += [
        (f"http://x.test/?{q}", q not in halves) for q in [*halves, "&".join(halves)]
    ] * 12
    labelled_df = make_df(spark, rows, LABELLED_SCHEMA)

    labels_by_rule = defaultdict(list)
    for tokens, is_bad in collect_tuples(
        labelled_df.dropna(), url_filter.url_tokens(F.col("url")), "is_bad"
    ):
        for rule in (
            rule for size in (1, 2, 3) for rule in combinations(sorted(tokens), size)
        ):
            labels_by_rule[rule].append(is_bad)
    frequent_rules = {
        rule: mean(labels)
        for rule, labels in labels_by_rule.items()
        if sum(labels) >= 10
    }
    confident_rules = {
        rule: confidence
        for rule, confidence in frequent_rules.items()
        if confidence >= 0.7
    }
    expected = {
        " & ".join(rule): confidence
        for rule, confidence in confident_rules.items()
        if not any(
            subset in confident_rules
            for size in range(len(rule))
            for subset in combinations(rule, size)
        )
    }
    mined_rules = url_filter.mine_rules(with_clashing_columns(labelled_df))
    assert dict(collect_tuples(mined_rules, "name", "strength")) == pytest.approx(
        expected
    )
    assert {
        "host:bets & host:free",
        "path:pills",
        "query:ab & query:yz",
    } <= expected.keys()

    listed_rules = url_filter.build_listed_rules(
        url_filter.create_rule_table(spark, [("allow", "clinic.test", "/")])
    )
    urls = ["http://bets.free.new/", "http://free.new/", "http://clinic.test/pills"]
    classified_df = url_filter.classify_urls(
        make_df(spark, zip(urls), "url string"), listed_rules.unionByName(mined_rules)
    )
    assert dict(collect_tuples(classified_df, "url", "verdict")) == dict(
        zip(urls, ["block", "allow", "allow"])
    )


@pytest.mark.parametrize("filler", [0, 40])
def test_mines_rules_long_enough_to_separate_bad_urls(spark, filler):
    # Synthetic URLs are labelled bad if all words are present and benign if any one is missing.
    query = "&".join("q" * (size + 1) for size in range(filler))
    rows = []
    for words in ("abcd", "vwxyz"):
        for subset in (words, *combinations(words, len(words) - 1)):
            rows += [
                (f"http://x.test/{'/'.join(subset)}?{query}", subset == words)
            ] * 12
    mined_rules = url_filter.mine_rules(make_df(spark, rows, LABELLED_SCHEMA))
    expected = [
        (" & ".join(f"path:{word}" for word in words), 1) for words in ("abcd", "vwxyz")
    ]
    assert sorted(collect_tuples(mined_rules, "name", "strength")) == expected
    classified_df = url_filter.classify_urls(
        make_df(spark, rows, LABELLED_SCHEMA), mined_rules
    )
    assert set(collect_tuples(classified_df, "is_bad", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_url_with_many_tokens_is_a_single_fp_growth_item(spark, monkeypatch):
    # A synthetic URL with 40 words, each of which is benign on its own.
    words = ["q" * size for size in range(1, 41)]
    rows = [
        (f"http://x.test/{path}", path not in words)
        for path in [*words, "/".join(words)]
    ]
    basket_sizes = []
    original_fit = url_filter.FPGrowth.fit

    def fit_spy(estimator, baskets_df):
        basket_sizes.extend(len(row["items"]) for row in baskets_df.collect())
        return original_fit(estimator, baskets_df)

    monkeypatch.setattr(url_filter.FPGrowth, "fit", fit_spy)
    mined_rules = url_filter.mine_rules(make_df(spark, rows * 12, LABELLED_SCHEMA))
    assert basket_sizes == [1] * 10 and mined_rules.count() == 40 * 39 // 2
    classified_df = url_filter.classify_urls(
        make_df(spark, [("http://y/qq/qqq/q",)], "url string"), mined_rules
    )
    assert collect_tuples(classified_df, "verdict", "mined_rule") == [
        ("block", "path:qq & path:qqq")
    ]


def test_listed_host_supports_any_number_of_dns_labels(spark):
    host = f"{'a.' * 300}test"
    rules = url_filter.build_listed_rules(
        url_filter.create_rule_table(spark, [("block", host, "/")])
    )
    urls_df = make_df(
        spark, [(f"http://b.{host}/",), (f"http://{host[2:]}/",)], "url string"
    )
    assert sorted(
        collect_tuples(url_filter.classify_urls(urls_df, rules), "verdict")
    ) == [("allow",), ("block",)]


def test_url_verdicts_blocks_by_rule_mined_from_synthetic_labels(spark, tmp_path):
    sites = ["free-bets", "free-maps", "old-bets", "old-maps"]
    pages = [(n, f"http://{sites[n % 4]}.net/en/{n}") for n in range(100)]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(60)]
    make_df(spark, pages, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    schema = "doc_id long, quality int, toxic int"
    make_df(spark, labels, schema).write.parquet(f"{tmp_path}/labels.parquet")
    blocked_df = url_verdicts(spark, str(tmp_path)).where("verdict = 'block'")
    expected = [(n, None, "site:free-bets.net") for n in range(0, 100, 4)]
    assert (
        sorted(collect_tuples(blocked_df, "page_id", "rule", "mined_rule")) == expected
    )


def test_empty_input_returns_no_rules_or_verdicts(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    assert url_filter.classify_urls(empty_df, url_filter.mine_rules(empty_df)).isEmpty()
