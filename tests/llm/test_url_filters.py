"""Tests that allow/block list rules take precedence and mined rules match brute-force counts. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from finclose.llm import queries
from finclose.llm.queries import URL_LIST
from finclose.llm.url_filters import MinedRule, classify_urls, mine_url_rules
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import get_executed_plan, collect_tuples

LISTED_URL_CASES = {
    "https://WWW.Example.ORG/es/1?x=/en/#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "ftp://com/de/a://b.org/": ("com", "/de/a://b.org/", "com/de/", "block"),
    "http://a.com/fr/\nx": ("a.com", "/fr/\nx", "com/fr/", "allow"),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_url_df(spark, urls: list, **extra_columns: list):
    return documents(spark, urls, **extra_columns).withColumnRenamed("text", "url")


def make_labelled_urls(seed: int, count: int) -> list[tuple[tuple[str, ...], str, str]]:
    """Generate (tokens, URL, verdict) tuples, blocking URLs that contain "casino" or both "free" and "download"."""
    rng = random.Random(seed)
    choices = (
        ["casino", "free", "news", "shop"],
        ["net", "info"],
        ["download", "story", "help"],
    )
    return [
        (
            tuple(sorted([f"host:{domain}", f"host:{tld}", f"path:{page}"])),
            f"http://{domain}.{tld}/{page}/{index}",
            (
                "block"
                if domain == "casino" or (domain, page) == ("free", "download")
                else "allow"
            ),
        )
        for index in range(count)
        for domain, tld, page in [map(rng.choice, choices)]
    ]


def test_longest_matching_listed_rule_takes_precedence(spark):
    classified_df = classify_urls(
        make_url_df(spark, list(LISTED_URL_CASES)), URL_LIST, []
    ).orderBy("doc_id")
    assert collect_tuples(
        classified_df.select("host", "path", "rule", "verdict")
    ) == list(LISTED_URL_CASES.values())


def test_mined_rules_have_exact_support_and_classify_held_out_urls(spark):
    token_sets, urls, verdicts = zip(*make_labelled_urls(1, 600), strict=True)
    rules = mine_url_rules(make_url_df(spark, urls, verdict=verdicts), min_support=0.02)
    itemset_counts, rule_counts = Counter(), Counter()
    for tokens, verdict in zip(token_sets, verdicts, strict=True):
        for itemset in (
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    for rule in rules:
        count = rule_counts[rule.tokens, rule.verdict]
        assert (rule.support, rule.confidence) == pytest.approx(
            (count / 600, count / itemset_counts[rule.tokens])
        )
    blocked_itemsets = [rule.tokens for rule in rules if rule.verdict == "block"]
    assert blocked_itemsets == [("host:casino",), ("host:free", "path:download")]

    _, urls, verdicts = zip(*make_labelled_urls(2, 200), strict=True)
    assert (
        tuple(
            row.verdict
            for row in classify_urls(make_url_df(spark, urls), [], rules).collect()
        )
        == verdicts
    )


def test_frequent_long_url_is_mined_and_matched_without_truncation(spark):
    long_url = "http://a.net/" + "/".join(f"part{index}" for index in range(45))
    labelled_df = make_url_df(
        spark, [long_url] * 50 + [None, "http://b.de/"], verdict=["block"] * 51 + [None]
    )
    classified_df = classify_urls(
        make_url_df(spark, ["http://x.de/" + "y/" * 9999 + "part44"]),
        [],
        mine_url_rules(labelled_df),
    )
    assert collect_tuples(classified_df.select("verdict", "mined_rule")) == [
        ("block", ["path:part44"])
    ]


def test_mined_rule_combines_distant_tokens(spark):
    filler = "/".join(f"part{index}" for index in range(45))
    urls = [
        f"http://{domain}.net/{filler}/{page}"
        for domain in ("free", "news")
        for page in ("download", "story")
    ]
    verdicts = ["block", "allow", "allow", "allow"]
    rules = mine_url_rules(make_url_df(spark, urls * 5, verdict=verdicts * 5))
    assert [rule for rule in rules if rule.verdict == "block"] == [
        (("host:free", "path:download"), "block", 1, 0.25)
    ]
    assert [
        row.verdict
        for row in classify_urls(make_url_df(spark, urls), [], rules).collect()
    ] == verdicts


def test_support_is_fraction_of_urls_regardless_of_url_length(spark):
    filler = "/".join(f"part{index}" for index in range(15))
    urls = [f"http://casino.net/{filler}"] * 2 + [f"http://news.net/{filler}"] * 248
    rules = mine_url_rules(
        make_url_df(spark, urls, verdict=["block"] * 2 + ["allow"] * 248)
    )
    assert [rule for rule in rules if rule.verdict == "block"] == [
        (("host:casino",), "block", 1, 0.008)
    ]


def test_mined_rule_length_is_not_capped(spark):
    words = ("a", "b", "c", "d", "e")
    urls = [
        "http://x.net/" + "/".join(segments)
        for segments in (words, *combinations(words, 4))
    ]
    verdicts = ["block"] + ["allow"] * 5
    rules = mine_url_rules(make_url_df(spark, urls, verdict=verdicts))
    assert [rule.tokens for rule in rules] == [tuple(f"path:{word}" for word in words)]
    assert [
        row.verdict
        for row in classify_urls(make_url_df(spark, urls), [], rules).collect()
    ] == verdicts


def test_noisy_labels_yield_exactly_the_rules_with_higher_confidence_than_their_subsets(
    spark,
):
    def subsets(words):
        return [
            itemset
            for size in range(1, len(words) + 1)
            for itemset in combinations(words, size)
        ]

    rng = random.Random(3)
    word_lists = [
        sorted(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(200)
    ]
    verdicts = [
        "block" if rng.random() < len(words) / 14 else "allow" for words in word_lists
    ]
    itemset_counts = Counter(
        itemset for words in word_lists for itemset in subsets(words)
    )
    rows = zip(word_lists, verdicts, strict=True)
    rule_counts = Counter(
        (itemset, label) for words, label in rows for itemset in subsets(words)
    )
    confidences = {
        key: count / itemset_counts[key[0]]
        for key, count in rule_counts.items()
        if count >= 14 and count / itemset_counts[key[0]] >= 0.4
    }
    expected = [
        (
            tuple(f"path:{word}" for word in words),
            label,
            confidence,
            rule_counts[words, label] / 200,
        )
        for (words, label), confidence in confidences.items()
        if all(
            confidences.get((itemset, label), 0) < confidence
            for itemset in subsets(words)[:-1]
        )
    ]
    labelled_df = make_url_df(
        spark,
        ["http://10.0.0.1/" + "/".join(words) for words in word_lists],
        verdict=verdicts,
    )
    assert sorted(
        mine_url_rules(labelled_df, min_support=0.07, min_confidence=0.4)
    ) == sorted(expected)
    assert max(len(tokens) for tokens, *_ in expected) > 3


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        make_url_df(
            spark, ["http://bet.org/", "http://bet.net/"] * 2, host=["mine"] * 4
        )
    )
    classified_df = classify_urls(
        pages_df, URL_LIST, [MinedRule(("host:bet",), "block", 1.0, 0.1)]
    )
    expected = [("bet.org", "allow", "mine"), ("bet.net", "block", "mine")] * 2
    assert collect_tuples(classified_df.select("host", "verdict", "row")) == expected
    empty_df = make_url_df(spark, [], verdict=[])
    assert (
        mine_url_rules(empty_df) == []
        and classify_urls(empty_df, URL_LIST, []).collect() == []
    )


def test_url_verdicts_query_classifies_every_page_without_shuffle(spark, sample_books):
    verdicts_df = queries.url_verdicts(spark, sample_books)
    rows = verdicts_df.collect()
    assert len(rows) == queries.read_corpus_table(spark, sample_books, "pages").count()
    assert (
        {row.verdict for row in rows if row.mined_rule}
        == {row.verdict for row in rows}
        == {"allow", "block"}
    )
    assert "Exchange" not in get_executed_plan(verdicts_df)
