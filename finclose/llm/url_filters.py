"""Filter URLs with an allow/block list of hosts and paths, falling back to association rules mined from labels.

FP-growth finds URL token sets that frequently occur with one verdict. Rules are pruned by support and confidence,
and dropped if a sub-rule has equal or higher confidence. An inverted index keys each rule by its rarest token, so
a URL is checked only against the few rules indexed under its own tokens. Classification requires no shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.llm.columns import (
    nest_row,
    text_or_empty,
    unnest_row,
    deterministic_uniform,
)
from finclose.llm.rule_growth import mine_association_rules
from finclose.sources.workspace import scratch_tables

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"\p{L}[\p{L}\p{N}]*"


class ListedRule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class MinedRule(NamedTuple):
    """An allow/block rule for URLs that contain all of ``tokens``."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def match_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty if the URL is null or has
    no ``://``. Ties in rule length are broken by the longer host, then by block over allow.
    """
    url = text_or_empty("url")
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            listed_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
            reverse=True,
        )
    ]
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    max_labelled: int = 5_000_000,
) -> list[MinedRule]:
    """Mine rules from rows of ``url`` and ``verdict``, and return them in descending order of confidence.

    Inputs over ``max_labelled`` rows are sampled down to about that size by URL hash. Each URL is one basket
    containing all its tokens, so support and confidence are fractions of URLs. A rule of any length is kept if
    it has higher confidence than all its sub-rules.
    Rows with no tokens or a verdict other than allow or block are ignored. Duplicate rows are each counted.
    """
    examples = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "url", F.col("verdict").alias("label")
    )
    sample = examples.filter(
        deterministic_uniform(F.col("url")) * examples.count() < max_labelled
    )
    tokenized = (
        match_listed_rules(sample, [])
        .select("label", _url_tokens().alias("tokens"))
        .filter("size(tokens) > 0")
    )
    with scratch_tables(labelled.sparkSession) as store:
        candidates = store(
            mine_association_rules(
                store(tokenized), (ALLOW, BLOCK), min_support, min_confidence
            )
        )
        rules = [
            MinedRule(tuple(tokens), *rest)
            for tokens, *rest in _prune_redundant_rules(candidates).collect()
        ]
    return sorted(rules, key=lambda rule: (-rule.confidence, -rule.support, rule))


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Add ``host``, ``path``, the listed ``rule``, the ``verdict``, and the tokens of the matching ``mined_rule``.

    Listed rules take precedence, followed by the first mined rule whose tokens all occur in the URL. Unmatched URLs
    are allowed, including null, empty and malformed ones. All tokens are used regardless of URL length. All rows
    are returned, including duplicates, and empty input gives empty output. Existing columns with these five names
    are overwritten and all others are preserved.
    """
    index = pages.sparkSession.sparkContext.broadcast(
        _build_inverted_index(mined_rules)
    )

    @F.arrow_udf("tokens array<string>, verdict string")
    def first_match(token_lists: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"tokens": pa.list_(pa.string()), "verdict": pa.string()}
        )
        return pa.array(
            [
                _first_match(set(tokens or ()), index.value)
                for tokens in token_lists.to_pylist()
            ],
            result_type,
        )

    unlisted_tokens = F.when(F.col("rule").isNull(), _url_tokens())
    matched = nest_row(
        match_listed_rules(pages, listed_rules), mined=first_match(unlisted_tokens)
    )
    results = {
        "verdict": F.coalesce("row.verdict", "mined.verdict", F.lit(ALLOW)),
        "mined_rule": F.col("mined.tokens"),
    }
    return unnest_row(matched.withColumns(results), *results)


def _url_tokens() -> Column:
    """Return the distinct host and path tokens, such as ``host:casino``. Purely numeric tokens are excluded."""

    def tokenize(part: str) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(_TOKEN), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_union(tokenize("host"), tokenize("path"))


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with higher confidence than all their sub-rules. Token subsets are enumerated with bitmasks."""
    masks = F.explode(F.expr("sequence(1L, shiftleft(1L, size(tokens)) - 2)"))
    subset = F.filter("tokens", lambda _, i: F.getbit("mask", i) == 1)
    subsets = (
        rules.filter("size(tokens) > 1")
        .withColumn("mask", masks)
        .withColumn("part", subset)
    )
    sub_rules = rules.select(
        F.col("tokens").alias("part"),
        "label",
        F.col("confidence").alias("part_confidence"),
    )
    redundant = subsets.join(sub_rules, ["part", "label"]).filter(
        "part_confidence >= confidence"
    )
    return rules.join(
        redundant.select("tokens", "label").distinct(), ["tokens", "label"], "left_anti"
    )


def _build_inverted_index(rules: Sequence[MinedRule]) -> dict[str, list[tuple]]:
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    index = defaultdict(list)
    for rank, rule in enumerate(rules):
        index[min(rule.tokens, key=token_counts.get)].append(
            (rank, rule.tokens, rule.verdict)
        )
    return dict(index)


def _first_match(tokens: set[str], index: dict[str, list[tuple]]) -> tuple:
    matches = [
        entry
        for token in tokens
        for entry in index.get(token, ())
        if tokens.issuperset(entry[1])
    ]
    return min(matches)[1:] if matches else (None, None)
