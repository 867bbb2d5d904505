"""Parallel FP-growth for association rules that predict a basket's label from its tokens.

Frequent tokens are ranked, and each basket is encoded as a path of ranks. A token's conditional pattern base
contains its aggregated prefix paths. One task mines it for the patterns in which that token is the least frequent.

Enumerating every frequent pattern, as Spark's built-in FP-growth does, takes 2^n steps for a frequent basket of n
tokens. However, a token that does not uniquely exclude any negative example can be dropped from a pattern and all
its extensions without lowering confidence. Such branches are pruned, which preserves every rule with higher
confidence than all its sub-rules.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.llm.arrays import segment_ids

_RULE_SCHEMA = "tokens array<string>, label string, confidence double, support double"


def mine_association_rules(
    baskets: DataFrame, labels: Sequence[str], min_support: float, min_confidence: float
) -> DataFrame:
    """Mine rules (sorted ``tokens``, ``label``, ``confidence``, ``support``) from rows of ``tokens`` and ``label``.

    The result includes every rule that meets both thresholds and has higher confidence than all its sub-rules, and
    may also include redundant rules. Tokens must be unique within a basket. ``baskets`` is scanned three times.
    """
    total = max(baskets.count(), 1)
    token_stats = (
        baskets.select(F.explode("tokens").alias("token"), "label")
        .groupBy("token", "label")
        .count()
    )
    token_stats = token_stats.groupBy("token").agg(
        F.sum("count").alias("seen"), (F.max("count") / total).alias("support")
    )
    frequent = sorted(
        token_stats.filter(F.col("support") >= min_support).collect(),
        key=lambda row: (-row.seen, row.token),
    )
    ranked_tokens = baskets.sparkSession.sparkContext.broadcast(
        [row.token for row in frequent]
    )

    @F.arrow_udf("array<int>")
    def encode_paths(token_lists: pa.Array) -> pa.Array:
        ranks = {token: rank for rank, token in enumerate(ranked_tokens.value)}
        paths = [
            sorted(ranks[token] for token in tokens if token in ranks)
            for tokens in token_lists.to_pylist()
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    def is_frequent(count: int) -> bool:
        return count > 0 and count / total >= min_support

    def mine_base(base: pa.Table) -> pa.Table:
        root = base["rank"][0].as_py()
        token_masks = np.zeros((root, len(base)), bool)
        token_masks[
            pc.list_flatten(base["path"]).to_numpy(),
            segment_ids(pc.list_value_length(base["path"]).to_numpy()),
        ] = True
        rules = []
        for label in labels:
            has_label = pc.equal(base["label"], label).to_numpy()
            for pattern, n_positive, n_matched in _mine_patterns(
                token_masks, base["count"].to_numpy(), has_label, is_frequent
            ):
                if n_positive / n_matched >= min_confidence:
                    tokens = sorted(
                        ranked_tokens.value[rank] for rank in (root, *pattern)
                    )
                    rules.append(
                        (tokens, label, n_positive / n_matched, n_positive / total)
                    )
        fields = {
            "tokens": pa.list_(pa.string()),
            "label": "string",
            "confidence": "double",
            "support": "double",
        }
        return pa.Table.from_struct_array(pa.array(rules, pa.struct(fields)))

    paths = (
        baskets.select(encode_paths("tokens").alias("path"), "label")
        .groupBy("path", "label")
        .count()
    )
    exploded = paths.select("*", F.posexplode("path").alias("depth", "rank"))
    bases = exploded.withColumn("path", F.slice("path", 1, F.col("depth"))).groupBy(
        "rank", "path", "label"
    )
    return (
        bases.agg(F.sum("count").alias("count"))
        .groupBy("rank")
        .applyInArrow(mine_base, _RULE_SCHEMA)
    )


def _mine_patterns(
    token_masks: np.ndarray,
    counts: np.ndarray,
    has_label: np.ndarray,
    is_frequent: Callable[[int], bool],
) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """Yield each pattern in a conditional base with its positive and total matching basket counts.

    ``token_masks`` marks the paths that contain each token. For each token in a pattern, ``exclusions`` holds
    the negative examples that lack only that token.
    """

    def grow(
        pattern: tuple,
        positives: np.ndarray,
        negatives: np.ndarray,
        exclusions: list,
        tokens: Sequence[int],
    ):
        n_positive = int(counts[positives].sum())
        yield pattern, n_positive, n_positive + int(counts[negatives].sum())
        candidates = []
        for token in tokens if len(negatives) else ():
            has_token = token_masks[token]
            still_matches = has_token[negatives]
            if still_matches.all() or not is_frequent(
                counts[next_positives := positives[has_token[positives]]].sum()
            ):
                continue
            next_exclusions = [paths[has_token[paths]] for paths in exclusions]
            if all(map(len, next_exclusions)):
                yield from grow(
                    (*pattern, token),
                    next_positives,
                    negatives[still_matches],
                    [*next_exclusions, negatives[~still_matches]],
                    candidates,
                )
                candidates.append(token)

    if is_frequent(counts[has_label].sum()):
        yield from grow(
            (),
            np.flatnonzero(has_label),
            np.flatnonzero(~has_label),
            [],
            range(len(token_masks)),
        )
