"""Tests that the Jaccard similarity join finds exactly the same clusters as brute-force comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from finclose.llm import queries
from finclose.llm.components import connected_components
from finclose.llm.count_tree import CountTree, Points
from finclose.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from finclose.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_tuples,
)


def shingles(text: str | None, width: int = 5) -> set:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    shingle_sets: list[set], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    pairs = (
        (a, b) for a, b in combinations(range(len(shingle_sets)), 2) if shingle_sets[a]
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force_clusters(
    texts: list, threshold_pct: int = 75, width: int = 5
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids = reference_connected_components(
        range(len(shingle_sets)), brute_force_similar_pairs(shingle_sets, threshold_pct)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in component_ids.items()
    ]


def make_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by repeatedly substituting, inserting and deleting words, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    boilerplate = random_words(-1, 30)
    texts = [
        random_words(i, rng.choice([8, 40, 150]), 12) + boilerplate * (i % 2)
        for i in range(12)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            start = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[start : start + rng.randrange(3)] = random_words(
                rng.randrange(40), rng.randrange(4)
            )
        texts.append(words)
    return rng.sample([" ".join(words) for words in texts], count)


@pytest.mark.parametrize(
    ("percent", "width", "tile"), [(75, 5, 512), (75, 5, 8), (50, 2, 32)]
)
def test_clusters_match_brute_force(spark, percent, width, tile):
    texts = EDGE_CASE_TEXTS * 2 + make_near_duplicates(tile, 400)
    clusters = cluster_near_duplicates(
        documents(spark, texts), percent / 100, width, tile, shard_bytes=8000
    )
    assert_same_rows(
        collect_tuples(clusters), brute_force_clusters(texts, percent, width)
    )


def test_pairs_and_neighbour_counts_match_brute_force(spark):
    texts = EDGE_CASE_TEXTS * 2 + make_near_duplicates(3, 300)
    shingle_sets = list(map(shingles, texts))
    edges = brute_force_similar_pairs(shingle_sets)
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    members, pairs = find_similar_pairs(
        documents(spark, texts), tile=8, shard_bytes=8000
    )
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    assert_same_rows(
        collect_tuples(members),
        [
            (i, len(shingle_set), canonical_ids[i], degrees[i])
            for i, shingle_set in enumerate(shingle_sets)
        ],
    )
    canonical_edges = [
        (a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert_same_rows(
        collect_tuples(pairs),
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in canonical_edges
        ],
    )
    assert all(df.collect() == [] for df in find_similar_pairs(documents(spark, [])))


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    short = random_words(1, 8)
    medium = random_words(2, 104)
    long = random_words(3, 60_000)
    texts = [
        short,
        short[:7],
        medium,
        medium[:78],
        long,
        long[:30_000] + random_words(4, 30_000),
        ["New"] + long[1:],
    ]
    clusters = cluster_near_duplicates(
        documents(spark, [" ".join(words) for words in texts])
    ).orderBy("doc_id")
    assert [row.component_id for row in clusters.collect()] == [0, 0, 2, 3, 4, 5, 4]


def test_large_star_cluster_excludes_documents_below_threshold(
    spark, without_broadcasts
):
    hub_words = random_words(0, 84)
    texts = [
        hub_words + random_words(i, 20 if i % 10 else 27) for i in range(1, 1200)
    ] + [hub_words]
    texts = [" ".join(words) for words in texts] + ["the very same text"] * 1100
    clusters = dict(
        collect_tuples(
            cluster_near_duplicates(documents(spark, texts), tile=128).drop(
                "n_shingles"
            )
        )
    )
    assert clusters == {
        i: 1200 if i >= 1200 else i if i % 10 == 9 and i < 1199 else 0
        for i in range(len(texts))
    }


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, ["a b", "a b", "z", "A  B", "a b", None], [5, 5, 5, 9, None, -1]
        )
    )
    assert_same_rows(
        collect_tuples(cluster_near_duplicates(docs)),
        [(5, 1, 5), (9, 1, 5), (None, 1, None), (-1, 0, -1)],
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduped.select("doc_id", "row")),
        [(5, "mine"), (None, "mine"), (-1, "mine")],
    )
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_rows_sharing_an_id_deduplicate_to_the_text_used_for_clustering(spark):
    rows = (
        [(1, f"text {i}") for i in range(300)]
        + [(2, "TEXT 0"), (3, "text 7")]
        + [(None, "text 0")] * 300
    )
    ids, texts = zip(*rows, strict=True)
    docs = documents(spark, texts, ids)
    clusters = cluster_near_duplicates(docs, shard_bytes=4000)
    assert_same_rows(
        collect_tuples(clusters),
        [(1, 1, 1), (2, 1, 1), (3, 1, 3)] + [(None, 1, None)] * 300,
    )
    deduped = drop_near_duplicates(docs)
    assert "row_number(), 1, Partial" in get_executed_plan(deduped)
    assert_same_rows(
        collect_tuples(deduped),
        [(1, "text 0"), (3, "text 7")] + [(None, "text 0")] * 300,
    )


def test_job_matches_reference_sql(spark, sample_books):
    job = queries.near_duplicate_documents
    assert_matches_sql(job, job(spark, sample_books), sample_books)


def test_count_tree_returns_exactly_the_pairs_within_bound():
    rng = np.random.default_rng(1)
    counts = rng.poisson(rng.choice([0.5, 3], (300, 1)), (300, 6)) + [1, 0, 0, 0, 0, 0]
    sizes = counts.sum(axis=1)
    points = Points(
        rng.integers(3, size=300), rng.integers(40, size=300), sizes, sizes, counts
    )
    actual = [
        pair
        for pairs in CountTree(points).search(points, Fraction(3, 4))
        for pair in zip(*pairs, strict=True)
    ]
    candidate_pairs = (
        (a, b)
        for a, b in product(range(300), repeat=2)
        if points.cell[a] == points.cell[b]
        and points.component[a] != points.component[b]
    )
    expected = [
        (a, b)
        for a, b in candidate_pairs
        if 7 * np.minimum(counts[a], counts[b]).sum() >= 3 * sizes[[a, b]].sum()
    ]
    assert expected and sorted(actual) == expected


def test_connected_components_across_multiple_partitions(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-40, 40), 80)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (999, leaf) for leaf in range(500, 700)
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    result = connected_components(
        spark.createDataFrame(edges, "node long, parent long"),
        materialize,
        links_per_task=99,
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        collect_tuples(result),
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )
