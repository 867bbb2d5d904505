"""Compression-based language identification: pick the language whose context tree encodes a text in the fewest bits."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.llm.arrays import factorize, run_offsets
from finclose.llm.columns import (
    nest_row,
    text_or_empty,
    unnest_row,
    deterministic_uniform,
)
from finclose.llm.context_tree import (
    MAX_ORDER,
    TreeLevel,
    code_lengths,
    iter_ngrams,
    build_tree,
    subtract_counts,
)
from finclose.sources.workspace import scratch_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_LEAVES = 8_000_000
_LETTER_PATTERN = r"\p{L}"
_BITS_PER_RAW_BYTE = 8.0
_NGRAM_SCHEMA = "lang string, gram long, seen long"


@dataclass(frozen=True)
class LanguageModel:
    """The languages in code point order, with their context trees and priors (negative log probabilities, in bits).

    ``learned`` holds, for each language, the sorted hashes of its training texts and their occurrence counts.
    """

    languages: list[str]
    trees: list[list[TreeLevel]]
    learned: list[tuple[np.ndarray, np.ndarray]]
    prior_bits: list[float]
    order: int


def fit_language_model(
    labelled: DataFrame, order: int = 4, bytes_per_language: int = 8 * 2**20
) -> LanguageModel:
    """Train one context tree per ``lang`` by counting contexts of up to ``order`` bytes in ``text``.

    A language with more text than ``bytes_per_language`` is trained on a hash-based sample of whole texts of about
    that size. The model is broadcast, so more than ``MAX_LANGUAGES`` languages or ``MAX_LEAVES`` distinct n-grams
    raise ``ValueError``. The model also stores a hash of each sampled text, so that training texts can later be
    scored without their own counts.

    Rows with a null language or no letters are ignored, and duplicate rows are each counted. With no usable
    training data, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    texts = labelled.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    texts = texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    sample_key = deterministic_uniform(F.col("text"))
    # Always include the text with the lowest sample key, so that every language is represented.
    fraction = F.greatest(
        bytes_per_language / F.sum(F.octet_length("text")), F.min(sample_key)
    )
    lang_stats = sorted(
        texts.groupBy("lang")
        .agg(F.count("*").alias("texts"), fraction.alias("share"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_stats:
        return LanguageModel([], [], [], [], order)

    fraction_by_lang = F.create_map(
        *(F.lit(value) for row in lang_stats for value in (row.lang, row.share))
    )
    with scratch_tables(labelled.sparkSession) as store:
        sample = store(texts.filter(sample_key <= fraction_by_lang[F.col("lang")]))
        partial_counts = sample.mapInArrow(partial(_count_ngrams, order), _NGRAM_SCHEMA)
        leaves = store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
        )
        if leaves.count() > MAX_LEAVES:
            raise ValueError(
                f"the model has over {MAX_LEAVES} grams; lower order or bytes_per_language"
            )
        leaves = leaves.toArrow()
        hash_counts = (
            sample.groupBy("lang", F.xxhash64("text").alias("hash")).count().toArrow()
        )
    trees = [
        _build_tree_from_leaves(leaves.filter(pc.field("lang") == row.lang), order)
        for row in lang_stats
    ]
    train_hash_counts = [
        _extract_hash_counts(hash_counts.filter(pc.field("lang") == row.lang))
        for row in lang_stats
    ]
    text_count = sum(row.texts for row in lang_stats)
    prior_bits = [math.log2(text_count / row.texts) for row in lang_stats]
    return LanguageModel(
        [row.lang for row in lang_stats], trees, train_hash_counts, prior_bits, order
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed only from the full ``text``.

    The score is the posterior probability of the predicted language among the model's languages, with ties broken
    by code point order. A text that is null or has no letters gets ``und``, score 0 and null bits, as does every
    text if the model has no languages. All rows are returned, including duplicates, and empty input produces empty
    output. Existing columns with these three names are overwritten and all others are preserved.

    To avoid leakage, training texts are scored leave-one-out: the counts of the text and its duplicates are
    subtracted from any tree trained on it. A language trained on a single text is thus never predicted for it.
    """
    # Broadcast plain tuples, because the value is deserialized without this package available.
    trees = docs.sparkSession.sparkContext.broadcast(
        [[tuple(level) for level in tree] for tree in model.trees]
    )
    train_hash_counts = docs.sparkSession.sparkContext.broadcast(model.learned)
    languages = model.languages
    prior_bits = model.prior_bits
    order = model.order

    @F.arrow_udf("lang string, score double, bits double")
    def predict(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        bits = _text_code_lengths(texts, trees.value, order)
        hashes = hashes.to_numpy()
        for lang_idx, (train_hashes, counts) in enumerate(train_hash_counts.value):
            positions = train_hashes.searchsorted(hashes)
            for position in np.unique(
                positions[train_hashes.take(positions, mode="clip") == hashes]
            ):
                rows = np.flatnonzero(hashes == train_hashes[position])
                text = texts.take(rows[:1])
                bits[rows, lang_idx] = _leave_one_out_bits(
                    text, counts[position], trees.value[lang_idx], order
                )
        is_unknown = np.isinf(bits).all(axis=1)
        bits[is_unknown] = 0
        total_bits = bits + prior_bits
        best_idx = total_bits.argmin(axis=1)
        score = 1 / np.exp2(total_bits.min(axis=1, keepdims=True) - total_bits).sum(
            axis=1
        )
        fields = [
            pa.array(languages).take(best_idx),
            score,
            bits[np.arange(len(texts)), best_idx],
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang", "score", "bits"], mask=pa.array(is_unknown)
        )

    # Declared non-deterministic only so that a filter on the result does not make Spark score every text twice.
    udf_result = predict.asNondeterministic()(
        text_or_empty(), F.xxhash64(text_or_empty())
    )
    prediction = udf_result if languages else F.lit(None).cast(predict.returnType)
    scored = nest_row(
        docs,
        best=prediction,
        has_letter=text_or_empty().rlike(_LETTER_PATTERN),
        size=F.octet_length(text_or_empty()),
    )
    valid_prediction = F.when(F.col("has_letter"), F.col("best"))
    output_columns = {
        "lang_pred": F.coalesce(valid_prediction["lang"], F.lit(UNDETERMINED)),
        "score": F.coalesce(valid_prediction["score"], F.lit(0.0)),
        "bits_per_byte": F.try_divide(valid_prediction["bits"], "size"),
    }
    return unnest_row(scored.withColumns(output_columns), *output_columns)


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = _BITS_PER_RAW_BYTE,
) -> DataFrame:
    """Keep rows whose text is confidently identified as one of the model's languages, with columns unchanged.

    A text is dropped if its language is undetermined, if its score is below ``min_score``, or if even the best tree
    needs more than ``max_bits_per_byte`` to encode it. The default limit drops texts the tree cannot compress at all.
    """
    scored = identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), model
    )
    is_known = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return scored.filter(is_known).select("document.*")


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch.filter(pc.equal(batch["lang"], lang))
            for _, ngrams in iter_ngrams(texts["text"], order):
                codes, first_indices = factorize(ngrams)
                counts = {
                    "lang": pa.repeat(lang, len(first_indices)),
                    "gram": ngrams[first_indices],
                    "seen": np.bincount(codes),
                }
                yield pa.record_batch(counts)


def _build_tree_from_leaves(leaves: pa.Table, order: int) -> list[TreeLevel]:
    return build_tree(leaves["gram"].to_numpy(), leaves["seen"].to_numpy(), order)


def _extract_hash_counts(hash_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hash_counts = hash_counts.sort_by("hash")
    return hash_counts["hash"].to_numpy(), hash_counts["count"].to_numpy()


def _leave_one_out_bits(
    text: pa.Array, occurrences: int, tree: list[TreeLevel], order: int
) -> float:
    """Return a text's code length with its own counts removed from the tree, or infinity if no counts remain."""
    ngrams, counts = np.hstack(
        [
            np.unique(ngrams, return_counts=True)
            for _, ngrams in iter_ngrams(text, order)
        ]
    )
    reduced_tree = subtract_counts(tree, ngrams, counts * occurrences)
    return (
        (code_lengths(reduced_tree, ngrams) * counts).sum()
        if reduced_tree
        else math.inf
    )


def _text_code_lengths(
    texts: pa.Array, trees: list[list[TreeLevel]], order: int
) -> np.ndarray:
    """Return the code length of each text under each tree. Each distinct n-gram is looked up once per tree."""
    bits = np.zeros((len(texts), len(trees)))
    for text_indices, ngrams in iter_ngrams(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        starts = run_offsets(text_indices)[:-1]
        for lang_idx, tree in enumerate(trees):
            bits[text_indices[starts], lang_idx] += np.add.reduceat(
                code_lengths(tree, distinct)[codes], starts
            )
    return bits
