"""Count tokens in texts of any length by encoding overlapping chunks and merging the results.

A tokenizer needs over a hundred bytes of memory per character, so large texts are split into chunks that are
encoded in separate tasks. Tokens near a chunk edge can be wrong, so adjacent chunks overlap and are merged at a
boundary inside the overlap that is provably stable:

- Both encodings start a pre-token there. The tokenizer splits text into pre-tokens (``units``) from left to
  right and never merges across them, so tokens after such a boundary do not depend on the text before it.
- It is at least a quarter of the overlap from both edges, and both encodings have the same tokens at the same
  offsets for two full pre-tokens on either side. The left chunk has the preceding context and the right chunk
  has the following context, so neither edge has affected the boundary.

If an overlap has no stable boundary, for example inside a very long word, the text is retried with a wider
overlap. In the worst case it is encoded as a single chunk.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.llm.arrays import run_offsets, slice_by_text_bytes
from finclose.llm.columns import text_or_empty
from finclose.llm.spreading import stored_steps
from finclose.llm.vocabulary import EncodedText, Vocabulary
from finclose.operators.joins import skew_aware_join
from finclose.session import get_shuffle_partitions
from finclose.sources.workspace import Materializer, materialize

_BOUNDARY_MATCH_UNITS = 2
_OVERLAP_GROWTH_FACTOR = 8
_MIN_OVERLAP = 64
_SLICE_BYTES = 4 * 2**20
_DOC_SIZE_SCHEMA = "doc_id long, n_bytes long, digest string, n_tokens long"
_CHUNK_SCHEMA = "digest string, chunk long, text string"
_ENCODED_CHUNK_SCHEMA = "digest string, chunk long, n_tokens long, head map<string, long>, tail map<string, long>"


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for every row of ``doc_id`` and ``text``.

    Counts match encoding each text in full, without added special tokens. A text of up to ``chunk_chars`` code
    points is a single chunk. Null text is treated as empty and has no tokens. Duplicate rows and rows with a
    null ID are preserved, other columns are ignored, and empty input gives empty output.
    """
    if not _MIN_OVERLAP <= overlap_chars <= chunk_chars // 2:
        raise ValueError(
            f"the overlap must be from {_MIN_OVERLAP} characters to half a chunk"
        )
    vocabulary = Vocabulary(docs.sparkSession, vocabulary_path)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    is_long = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)
    texts = texts.withColumns(
        {
            "n_bytes": F.octet_length("text").cast("bigint"),
            "digest": F.when(is_long, F.sha2("text", 256)),
        }
    )
    doc_sizes = materialize(
        texts.mapInArrow(partial(_count_single_chunks, vocabulary), _DOC_SIZE_SCHEMA)
    )
    with stored_steps(docs.sparkSession) as store:
        long_texts = texts.filter(is_long).select("digest", "text")
        chunked_counts = materialize(
            _count_chunked_texts(
                long_texts, vocabulary, chunk_chars, overlap_chars, store
            )
        )
    return skew_aware_join(
        doc_sizes, chunked_counts, "digest", "doc_id", "left"
    ).select(
        "doc_id",
        "n_bytes",
        F.coalesce("spliced_tokens", "n_tokens").alias("n_tokens"),
        F.coalesce("n_chunks", F.lit(1)).alias("n_chunks"),
    )


def _count_chunked_texts(
    texts: DataFrame,
    vocabulary: Vocabulary,
    size: int,
    overlap: int,
    store: Materializer,
) -> DataFrame:
    """Return one row of counts per distinct text. Chunks are deduplicated before repartitioning."""
    results, pending = [], texts
    while True:
        chunks = pending.mapInArrow(
            partial(_split_into_chunks, size, overlap), _CHUNK_SCHEMA
        ).distinct()
        repartitioned = chunks.repartition(
            get_shuffle_partitions(texts.sparkSession), "digest", "chunk"
        )
        counts = store(
            _merge_chunk_counts(
                repartitioned.mapInArrow(
                    partial(_encode_chunks, vocabulary, overlap), _ENCODED_CHUNK_SCHEMA
                )
            )
        )
        results.append(counts.filter("aligned").drop("aligned"))
        failed = counts.filter("NOT aligned").select("digest")
        if failed.isEmpty():
            return reduce(DataFrame.union, results)
        pending = texts.join(store(failed), "digest", "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
        size = max(size, 4 * overlap)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts, subtracting the excess on each side of every overlap's first shared boundary."""
    null_map = F.lit(None).cast("map<string, bigint>")
    chunk_edges = F.array(
        F.struct(
            F.col("chunk").alias("seam"), "n_tokens", "head", null_map.alias("tail")
        ),
        F.struct(
            (F.col("chunk") + 1).alias("seam"),
            F.lit(None).alias("n_tokens"),
            null_map.alias("head"),
            "tail",
        ),
    )
    overlaps = (
        chunks.select("digest", F.inline(chunk_edges))
        .groupBy("digest", "seam")
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("n_tokens", "head", "tail")
            )
        )
    )
    boundary = F.get(F.array_intersect(F.map_keys("head"), F.map_keys("tail")), 0)
    excess_tokens = F.try_element_at("head", boundary) + F.try_element_at(
        "tail", boundary
    )
    return overlaps.groupBy("digest").agg(
        (F.sum("n_tokens") - F.coalesce(F.sum(excess_tokens), F.lit(0))).alias(
            "spliced_tokens"
        ),
        F.count("n_tokens").alias("n_chunks"),
        (F.count(excess_tokens) == F.count("n_tokens") - 1).alias("aligned"),
    )


def _count_single_chunks(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, _SLICE_BYTES):
        short_texts = pc.if_else(batch["digest"].is_null(), batch["text"], "")
        counts = vocabulary.encoder().ids(short_texts).value_lengths().cast(pa.int64())
        yield batch.drop_columns("text").append_column("n_tokens", counts)


def _split_into_chunks(
    size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, _SLICE_BYTES):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "digest": row["digest"],
                    "chunk": chunk_index,
                    "text": row["text"][start : start + size],
                }
                for row in batch.to_pylist()
                for chunk_index, start in enumerate(
                    range(0, max(len(row["text"]) - overlap, 1), size - overlap)
                )
            ]
        )


def _encode_chunks(
    vocabulary: Vocabulary, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each chunk and map the boundaries in both overlaps to the number of tokens a merge would discard."""
    boundary_map_type = pa.map_(pa.string(), pa.int64())
    for batch in slice_by_text_bytes(batches, _SLICE_BYTES):
        counts, heads, tails = [], [], []
        for text in batch["text"].to_pylist():
            tokens = vocabulary.encoder().with_offsets(text)
            counts.append(len(tokens.ids))
            heads.append(list(_overlap_boundaries(tokens, 0, overlap)))
            tails.append(
                [
                    (key, counts[-1] - index)
                    for key, index in _overlap_boundaries(
                        tokens, len(text) - overlap, overlap
                    )
                ]
            )
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "chunk": batch["chunk"],
                "n_tokens": counts,
                "head": pa.array(heads, boundary_map_type),
                "tail": pa.array(tails, boundary_map_type),
            }
        )


def _overlap_boundaries(
    tokens: EncodedText, start: int, overlap: int
) -> Iterator[tuple[str, int]]:
    """Yield a context key and first token index for each pre-token that starts in the middle half of an overlap."""
    unit_starts = run_offsets(np.asarray(tokens.units))[:-1].tolist()

    def get_offset(token_index: int) -> int:
        return tokens.offsets[token_index][0] - start

    # Skip the outermost pre-tokens: they may be truncated, so they cannot confirm a boundary.
    start_unit = max(
        bisect_left(unit_starts, overlap // 4, key=get_offset),
        _BOUNDARY_MATCH_UNITS + 1,
    )
    end_unit = min(
        bisect_left(unit_starts, overlap - overlap // 4, key=get_offset),
        len(unit_starts) - _BOUNDARY_MATCH_UNITS,
    )
    for unit in range(start_unit, end_unit):
        context = unit_starts[
            unit - _BOUNDARY_MATCH_UNITS : unit + _BOUNDARY_MATCH_UNITS + 1
        ]
        yield f"{list(map(get_offset, context))}{tokens.ids[context[0] : context[-1]]}", unit_starts[
            unit
        ]
