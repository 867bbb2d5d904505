"""Deduplicate passages across documents using sharded Aho-Corasick automata.

1. A global aggregation of word windows finds duplicates and the first document containing each window. Windows
   are compared by a 64-bit fingerprint within buckets assigned by a second hash, so a window's collision
   probability is below 1 in 10**13 regardless of corpus size.
2. Each shard merges its duplicate windows into phrases and compiles them into automata. An automaton
   therefore contains only phrases that occur in its shard, and does not grow with the corpus.
3. Every document is streamed through its shard's automata, which locate all occurrences of the phrases.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finclose.llm.arrays import factorize, run_offsets, splitmix64
from finclose.llm.census import aggregate_across_shards
from finclose.llm.columns import nest_row, text_or_empty, unnest_row
from finclose.llm.words import Words, window_hashes, window_starts

Span = tuple[int, int]

_WINDOWS_PER_PHRASE = 512
_WORDS_PER_AUTOMATON = 250_000
_BITS_PER_LETTER = 5
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, shard_bytes: int | None = None
) -> DataFrame:
    """Remove from each ``text`` the words covered by a window that also occurs under a smaller ``doc_id``.

    Words are delimited by ASCII whitespace and compared without normalization. Windows are matched against the
    original input, and the remaining words keep their spacing. Every row is returned with the new text, the
    original ``n_words``, ``n_removed`` and ``removed_spans`` (word index ranges). Existing columns with these names
    are overwritten and all others are preserved. ``shard_bytes`` controls task size and does not affect the result.

    Texts that are null, empty or shorter than a window are unchanged, and long texts are searched in full.
    Duplicates within a document, or between rows with the same ID, are kept. Null IDs are ordered last.
    Empty input gives empty output.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    texts = nest_row(docs, doc_id=F.col("doc_id").cast("bigint"), text=text_or_empty())
    # Replace the nested text with a not-null flag, keeping the field to preserve column order.
    texts = texts.withColumn(
        "row", F.col("row").withField("text", F.col("row.text").isNotNull())
    )
    # Rows materialized during the aggregation are read back with every field nullable.
    texts = texts.withColumn(
        "row", F.col("row").cast(texts.schema["row"].dataType.toNullable())
    )
    schema = StructType([texts.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    deduplicated = aggregate_across_shards(
        texts,
        partial(_WindowShard, window_words),
        np.uint64,
        np.minimum,
        schema,
        shard_bytes,
    )
    deduplicated = deduplicated.withColumn(
        "text", F.when(F.col("row.text"), F.col("text"))
    )
    return unnest_row(deduplicated, "text", "n_words", "n_removed", "removed_spans")


class _WindowShard:
    """One shard's word windows. Reports the first document containing each window to the global aggregation."""

    def __init__(self, width: int, docs: pa.Table):
        self._width, self._docs = width, docs
        self._doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self._words = Words(docs["text"])
        self._starts, window_counts = window_starts(self._words.counts, width)
        self._holders = np.repeat(self._doc_ids, window_counts)

        word_hashes = self._words.hashes()
        fingerprints = window_hashes(word_hashes, width)[self._starts]
        self._numbers, self._firsts = factorize(fingerprints)
        self.routes = window_hashes(splitmix64(~word_hashes), width)[
            self._starts[self._firsts]
        ]
        self.keys = fingerprints[self._firsts]
        self.values = self._holders[self._firsts]

    def finish(self, first_doc_ids: np.ndarray) -> pa.Table:
        spans = [
            _merge_spans(matches)
            for matches in self._locate(*self._phrases(first_doc_ids))
        ]
        return pa.table(
            {
                "row": self._docs["row"],
                "text": pa.array(
                    map(_remove_spans, self._docs["text"].to_pylist(), spans),
                    pa.string(),
                ),
                "n_words": self._words.counts,
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "removed_spans": pa.array(spans, _SPANS_TYPE),
            }
        )

    def _phrases(
        self, first_doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word offset, length and first document ID for one occurrence of each duplicate phrase.

        Adjacent windows are merged only if they always occur together in this shard. Every occurrence of a
        duplicate window therefore lies within an occurrence of its full phrase.
        """
        window_ids = self._numbers
        first_indices = self._firsts
        prev_ids = np.where(
            np.diff(self._starts, prepend=-2) == 1, np.roll(window_ids, 1), -2
        )
        prev_ids[np.isin(self._starts, self._words.bounds)] = -2
        adjacent_counts = np.bincount(
            window_ids[prev_ids == window_ids - 1], minlength=len(first_indices)
        )
        occurrences = np.bincount(window_ids)
        extends_phrase = (adjacent_counts == occurrences) & (
            adjacent_counts == np.roll(occurrences, 1)
        )
        extends_phrase &= first_doc_ids == np.roll(first_doc_ids, 1)
        extends_phrase[::_WINDOWS_PER_PHRASE] = False

        start_ids = np.flatnonzero(~extends_phrase)
        lengths = np.diff(start_ids, append=len(first_indices)) + self._width - 1
        is_duplicate = np.zeros(len(first_indices), bool)
        is_duplicate[window_ids[self._holders > first_doc_ids[window_ids]]] = True
        start_ids, lengths = (
            start_ids[is_duplicate[start_ids]],
            lengths[is_duplicate[start_ids]],
        )
        return self._starts[first_indices[start_ids]], lengths, first_doc_ids[start_ids]

    def _locate(
        self, starts: np.ndarray, lengths: np.ndarray, first_doc_ids: np.ndarray
    ) -> list[list[Span]]:
        """Return each document's word spans for phrases that also occur in an earlier document."""
        encoded, code_width = _encode_words(self._words)
        documents = [
            encoded[start * code_width : end * code_width]
            for start, end in pairwise(self._words.bounds.tolist())
        ]
        matches = [[] for _ in documents]
        for automaton in _build_automata(
            encoded, code_width, starts, lengths, first_doc_ids
        ):
            for doc_id, document, spans in zip(
                self._doc_ids.tolist(), documents, matches, strict=True
            ):
                for last_char_index, (length, first_doc_id) in automaton.iter(document):
                    if first_doc_id < doc_id:
                        end = last_char_index // code_width + 1
                        spans.append((end - length, end))
        return matches


def _encode_words(words: Words) -> tuple[str, int]:
    """Encode word IDs as fixed-width character codes, and return the encoded text and the code width.

    The first character of a code uses a separate alphabet, so matches align with word boundaries. Matching is
    independent of spacing and word length, and dividing a character offset by the width gives the word index.
    """
    code_width = max(-(-len(words.distinct).bit_length() // _BITS_PER_LETTER), 1)
    digits = (
        words.ids[:, None] >> np.arange(code_width, dtype=np.int32) * _BITS_PER_LETTER
    ).astype(np.uint8)
    encoded = digits % 2**_BITS_PER_LETTER + ord("0")
    encoded[:, 0] += 2**_BITS_PER_LETTER
    return encoded.tobytes().decode("ascii"), code_width


def _build_automata(
    encoded: str,
    code_width: int,
    starts: np.ndarray,
    lengths: np.ndarray,
    first_doc_ids: np.ndarray,
) -> Iterator[ahocorasick.Automaton]:
    phrases = np.column_stack([starts, lengths, first_doc_ids])
    for batch_start, batch_end in pairwise(
        run_offsets(np.cumsum(lengths) // _WORDS_PER_AUTOMATON)
    ):
        automaton = ahocorasick.Automaton()
        for start, length, first_doc_id in phrases[batch_start:batch_end].tolist():
            automaton.add_word(
                encoded[start * code_width : (start + length) * code_width],
                (length, first_doc_id),
            )
        automaton.make_automaton()
        yield automaton


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: list[Span]) -> str:
    """Remove word spans with their trailing whitespace, and preceding whitespace if a span ends the text."""
    if not spans:
        return text
    data = text.encode()
    in_word = ~np.isin(
        np.frombuffer(data, np.uint8),
        np.frombuffer(b" \t\n\v\f\r", np.uint8),
        kind="sort",
    )
    word_offsets = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(data)
    )
    bounds = [0, *word_offsets[np.ravel(spans)].tolist(), len(data)]
    remaining = b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (remaining.rstrip() if bounds[-2] == len(data) else remaining).decode()
