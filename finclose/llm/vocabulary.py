"""Executor-side tokenizers loaded from vocabulary files: ``.json`` via tokenizers, ``.model`` via sentencepiece."""

import os
from collections.abc import Sequence
from itertools import pairwise, product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from finclose.llm.words import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_CACHED_WORDS = 2_000_000
_TEXTS_PER_CALL = 128


class EncodedText(NamedTuple):
    """Tokenizer output for a single text."""

    ids: Sequence[int]
    offsets: Sequence[tuple[int, int]]
    """The start and end offsets of each token, in code points."""
    units: Sequence[int]
    """The index of each token's unit, such as a word. The tokenizer never merges across units."""


class Vocabulary:
    """A vocabulary file, read on the driver and broadcast. Its size does not depend on the corpus."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load the vocabulary at ``path``, or the default vocabulary in ``TOKENIZER_DIR`` if no path is given."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{file.name} is neither a .json nor a .model vocabulary")
        self._kind = _JsonEncoder if file.suffix == ".json" else _SentencePieceEncoder
        self._shared = spark.sparkContext.broadcast({"file": file.read_bytes()})

    def encoder(self) -> "_JsonEncoder | _PieceEncoder":
        """Return this Python worker's encoder, cached on the broadcast value for reuse across tasks."""
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = self._kind(cache["file"])
        return cache["encoder"]


class _JsonEncoder:
    def __init__(self, file: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = self._drops_white_space()
        self._forget_words()

    def with_offsets(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return EncodedText(encoding.ids, encoding.offsets, encoding.word_ids)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token IDs. If whitespace is only a separator, each distinct word is encoded once."""
        if not self._word_by_word:
            return self._encode(texts)
        words = Words(texts)
        ids_by_word = self._ids_of_words(words.distinct).take(words.ids)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.bounds), ids_by_word.values
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if len(self._known_words) > _MAX_CACHED_WORDS:
            self._forget_words()
        matches = pc.index_in(self._known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        self._known_words = pa.concat_arrays(
            [self._known_words, words.take(cache_misses).cast(pa.string())]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode(words.take(cache_misses))]
        )
        return self._known_ids.take(cache_indices)

    def _forget_words(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for i in range(0, len(strings), _TEXTS_PER_CALL):
            batch = self._tokenizer.encode_batch_fast(
                strings[i : i + _TEXTS_PER_CALL], add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in batch], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _drops_white_space(self) -> bool:
        """Check that ASCII whitespace produces no tokens and that adjacent words are encoded independently."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(content.split() != [content] for content in added_tokens):
            return False

        def encode(text: str) -> list[int]:
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        sample_words = (
            "The",
            "é",
            "42",
            "?!",
            "'s",
            "語",
            "\N{COMBINING ACUTE ACCENT}",
        )
        return all(
            encode(f"{space}{first}{space}{second}{space}{space}")
            == encode(first) + encode(second)
            for first, second, space in product(
                sample_words, sample_words, " \t\n\v\f\r"
            )
        )


class _SentencePieceEncoder:
    def __init__(self, file: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = map(self._processor.id_to_piece, range(self._processor.vocab_size()))
        self._joinable = {
            first + second for piece in pieces for first, second in pairwise(piece)
        }

    def with_offsets(self, text: str) -> EncodedText:
        """Encode text, splitting units at character bigrams found in no piece. Supports scripts without spaces."""
        encoding = self._processor.encode(text, out_type="offset_mapping")
        boundary_bigrams = (
            previous[-1:] + piece[:1]
            for previous, piece in pairwise(["", *encoding["pieces"]])
        )
        is_unit_start = [bigram not in self._joinable for bigram in boundary_bigrams]
        return EncodedText(
            encoding["ids"], encoding["offsets"], np.cumsum(is_unit_start)
        )

    def ids(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            self._processor.encode(texts.to_pylist(), num_threads=1), _TOKEN_IDS_TYPE
        )
