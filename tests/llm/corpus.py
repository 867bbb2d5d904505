"""Builders for small synthetic corpora, and reference implementations for computing expected results."""

import os
import random
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "X",
    "İ É",
    "a\u00a0b\u2003c\x1cd",
    "\x00",
    "12 345",
    "😀 " * 9,
]
# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "shard",
    "digest",
    "node",
    "size",
    "score",
    "N_WORDS",
    "kept",
    "copy",
    "_salt",
    "a.b",
    "c`d",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, num_words: int, vocab_size: int = 10**9) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Iterable | None = None,
    **extra_columns: Sequence,
) -> DataFrame:
    """Build a documents DataFrame with optional extra string columns. IDs start at 0 unless ``ids`` is given."""
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids or range(len(texts)), pa.int64()), **columns})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def whole_text_encoder(
    name: str = "word_bpe_49k.json",
) -> Callable[[str | None], list[int]]:
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(name)
        )
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
