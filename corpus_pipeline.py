"""Build a training sequence plan from raw documents: filter, deduplicate documents and substrings, mix and pack.

Each stage takes a session, the previous stage's output and the input directory. All stages except the last
return the ``documents`` columns and drop any extra columns, regardless of name. Every stage processes full
texts of any length and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.llm.jaccard_join import drop_near_duplicates
from finclose.llm.language_id import fit_language_model, filter_known_languages
from finclose.llm.mixing import mix_sources, plan_mix
from finclose.llm.packing import split_into_pieces, pack_pieces
from finclose.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS, read_corpus_table
from finclose.llm.spreading import stored_steps
from finclose.llm.substring_dedup import remove_repeated_passages
from finclose.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop those with no confident match or no letters.

    Classification uses only the text, so a document with no label or id is kept if its language is known, and
    duplicate rows get the same result. Null texts, empty texts and ties between two languages are dropped. If no
    document is labelled, the result is empty. Scoring is leave-one-out: each text is scored against the other
    texts, so a label found only on that text and its duplicates is not enough to keep it.
    """
    return filter_known_languages(
        docs.select(*DOCUMENT_COLUMNS), fit_language_model(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Rows that share an id are reduced to one. Null texts, empty texts and rows with no id are kept unclustered.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose all their words.

    Null and empty texts are kept. Rows that share an id are not deduplicated against each other. Null ids sort last.
    """
    deduped = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, emitting a document at most twice. Copies keep the original id.

    A null source is treated as a separate source. Null and empty texts have size 0, and duplicate rows all count.
    """
    return mix_sources(docs, plan_mix(docs, SOURCE_WEIGHTS, MIX_BUDGET)).select(
        *DOCUMENT_COLUMNS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates and rows with no id, into pieces and pack them into training sequences.

    A null or empty text produces a single piece containing only the end token.
    """
    return pack_pieces(split_into_pieces(docs, with_ids=False)).placements


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with stored_steps(spark) as materializer:
        for stage in upstream_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
