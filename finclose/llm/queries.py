"""Corpus jobs. Each applies one operator with its configured settings to a full table in the input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.llm.embedding_dedup import find_near_duplicate_vectors
from finclose.llm.html_extraction import extract_main_text
from finclose.llm.jaccard_join import cluster_near_duplicates
from finclose.llm.language_id import fit_language_model, identify_languages
from finclose.llm.mixing import mix_sources, plan_mix
from finclose.llm.packing import split_into_pieces, pack_pieces
from finclose.llm.quality_rules import COUNT_METRICS, apply_quality_rules
from finclose.llm.substring_dedup import remove_repeated_passages
from finclose.llm.token_counts import count_tokens
from finclose.llm.url_filters import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    match_listed_rules,
    mine_url_rules,
)

CONTEXT_TOKENS = 2048
FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
URL_LIST = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from an input directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag documents in the 20% test split. A null ID yields null, which excludes the row from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length."""
    counts = count_tokens(read_corpus_table(spark, input_dir))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, input_dir))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus_table(spark, input_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. Accuracy can be measured on the ``held_out`` rows."""
    docs = read_corpus_table(spark, input_dir).withColumn("held_out", is_held_out())
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, input_dir, "embeddings")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, input_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packing_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        split_into_pieces(read_corpus_table(spark, input_dir), with_ids=False)
    ).placements


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's count metrics, whether it passes the quality rules, and any rules it fails."""
    evaluated = apply_quality_rules(
        read_corpus_table(spark, input_dir).select("doc_id", "text")
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *COUNT_METRICS, "base_failed", "kept", failed_rules
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page. Pages matching ``URL_LIST`` are training data for the rules that classify the rest."""
    pages = read_corpus_table(spark, input_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_LIST, mine_url_rules(match_listed_rules(pages, URL_LIST))
    )
    mined_rule = F.array_join("mined_rule", " ").alias("mined_rule")
    return classified.select("page_id", "host", "path", "rule", "verdict", mined_rule)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus_table(spark, input_dir)
    mixed = mix_sources(
        docs, plan_mix(docs, SOURCE_WEIGHTS, MIX_BUDGET), keep_unused=True
    )
    last_copies = mixed.filter("copy IS NULL OR copy = copies - 1")
    sampled_words = (F.coalesce(F.col("copy") + 1, F.lit(0)) * F.col("size")).alias(
        "taken"
    )
    return last_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )
