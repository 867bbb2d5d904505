"""Trace reversals and repostings back to their original documents.

The traversal uses pointer jumping. Each pointer holds the document number ``target`` reached after ``depth``
hops and the document ``via`` from which the last hop was taken. ``arrived`` is true once the target is the root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.functions.money import total
from finclose.operators.joins import skew_aware_join
from finclose.sources.workspace import materialize

_INITIAL_POINTER_EXPRS = (
    "doc_no",
    "doc_no AS via",
    "corrects_doc_no AS target",
    "1L AS depth",
    "false AS arrived",
)


def correction_chains(journal: DataFrame) -> DataFrame:
    """Return each correction with its root document, its depth, and its chain's posting count and net amount.

    A document that references an unknown document is its own root. One whose references lead into a cycle
    has no root and is returned with nulls. Only corrected documents are resolved iteratively;
    all corrections are then resolved with a single join.
    """
    postings = journal.select("doc_no", "corrects_doc_no", "amount_lc")
    corrections = materialize(postings.filter("corrects_doc_no IS NOT NULL").distinct())
    targets = materialize(_correction_targets(postings, corrections))
    unresolved = corrections.selectExpr(*_INITIAL_POINTER_EXPRS, "amount_lc")
    resolved = materialize(
        _advance_pointers(unresolved, _resolve_chains(targets), how="left").drop(
            "via", "arrived"
        )
    )
    originals = targets.filter("found AND corrects_doc_no IS NULL").selectExpr(
        "doc_no AS target", "amount_lc"
    )
    chain_totals = (
        originals.union(
            resolved.select("target", "amount_lc").filter("target IS NOT NULL")
        )
        .groupBy("target")
        .agg(
            F.count("*").alias("chain_postings"), total("amount_lc").alias("chain_net")
        )
    )
    return skew_aware_join(
        resolved, chain_totals, "target", spread_by="doc_no", how="left"
    ).selectExpr(
        "doc_no",
        "target AS root_doc_no",
        "int(depth) AS depth",
        "chain_postings",
        "chain_net",
    )


def _correction_targets(postings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each referenced document number, with that document's own reference and amount if it is ``found``."""
    # Materializing the join's input and output lets Spark split partitions skewed by a heavily duplicated document.
    referenced = materialize(
        corrections.selectExpr("corrects_doc_no AS doc_no").distinct()
    )
    matched = (
        materialize(postings.join(referenced, "doc_no", "left_semi"))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return referenced.join(matched, "doc_no", "left")


def _resolve_chains(targets: DataFrame) -> DataFrame:
    """Resolve each correction target to its root, excluding targets that lead into a cycle.

    Each iteration extends a document's pointer by that of its target, doubling the distance covered, so a
    chain of n hops takes about log2(n) joins. If an iteration resolves nothing, only paths into cycles remain.
    """
    # An original is its own root. A missing document has depth -1, so the document referencing it becomes the root.
    terminals = targets.filter("corrects_doc_no IS NULL").selectExpr(
        "doc_no",
        "doc_no AS via",
        "if(found, doc_no, NULL) AS target",
        "if(found, 0L, -1L) AS depth",
        "true AS arrived",
    )
    pointers = terminals.union(
        targets.filter("corrects_doc_no IS NOT NULL").selectExpr(
            *_INITIAL_POINTER_EXPRS
        )
    )
    prev_pending_count = None
    while (pending_count := pointers.filter("NOT arrived").count()) not in (
        0,
        prev_pending_count,
    ):
        pointers = materialize(
            pointers.filter("arrived").union(
                _advance_pointers(pointers.filter("NOT arrived"), pointers)
            )
        )
        prev_pending_count = pending_count
    return pointers.filter("arrived")


def _advance_pointers(
    df: DataFrame, pointers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Advance each row's pointer by following the pointer of its target."""
    next_hops = pointers.selectExpr(
        "doc_no AS target",
        "via AS next_via",
        "target AS next_target",
        "depth AS next_depth",
        "arrived AS at_root",
    )
    updates = {
        "via": F.col("next_via"),
        "target": F.when(
            F.col("next_depth").isNotNull(), F.coalesce("next_target", "via")
        ),
        "depth": F.col("depth") + F.col("next_depth"),
        "arrived": F.col("at_root"),
    }
    return (
        skew_aware_join(df, next_hops, "target", spread_by="doc_no", how=how)
        .withColumns(updates)
        .select(*df.columns)
    )
