"""Mix sources to target weights, by repeating and thinning out their documents. Only built-in expressions run.

The words of each source are added up, and its target divided by them is its repetition rate. Each document
is emitted as often as the rate's whole part says, and once more with a probability equal to its fraction.
That draw is a hash of the document's id, so a task that is run again emits the same rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.llm.columns import (
    nest_row,
    text_or_empty,
    unnest_row,
    deterministic_uniform,
    word_count,
)
from finclose.operators.joins import skew_aware_join
from finclose.operators.sliced_window import SlicedWindow, nulls_last, row_number
from finclose.sources.workspace import materialize, scratch_tables

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 2.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """One row for each ``source``, null included: ``source_size``, ``weight``, ``target``, ``rate`` and ``seed``.

    Sizes are numbers of words in ``text``, 0 for null. ``weights`` maps sources to weights, 0 for one not named,
    or is a list that is repeated over the sources in code point order, null last. The sources share ``budget``
    times the size of all. No target is above ``max_rate`` times its source's size; the excess goes to the others.

    A few long documents can throw a small source far off its target, so each source gets the one of ``seeds``
    whose draw comes nearest. No rows give no rows.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget, max_rate) < 0 or not seeds:
        raise ValueError(
            "a mix needs weights and a seed, and no weight, budget or rate below 0"
        )
    with scratch_tables(docs.sparkSession) as store:
        sizes = store(
            docs.select(
                "source",
                *(value.alias(name) for name, value in _sampling_columns().items())
            )
        )
        sources = store(
            sizes.groupBy("source", "source_key").agg(
                F.sum("size").alias("source_size")
            )
        )
        sources = store(_with_weights(sources, weights))
        sources = sources.withColumn("target", _target_size(sources, budget, max_rate))
        rate = F.when(
            F.col("source_size") > 0,
            F.least(F.col("target") / F.col("source_size"), F.lit(max_rate)),
        )
        sources = store(sources.withColumn("rate", F.coalesce(rate, F.lit(0.0))))

        def miss(seed: int) -> Column:
            taken = F.sum(F.col("size") * _sample_copy_count(F.lit(seed)))
            return F.struct(
                F.abs(taken - F.col("target")).alias("miss"), F.lit(seed).alias("seed")
            )

        drawn = skew_aware_join(
            sizes.drop("source"), sources, "source_key", "identity"
        ).groupBy(*sources.columns)
        return materialize(
            drawn.agg(F.array_min(F.array(*map(miss, seeds)))["seed"].alias("seed"))
        )


def mix_sources(
    docs: DataFrame, plan: DataFrame, keep_unused: bool = False
) -> DataFrame:
    """Emit each row as often as a plan says, with ``size``, ``source_size``, ``target``, ``copies`` and ``copy``.

    A row's ``copies`` are numbered from 0. With ``keep_unused``, a row that the mix does not take is returned
    once, with a null ``copy``. A text is taken whole however long it is, and a null or empty one is drawn like
    any other. Repeated rows each count and share their draw, a row without a ``doc_id`` draws by its text, and
    a source that the plan lacks is not taken. Columns of the five names are replaced and all others kept.
    """
    planned = skew_aware_join(
        nest_row(docs, **_sampling_columns()), plan, "source_key", "identity", "left"
    )
    drawn = planned.withColumn(
        "copies", F.coalesce(_sample_copy_count(F.col("seed")).cast("int"), F.lit(0))
    )
    emit = F.posexplode_outer if keep_unused else F.posexplode
    emitted = drawn.select(
        "*", emit(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy", "filler")
    )
    return unnest_row(emitted, "size", "source_size", "target", "copies", "copy")


def _sampling_columns() -> dict[str, Column]:
    """``source_key`` is never null, so that the null source joins like any other."""
    return {
        "source_key": F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        ),
        "identity": F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")),
        "size": word_count(text_or_empty()),
    }


def _sample_copy_count(seed: Column) -> Column:
    whole = F.floor("rate")
    return whole + (
        deterministic_uniform(seed.cast("bigint"), F.col("identity"))
        < F.col("rate") - whole
    ).cast("bigint")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
    ranked = SlicedWindow(sources, [], nulls_last("source")).apply(rank=row_number())
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return ranked.withColumn("weight", weight).drop("rank")


def _target_size(sources: DataFrame, budget: float, max_rate: float) -> Column:
    """Raise the words per unit of weight until no further source reaches its limit. Only sums leave the cluster."""
    limit = F.col("source_size") * float(max_rate)
    weight = F.col("weight")
    level, full_before = 0.0, -math.inf
    while True:
        is_full = limit < weight * level
        size, full_size, open_weight, full_count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_full, weight).cast("decimal(38, 18)")),
            F.count_if(is_full),
        ).first()
        if full_count <= full_before or not open_weight:
            return F.least(limit, weight * level)
        level = (budget * size - max_rate * full_size) / float(open_weight)
        full_before = full_count
