"""Evaluate document quality against thresholds on length and on symbol, stop-word and line ratios.

The thresholds compile to a single projection of built-in expressions, so no shuffle or Python worker is needed.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.llm.columns import WORD_PATTERN, text_or_empty, unnest_row

_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣◦·]\s"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"
_REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las los no para por que se su un una y
    """.split())
COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maps each ratio to its (numerator, denominator) counts.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a count or ratio metric, applied to texts with at least ``from_words`` words."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


BASE_THRESHOLDS = (
    Threshold("n_words", at_least=10),
    Threshold("repeat_word_share", at_most=0.2),
)
THRESHOLDS = (
    Threshold("mean_word_length", at_least=2.5, at_most=15),
    Threshold("symbols_per_word", at_most=0.3),
    Threshold("stop_word_share", at_least=0.02, from_words=50),
    Threshold("capital_share", at_most=0.4),
    Threshold("dup_line_share", at_most=0.5),
    Threshold("bullet_line_share", at_most=0.9),
    Threshold("ellipsis_line_share", at_most=0.5, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``COUNT_METRICS``, ``RATIO_METRICS``, ``base_failed``, ``failed_rules`` and ``kept`` for each ``text``.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a five-word window that occurs more than once.
    ``failed_rules`` lists the out-of-range metrics, including those in ``BASE_THRESHOLDS``.

    Null text is treated as empty: counts are 0, ratios are null, and it fails the length rule. Texts are never
    truncated, and thresholds are inclusive. All rows are returned, including duplicates, and empty input gives
    empty output. Existing columns with the output names are overwritten and all others are preserved.
    """
    if unknown := {rule.measure for rule in thresholds} - {
        *COUNT_METRICS,
        *RATIO_METRICS,
    }:
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")
    result = _let(
        _compute_counts(text_or_empty(), stop_words),
        lambda counts: _evaluate_thresholds(counts, thresholds),
    )
    evaluated = docs.select(F.struct("*").alias("row"), F.inline_outer(F.array(result)))
    return unnest_row(evaluated, *evaluated.columns[1:])


def _evaluate_thresholds(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    metrics = {name: counts[name] for name in COUNT_METRICS}
    metrics |= {
        name: F.try_divide(counts[num], counts[denom])
        for name, (num, denom) in RATIO_METRICS.items()
    }

    def find_violations(rules: Sequence[Threshold]) -> Column:
        names = [
            F.when(
                (
                    (metrics[rule.measure] < rule.at_least)
                    | (metrics[rule.measure] > rule.at_most)
                )
                & (counts["n_words"] >= rule.from_words),
                rule.measure,
            )
            for rule in rules
        ]
        return F.array_compact(F.array(*names))

    failed = find_violations([*BASE_THRESHOLDS, *thresholds])
    result = {
        "base_failed": F.size(find_violations(BASE_THRESHOLDS)) > 0,
        "failed_rules": failed,
        "kept": F.size(failed) == 0,
    }
    return _named_struct(metrics | result)


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*sorted(stop_words)))
            ),
            "n_repeat_words": _let(_word_windows(words), _words_in_repeated_windows),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
            ),
        }
        return _named_struct(
            {name: value.cast("bigint") for name, value in counts.items()}
        )

    parts = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    return _let(
        _named_struct(parts),
        lambda parsed: build_counts(parsed["words"], parsed["lines"]),
    )


def _word_windows(words: Column) -> Column:
    """Build sliding word windows. Indexing each word is several times faster than slicing each window."""

    def build_window(first_word: Column, start: Column) -> Column:
        return F.concat_ws(
            " ",
            first_word,
            *(F.get(words, start + offset) for offset in range(1, _REPEAT_WINDOW)),
        )

    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))),
        build_window,
    )


def _words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash-based check runs first.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(_REPEAT_WINDOW)),
        )

    sorted_windows = F.sort_array(
        F.transform(
            windows,
            lambda window, start: _named_struct({"window": window, "start": start}),
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        _let(_let(sorted_windows, find_duplicate_starts), count_covered_words)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per use and array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
