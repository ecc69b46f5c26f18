"""Quality rules: per-document signals and per-host boilerplate line detection.

Uses only built-in Spark expressions. Line counting shuffles hashes rather than text, and only documents
that may contain boilerplate are shuffled for rewriting.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.llm.columns import let, row_key, with_computed, with_sparse_annotations
from civitome.llm.text import (
    WORD_PATTERN,
    split_lines,
    null_to_empty,
    remove_lines,
    split_words,
)
from civitome.operators.skew import lookup_join
from civitome.plans.scratch import stage

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than ``line_share`` of its host's documents.
    That limit is clamped between ``line_floor`` and ``line_ceiling`` documents.
    """

    line_share: float = 0.01
    line_floor: int = 5
    line_ceiling: int = 200
    min_words: int = 10
    max_repeat_percent: int = 20
    min_left_percent: int = 20


def apply_quality_rules(
    docs_df: DataFrame,
    limits: QualityLimits = QualityLimits(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Remove boilerplate lines and add quality signals and flags, keeping every row of ``docs_df``.

    Adds the following columns, overwriting any with the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
      line) and ``n_repeat_words`` (words covered by repeated 5-grams), all computed on the original text.
    - ``base_failed``: the document has too few words or too much repetition.
    - ``n_boilerplate_lines`` and ``n_boilerplate_words``: the number of lines and words removed.
    - ``depleted``: boilerplate removal left too few words, or too small a fraction of the original.
    - ``kept``: neither ``base_failed`` nor ``depleted`` is true.

    Lines are compared after normalising case, whitespace and numbers. A host's documents are counted by
    distinct text, so duplicate documents or rows do not turn a page into boilerplate, and all get the
    same result. A null host is treated as a separate host and a null id as a regular id. Null text stays
    null and, like empty text, has no words and fails. Empty input produces empty output.
    """
    key = row_key(id_col, host_col, text_col)
    line_hashes_df = stage(
        _hashed_lines(docs_df, key, text_col, host_col), "line-hashes"
    )
    boilerplate_df = stage(
        _find_boilerplate_lines(line_hashes_df, limits), "boilerplate"
    )
    removals_df = (
        lookup_join(line_hashes_df, boilerplate_df, ["host", "line_hash"], "left_semi")
        .groupBy("row")
        .agg(F.collect_set(F.struct("line_no", "n_words")).alias("lines"))
    )

    def remove_boilerplate(annotation: Column) -> dict[str, Column]:
        n_words = F.aggregate(
            annotation["lines"]["n_words"], F.lit(0), lambda acc, x: acc + x
        )
        return {
            text_col: remove_lines(F.col(text_col), annotation["lines"]["line_no"]),
            "n_boilerplate_lines": F.coalesce(
                F.array_size(annotation["lines"]), F.lit(0)
            ).cast("bigint"),
            "n_boilerplate_words": F.coalesce(n_words, F.lit(0)).cast("bigint"),
        }

    def add_signals(df: DataFrame) -> DataFrame:
        return with_computed(
            df,
            text_signals(F.col(text_col)),
            lambda signals: {name: signals[name] for name in SIGNALS},
        )

    return with_sparse_annotations(
        docs_df, key, removals_df, remove_boilerplate, prepare=add_signals
    ).withColumns(_build_quality_flags(limits))


def text_signals(text: Column) -> Column:
    """Compute the ``SIGNALS`` of a text as a struct of bigints. All are 0 for null text."""
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def compute_signals(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(null_to_empty(text), F.lit(_SYMBOL_PATTERN)),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_window_words(words),
        )
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in zip(SIGNALS, values))
        )

    return let(split_words(text), compute_signals)


def _count_repeated_window_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, skipping the sort when distinct hashes rule out any repeats."""
    n_ngrams = F.size(words) - (_WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        strides = F.transform(
            repeat_starts,
            lambda start, index: F.least(
                F.get(repeat_starts, index + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(strides, F.lit(0), lambda acc, stride: acc + stride)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_repeat_starts), count_covered_words)
        )
    )


def _hashed_lines(
    docs_df: DataFrame, key: Column, text_col: str, host_col: str
) -> DataFrame:
    keyed_df = docs_df.select(
        key.alias("row"),
        F.xxhash64(host_col).alias("host"),
        F.col(text_col).alias("text"),
    )
    lines_df = keyed_df.select(
        "row", "host", F.posexplode(split_lines("text")).alias("line_no", "line")
    )
    normalised_words = split_words(F.regexp_replace(F.lower("line"), "[0-9]+", "0"))
    line_hashes_df = with_computed(
        lines_df,
        normalised_words,
        lambda words: {"line_hash": F.xxhash64(words), "n_words": F.size(words)},
    )
    return line_hashes_df.drop("line").filter("n_words > 0")


def _find_boilerplate_lines(
    line_hashes_df: DataFrame, limits: QualityLimits
) -> DataFrame:
    n_documents = F.count_distinct("row.content")
    host_counts_df = stage(
        line_hashes_df.groupBy("host").agg(n_documents.alias("host_documents")), "hosts"
    )
    line_counts_df = line_hashes_df.groupBy("host", "line_hash").agg(
        n_documents.alias("n_documents")
    )
    frequent_df = stage(
        line_counts_df.filter(F.col("n_documents") > limits.line_floor),
        "frequent-lines",
    )
    limit = F.least(
        F.col("host_documents") * limits.line_share, F.lit(limits.line_ceiling)
    )
    return (
        lookup_join(frequent_df, host_counts_df, ["host"])
        .filter(F.col("n_documents") > limit)
        .select("host", "line_hash")
    )


def _build_quality_flags(limits: QualityLimits) -> dict[str, Column]:
    n_words = F.col("n_words")
    n_removed = F.col("n_boilerplate_words")
    n_remaining = n_words - n_removed
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_remaining < limits.min_words)
        | (100 * n_remaining < limits.min_left_percent * n_words)
    )
    return {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
