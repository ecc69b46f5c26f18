"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, by descending count. Each text is
assigned the language with the nearest profile by out-of-place distance: the sum of rank differences over
the text's n-grams, with the maximum penalty for n-grams missing from the language profile.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitome.llm.arrays import iter_batch_slices, concat_ranges, find_run_starts
from civitome.llm.columns import with_computed
from civitome.operators.skew import lookup_join
from civitome.plans.scratch import stage
from civitome.plans.shipping import ship_package

UNDETERMINED = "und"

# Each n-gram is encoded by bit-packing its code points into one integer, so distinct n-grams never collide.
_CODE_POINT_BITS = 21
_WORD_SEPARATOR = ord(" ")
_LETTER_CODE_POINT_LIMIT = 0x34000
_CHARS_AT_ONCE = 1 << 19
_MAX_PROFILE_ROWS = 4_000_000


def train_profiles(
    labelled_df: DataFrame,
    *,
    profile_size: int = 400,
    texts_per_language: int = 1000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Train a profile per language, returned as a storable table of ``lang``, ``gram`` and zero-based ``rank``.

    Each language is trained on at most ``texts_per_language`` distinct texts, selected by smallest hash,
    so duplicates count once and row order does not matter. Rows with a null label, null text or no letters
    are skipped. Ties in count are broken by n-gram. Other columns are ignored.
    """
    ship_package(labelled_df.sparkSession)
    texts_df = labelled_df.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    valid_df = texts_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.withColumn("draw", F.xxhash64("text"))
    sample_keys_df = stage(
        _sample_per_language(hashed_df, texts_per_language), "training-texts"
    )
    sample_df = (
        lookup_join(hashed_df, sample_keys_df, ["lang", "draw"], "left_semi")
        .select("lang", "text")
        .distinct()
    )

    counts_df = sample_df.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    row_num = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    )
    ranked_df = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", row_num)
    )
    return ranked_df.filter(F.col("place") <= profile_size).selectExpr(
        "lang", "gram", "place - 1 AS rank"
    )


def identify_language(
    df: DataFrame, profiles_df: DataFrame, *, text_col: str = "text"
) -> DataFrame:
    """Predict the language of each row, adding or replacing the ``lang_pred`` and ``score`` columns.

    Predictions use the full text and no other columns. The score is ``1 - distance / max_distance``.
    Ties are broken by language name. Texts that are null or have no letters get ``und`` and a score of 0,
    as do all texts if there are no profiles. Duplicate rows get the same result, and empty input returns
    no rows. The profiles are broadcast, so more than four million profile rows raises ``ValueError``.
    """
    spark = df.sparkSession
    ship_package(spark)
    profiles_df = stage(profiles_df.select("lang", "gram", "rank"), "language-profiles")
    if profiles_df.count() > _MAX_PROFILE_ROWS:
        raise ValueError(f"the profiles have more than {_MAX_PROFILE_ROWS} rows")
    model = spark.sparkContext.broadcast(_Profiles.of(profiles_df.toArrow()))

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            model.value.nearest(_decode_text(text))
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    return with_computed(
        df,
        predict_language(text_col),
        lambda pred: {"lang_pred": pred["lang"], "score": pred["score"]},
    )


@dataclass(frozen=True)
class _Profiles:
    """An inverted index mapping each n-gram to the languages that contain it and its rank in each profile."""

    languages: list[str]
    grams: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, table: pa.Table) -> "_Profiles":
        labels, grams, ranks = (
            column.to_numpy() for column in table.sort_by("gram").columns
        )
        languages, language_ids = np.unique(labels, return_inverse=True)
        starts = find_run_starts(grams)
        offsets = np.append(starts, len(grams))
        return cls(
            languages.tolist(),
            grams[starts],
            offsets,
            language_ids,
            ranks,
            int(ranks.max(initial=0)) + 1,
        )

    def nearest(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        grams, counts = _count_ngrams(text)
        # Sorting a single packed key is much faster than a stable sort by count, and gives the same order.
        profile = grams[
            np.sort(np.arange(len(grams)) - (counts << 32))[: self.size] & 0xFFFFFFFF
        ]
        indices = self.grams.searchsorted(profile)
        text_ranks = np.flatnonzero(self.grams.take(indices, mode="clip") == profile)
        starts = self.offsets[indices[text_ranks]]
        n_postings = self.offsets[indices[text_ranks] + 1] - starts
        postings = concat_ranges(starts, n_postings)
        match_scores = self.size - np.abs(
            self.ranks[postings] - text_ranks.repeat(n_postings)
        )
        language_scores = np.bincount(
            self.owners[postings], match_scores, len(self.languages)
        )
        best_idx = language_scores.argmax()
        return self.languages[best_idx], float(language_scores[best_idx]) / (
            self.size * len(profile)
        )


def _sample_per_language(hashed_df: DataFrame, sample_size: int) -> DataFrame:
    """Select up to ``sample_size`` of the smallest distinct text hashes for each language.

    A hash threshold prefilters to about twice the sample size, so no task has to sort an entire language.
    """
    keys_df = stage(hashed_df.select("lang", "draw").distinct(), "text-draws")
    with_counts_df = lookup_join(
        keys_df, stage(keys_df.groupBy("lang").count(), "language-sizes"), ["lang"]
    )
    filtered_df = with_counts_df.filter(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("count") <= 2 * sample_size + 100
    )
    row_num = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        filtered_df.withColumn("place", row_num)
        .filter(F.col("place") <= sample_size)
        .select("lang", "draw")
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], language))
                .cast(pa.large_binary())
            )
            for row_slice in iter_batch_slices(texts):
                grams, counts = _count_ngrams(
                    " ".join(map(_decode_text, texts[row_slice]))
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "n": counts,
                    }
                )


def _decode_text(value: pa.Scalar) -> str:
    return (value.as_py() or b"").decode(errors="replace")


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of a text and their counts, with each word padded by separators."""
    padded = f" {text}  "
    grams, counts = _count_window_ngrams(padded[: _CHARS_AT_ONCE + 2])
    for start in range(_CHARS_AT_ONCE, len(padded) - 2, _CHARS_AT_ONCE):
        window_grams, window_counts = _count_window_ngrams(
            padded[start : start + _CHARS_AT_ONCE + 2]
        )
        grams, inverse = np.unique(
            np.concatenate([grams, window_grams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, window_counts])).astype(
            np.int64
        )
    return grams, counts


def _count_window_ngrams(window: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters of the window."""
    codes = _build_case_fold_table().take(
        np.frombuffer(window.encode("utf-32-le"), "<u4"), mode="clip"
    )
    in_word = codes != _WORD_SEPARATOR
    bigrams = codes[:-2] << _CODE_POINT_BITS | codes[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | codes[2:]
    # N-grams between or across words are masked to 0, which sorts first and is dropped.
    masked_grams = [
        [0],
        codes[:-2] * in_word[:-2],
        bigrams * (in_word[:-2] | in_word[1:-1]),
        trigrams * in_word[1:-1],
    ]
    grams = np.concatenate(masked_grams)
    grams.sort()
    starts = find_run_starts(grams)[1:]
    return grams[starts], np.append(starts[1:], len(grams)) - starts


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a separator."""
    table = np.full(_LETTER_CODE_POINT_LIMIT + 1, _WORD_SEPARATOR, np.int64)
    for code_point in range(_LETTER_CODE_POINT_LIMIT):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table
