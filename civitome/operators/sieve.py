"""Join wide rows to a large lookup table, using a Bloom filter to avoid shuffling unmatched rows.

The lookup keys are added to a size-bounded Bloom filter, which is broadcast as bitmap pages. Rows that the
filter rejects cannot match and skip the shuffle. False positives only increase the number of shuffled rows;
they never change the result. Only built-in Spark expressions are used.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.operators.skew import KeyProfile, fits_broadcast, profile_key, salted_join
from civitome.plans.scratch import stage

# The size of Spark's bitmaps.
_PAGE_BITS = 32_768
# Caps the filter at 32 MB. The false positive rate is 0.5% for up to 16 million keys, and 30% for 100 million.
_MAX_PAGES = 8192
_BITS_PER_KEY = 16
_NUM_HASHES = 3


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: KeyProfile,
    how: str = "inner",
    spread_by: str = "*",
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run ``salted_join`` on rows that pass the Bloom filter. Left and anti joins append the rest unshuffled.

    Both inputs are read more than once, so they should be materialised. Their join keys must have the same types.
    Put expensive transformations in ``preprocess``, which sees each row once, after the filter and before the shuffle.
    The lookup table is never broadcast, because its size on disk does not bound the in-memory size of its arrays.
    """
    candidates_df, unmatched_df = map(
        preprocess, split_by_bloom_filter(df, lookup_df, join_key.columns)
    )
    joined_df = salted_join(
        candidates_df, lookup_df.hint("merge"), join_key, how, spread_by
    )
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def wide_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
    spread_by: str = "*",
) -> DataFrame:
    """Join wide rows to a narrow, materialised lookup: broadcast it if small enough, otherwise use a Bloom filter."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key_cols), how)
    return bloom_filter_join(df, lookup_df, profile_key(df, *key_cols), how, spread_by)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against the materialised ``lookup_df``."""
    num_pages = min(lookup_df.count() * _BITS_PER_KEY // _PAGE_BITS + 1, _MAX_PAGES)
    page = F.pmod(F.xxhash64(*key_cols), num_pages)
    bit_positions = [
        F.pmod(F.xxhash64(F.lit(seed), *key_cols), _PAGE_BITS)
        for seed in range(_NUM_HASHES)
    ]
    bits_df = lookup_df.select(
        page.alias("_page"), F.explode(F.array(*bit_positions)).alias("place")
    )
    pages_df = F.broadcast(
        stage(
            bits_df.groupBy("_page").agg(
                F.bitmap_construct_agg("place").alias("_bits")
            ),
            "sieve",
        )
    )
    might_contain = reduce(
        and_, map(_is_bit_set, bit_positions), page == F.col("_page")
    )
    return df.join(pages_df, might_contain, "left_semi"), df.join(
        pages_df, might_contain, "left_anti"
    )


def _is_bit_set(place: Column) -> Column:
    byte = F.substring("_bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))
    return (
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    )
