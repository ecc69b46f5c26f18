"""Generate synthetic book records on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.functions.draws import random_below
from civitome.operators.ordered import with_running_totals
from civitome.operators.ranking import top_k_per_group
from civitome.operators.skew import profile_key
from civitome.schemas import HIGHEST_RATING, LOWEST_RATING, MAX_BOOK_AGE

DEFAULT_SEED = 42
DEFAULT_BASE_YEAR = 2024

WORD_LISTS = ["first_name", "last_name", "article", "adjective", "noun", "lang"]

# Lists up to this length become array literals in the plan. Longer ones are joined.
MAX_INLINE_WORDS = 500

_RECORDS_PER_TASK = 5_000_000


def generate(
    word_lists: DataFrame,
    count: int,
    seed: int = DEFAULT_SEED,
    base_year: int = DEFAULT_BASE_YEAR,
) -> DataFrame:
    """Generate exactly ``count`` book records, sampling words, ratings and years uniformly and independently.

    ``word_lists`` has the columns ``list_name``, ``word_no`` and ``word``; a word that is listed
    twice is twice as likely. Each record depends only on its row ID and the seed, so the output is
    deterministic across consumers, partitionings and retries.
    """
    if count < 0:
        raise ValueError(f"cannot generate {count} records")
    spark = word_lists.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, count // _RECORDS_PER_TASK
    )
    df = _with_random_words(
        spark.range(0, count, numPartitions=n_partitions), word_lists, seed
    )

    def random_int(max_value: int, salt: str) -> Column:
        # The value is never null; coalesce marks the column as non-nullable in the schema.
        return F.coalesce(random_below(max_value + 1, "id", seed, salt), F.lit(0))

    return df.select(
        F.concat_ws(" ", "first_name", "last_name").alias("name"),
        F.concat_ws(" ", "article", "adjective", "noun").alias("title"),
        (LOWEST_RATING + random_int(HIGHEST_RATING - LOWEST_RATING, "rating")).alias(
            "rating"
        ),
        (base_year - random_int(MAX_BOOK_AGE, "year")).alias("year"),
        F.concat_ws("", "lang").alias("lang"),
    )


def _with_random_words(df: DataFrame, word_lists: DataFrame, seed: int) -> DataFrame:
    """Add one random word from each list, in a column named after the list."""
    required_lists = word_lists.filter(F.col("list_name").isin(WORD_LISTS))
    first_entries = top_k_per_group(
        required_lists, ["list_name"], ["word_no"], MAX_INLINE_WORDS + 1
    ).collect()
    first_entries.sort(key=lambda entry: entry.position)
    inline_exprs = {}
    for name in WORD_LISTS:
        words = [entry.word for entry in first_entries if entry.list_name == name]
        if not words:
            raise ValueError(f"the word list {name} is empty")
        if len(words) <= MAX_INLINE_WORDS:
            inline_exprs[name] = F.get(
                F.lit(words), random_below(len(words), "id", seed, name)
            )
        else:
            df = _join_random_word(
                df, word_lists.filter(F.col("list_name") == name), name, seed
            )
    return df.withColumns(inline_exprs)


def _join_random_word(
    df: DataFrame, word_list: DataFrame, name: str, seed: int
) -> DataFrame:
    numbered_df = with_running_totals(
        word_list, profile_key(word_list, "list_name"), ["word_no"], words=F.lit(1)
    )
    lookup_df = numbered_df.selectExpr("words_so_far - 1 AS drawn", f"word AS {name}")
    keyed_df = df.withColumn("drawn", random_below(word_list.count(), "id", seed, name))
    return keyed_df.join(lookup_df, "drawn").drop("drawn")
