"""Detect hot keys and salt skewed joins to avoid straggler tasks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.plans.scratch import stage

HOT_KEY_ROWS_SETTING = "spark.civitome.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_ROWS_SETTING = "spark.civitome.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Maximum number of hot keys inlined in a query plan as literals; beyond this, a lookup table is used.
_MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 50

# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 16


@dataclass(frozen=True)
class KeyProfile:
    """Join or grouping key columns, with the sampled row count of each hot key, indexed by hash.

    ``hot`` holds the most frequent keys. If there are too many to list, ``overflow`` is a table of all hot keys.
    """

    columns: tuple[str, ...]
    hot: Mapping[int, int]
    overflow: DataFrame | None = None

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is listed in ``hot``. Null is treated as a regular value."""
        return F.expr(self._is_hot)

    @property
    def lists_all_hot(self) -> bool:
        """Whether ``hot`` contains every detected hot key."""
        return self.overflow is None

    def with_salts(self, total_salts: int, *dfs: DataFrame) -> list[DataFrame]:
        """Add ``_salts``, the key's salt count, to each DataFrame. Hot keys split ``total_salts`` by frequency."""
        if self.lists_all_hot:
            salts_per_sample = total_salts / sum(self.hot.values())
            map_entries = ", ".join(
                f"{key}L, {math.ceil(count * salts_per_sample)}"
                for key, count in self.hot.items()
            )
            num_salts = F.expr(
                f"if({self._is_hot}, map({map_entries})[{self._hash}], 1)"
            )
            return [df.withColumn("_salts", num_salts) for df in dfs]

        salts_per_sample = total_salts / self.overflow.agg(F.sum("count")).first()[0]
        num_salts = (
            F.ceil(F.col("count") * salts_per_sample).cast("int").alias("_salts")
        )
        # Fewer than ``total_salts`` keys can get more than one salt, which bounds the broadcast size.
        salts_df = F.broadcast(
            self.overflow.select(F.col("key_hash").alias("_hash"), num_salts).filter(
                "_salts > 1"
            )
        )
        return [
            df.join(salts_df, F.expr(f"_hash = {self._hash}"), "left")
            .drop("_hash")
            .fillna({"_salts": 1})
            for df in dfs
        ]

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(f'`{name}`' for name in self.columns)})"

    @property
    def _is_hot(self) -> str:
        return (
            f"{self._hash} IN ({', '.join(f'{key}L' for key in self.hot)})"
            if self.hot
            else "false"
        )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow table is within the broadcast row limit. Runs a count, so materialise it first."""
    return df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def profile_key(df: DataFrame, *key_cols: str) -> KeyProfile:
    """Estimate which keys are hot by sampling the key columns in a single scan.

    The estimate only affects partitioning. Misclassifying a key never changes the results,
    so ``df`` may be a cheaper table with a similar key distribution.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    min_samples = min(threshold, _SAMPLES_PER_HOT_KEY)
    sample_df = df.select(F.xxhash64(*key_cols).alias("key_hash")).sample(
        min_samples / threshold, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("key_hash").count().filter(f"count >= {min_samples}")
    )
    top_counts = dict(hot_keys_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS))
    return KeyProfile(
        key_cols,
        top_counts,
        stage(hot_keys_df, "hot-keys") if len(top_counts) == _MAX_HOT_KEYS else None,
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: KeyProfile,
    how: str = "inner",
    spread_by: str = "*",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys to distribute them across all shuffle partitions.

    Rows are salted by a hash of the ``spread_by`` column, or of all columns. Only the lookup rows of
    hot keys are replicated, 16 times per shuffle partition in total. The join keys must have the
    same types on both sides. Spark can still auto-broadcast a small lookup table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if not join_key.hot:
        return df.join(lookup_df, list(join_key.columns), how)
    df, lookup_df = join_key.with_salts(
        _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), df, lookup_df
    )
    # Hashing the source partition ID distributes even identical rows. Both it and the row are stable on task retry.
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(hash(spark_partition_id(), {spread_by}), _salts)")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_key.columns, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
    spread_by: str = "*",
) -> DataFrame:
    """Join ``df`` to a narrow, materialised lookup: broadcast it if small enough, otherwise use a salted join."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key_cols), how)
    return salted_join(df, lookup_df, profile_key(df, *key_cols), how, spread_by)
