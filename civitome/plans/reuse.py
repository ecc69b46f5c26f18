"""Caching and checkpointing strategies for reusing an intermediate DataFrame across reports."""

from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from enum import StrEnum
from functools import reduce
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.plans.concurrent import run_concurrently
from civitome.plans.scratch import checkpoints_in
from civitome.plans.settings import session_settings

# Unless this is set, Spark skips a lazy checkpoint whose first consumer is itself a checkpoint.
_CHECKPOINT_ANCESTORS_SETTING = "spark.checkpoint.checkpointAllMarkedAncestors"

# Without this, a small cached aggregate keeps all its shuffle partitions, and every consumer has to scan them.
_COALESCE_CACHED_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class ReuseMode(StrEnum):
    """Persistence strategy for a shared DataFrame. The mode affects performance, never results."""

    NONE = "none"
    """Recompute the DataFrame for each consumer."""

    CACHE = "cache"
    """Cache on the executors at first use. Lost partitions are recomputed."""

    CHECKPOINT = "checkpoint"
    """Checkpoint eagerly to reliable storage, truncating lineage."""

    CHECKPOINT_LAZY = "checkpoint_lazy"
    """Like ``CHECKPOINT``, but deferred until first use."""


class ReuseScope:
    """Context manager that applies a reuse mode to DataFrames and unpersists what it cached on exit.

    Checkpoints are written to ``checkpoint_dir``, which defaults to the session's ``spark.checkpoint.dir``.
    Use ``deliver`` to materialise results that are needed after the block::

        with ReuseScope(spark, "cache") as scope:
            states_df = scope.share(aggregate_by_state(cities_df))
            largest_df = scope.deliver(states_df.orderBy(F.desc("area")).limit(5))
    """

    def __init__(
        self,
        spark: SparkSession,
        mode: ReuseMode | str,
        checkpoint_dir: str | None = None,
    ):
        self.mode = ReuseMode(mode)
        self._spark = spark
        self._checkpoint_dir = checkpoint_dir
        self._cleanup = ExitStack()

    def share(self, df: DataFrame) -> DataFrame:
        """Apply the reuse mode and return the DataFrame that consumers should read instead of ``df``."""
        if self.mode is ReuseMode.NONE:
            return df
        if self.mode is ReuseMode.CACHE:
            # If the caller already cached the DataFrame, the caller is responsible for unpersisting it.
            if df.storageLevel == StorageLevel.NONE:
                with session_settings(self._spark, _COALESCE_CACHED_PARTITIONS_CONF):
                    self._cleanup.callback(df.cache().unpersist)
            return df
        return df.checkpoint(eager=self.mode is ReuseMode.CHECKPOINT)

    def deliver(self, result_df: DataFrame) -> DataFrame:
        """Checkpoint a result while the shared DataFrames are still available, preserving row order."""
        return result_df.checkpoint()

    def deliver_each(
        self, names: Iterable[str], build: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        """Checkpoint the result of ``build`` for each name.

        The first runs alone because it populates the cache or triggers the lazy checkpoint. The rest
        then run concurrently.
        """
        names = list(names)
        first_result = {name: self.deliver(build(name)) for name in names[:1]}
        return first_result | run_concurrently(
            self._spark, names[1:], lambda name: self.deliver(build(name))
        )

    def __enter__(self) -> Self:
        self._cleanup.enter_context(checkpoints_in(self._spark, self._checkpoint_dir))
        sc = self._spark.sparkContext
        previous_value = sc.getLocalProperty(_CHECKPOINT_ANCESTORS_SETTING)
        self._cleanup.callback(
            sc.setLocalProperty, _CHECKPOINT_ANCESTORS_SETTING, previous_value
        )
        sc.setLocalProperty(_CHECKPOINT_ANCESTORS_SETTING, "true")
        return self

    def __exit__(self, *_) -> None:
        self._cleanup.close()


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name in a leading ``label_col`` column."""
    labelled_dfs = (
        df.select(F.lit(str(name)).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
