"""Hash-bucketed tables in which an update rewrites only the affected buckets."""

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.sources.storage import Storage, escape_glob
from civitome.sources.versioned import CHANGES, FULL, Version, VersionedTable

_BUCKET_DIR_PREFIX = "bucket="


class BucketedTable:
    """A versioned table, hash-partitioned by key, whose versions store only the changed buckets.

    Each bucket is read from the latest committed version that contains it, so writes are atomic.
    All buckets are rewritten after ``rewrite_every`` versions to bound the cost of file listing on read.
    """

    rewrite_every = 64

    def __init__(self, spark: SparkSession, table_dir: str, key: Collection[str]):
        self._spark = spark
        self._folder = str(table_dir).rstrip("/")
        self._key = key
        self._versions = VersionedTable(spark, self._folder)
        self._layouts = VersionedTable(spark, f"{self._folder}/layout")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._versions.exists()

    def create(self, df: DataFrame, n_buckets: int) -> None:
        """Create the table from ``df``. The number of buckets cannot be changed later."""
        if n_buckets < 1:
            raise ValueError("n_buckets must be 1 or more")
        if self.exists():
            raise FileExistsError(f"there is a table in {self._folder}")
        # The null struct preserves the schema even when there are no data files.
        layout_columns = [
            F.lit(n_buckets).alias("n_buckets"),
            F.lit(None).cast(df.schema).alias("row"),
        ]
        self._layouts.write(
            self._spark.range(1, numPartitions=1).select(*layout_columns)
        )
        self._write(df, FULL)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given buckets, or of all buckets by default."""
        latest_paths = {}
        for version in reversed(self._versions.since_full()):
            latest_paths |= self._bucket_paths(version)
        paths = [
            escape_glob(path)
            for bucket, path in latest_paths.items()
            if buckets is None or bucket in buckets
        ]
        empty_df = self._layout.select("row.*").limit(0)
        return (
            self._spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def update(
        self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets containing the keys in ``changes`` by applying ``merge`` to their rows.

        ``merge`` may update or insert rows with those keys, but must retain at least one row per existing key.
        """
        # Collects at most one row per bucket.
        affected_buckets = {
            bucket for (bucket,) in changes.select(self._bucket).distinct().collect()
        }
        if (
            len(affected_buckets) == self._n_buckets
            or len(self._versions.since_full()) >= self.rewrite_every
        ):
            self._write(merge(self.read()), FULL)
        else:
            self._write(merge(self.read(affected_buckets)), CHANGES)

    def in_last_write(self) -> Column:
        """Return a predicate matching rows whose bucket was written in the latest version."""
        return self._bucket.isin(
            list(self._bucket_paths(next(self._versions.history())))
        )

    @cached_property
    def _layout(self) -> DataFrame:
        return self._layouts.read()

    @cached_property
    def _n_buckets(self) -> int:
        return self._layout.select("n_buckets").first()[0]

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._key), self._n_buckets)

    def _bucket_paths(self, version: Version) -> dict[int, str]:
        version_dir = f"{self._folder}/{version.name}"
        names = (
            name
            for name in Storage(self._spark, version_dir).names()
            if name.startswith(_BUCKET_DIR_PREFIX)
        )
        return {
            int(name.removeprefix(_BUCKET_DIR_PREFIX)): f"{version_dir}/{name}"
            for name in names
        }

    def _write(self, df: DataFrame, label: str) -> None:
        # Rebalancing limits the number of files per bucket while still splitting a skewed bucket across tasks.
        self._versions.write(
            df.withColumn("bucket", self._bucket).hint("rebalance", "bucket"),
            label,
            ["bucket"],
        )
