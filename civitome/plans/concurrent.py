"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8


def run_concurrently[K, V](
    spark: SparkSession, keys: Iterable[K], action: Callable[[K], V]
) -> dict[K, V]:
    """Run ``action`` for each key, up to eight at a time in the caller's job group, and return the results by key.

    Small jobs are dominated by planning and scheduling overhead, which parallelises well.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}
