"""Limit the memory footprint of Python workers on executors.

Workers are reused across tasks, and their memory is outside the JVM heap, so Spark cannot track or
spill it. Memory retained by one operator is unavailable to all downstream operators.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from civitome.plans.scratch import stage
from civitome.plans.settings import session_settings

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 2 << 20


def stage_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Run ``stage`` with Arrow batches of about 2 MB, for plans that process text in Python.

    Spark's default batch holds tens of megabytes of text, and both the JVM and the worker keep copies.
    A text that exceeds the limit is never split; it becomes the last row of its batch.
    """
    with session_settings(
        df.sparkSession, {BATCH_BYTES_SETTING: str(TEXT_BATCH_BYTES)}
    ):
        return stage(df, label)


def release_memory_after[T](results: Iterable[T]) -> Iterator[T]:
    """Yield a task's results, then release freed memory to the operating system.

    The Arrow and libc allocators would otherwise retain it for the lifetime of the worker.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
