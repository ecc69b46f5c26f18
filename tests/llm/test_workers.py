"""Tests that Python workers receive small text batches and release unused memory."""

import pyarrow as pa
from pyspark.sql import functions as F

from civitome.llm.shingles import shingle_set
from civitome.llm.workers import (
    BATCH_BYTES_SETTING,
    TEXT_BATCH_BYTES,
    stage_in_small_batches,
    release_memory_after,
)
from civitome.plans.shipping import ship_package
from tests.support import collect_tuples


def test_limits_batch_size_and_restores_config(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    original_limit = spark.conf.get(BATCH_BYTES_SETTING)
    texts = spark.range(1000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    stats = stage_in_small_batches(
        texts.mapInArrow(measure_batches, "n_rows bigint, n_bytes bigint"), "sizes"
    ).collect()
    assert sum(batch.n_rows for batch in stats) == 1000
    assert max(batch.n_bytes for batch in stats) < 1.1 * TEXT_BATCH_BYTES
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_limit


def test_texts_exceeding_batch_size_stay_intact_and_row_aligned(spark):
    ship_package(spark)
    n_words = [3, 600_000, 1, 700_000, 5]
    texts = spark.range(1, numPartitions=1).select(F.explode(F.lit(n_words)).alias("n"))
    counts_df = texts.select(
        "n",
        F.size(shingle_set(F.expr("array_join(sequence(1, n), ' ')"), 1)).alias(
            "n_shingles"
        ),
    )
    assert (
        collect_tuples(counts_df)
        == collect_tuples(stage_in_small_batches(counts_df, "counts"))
        == [(n, n) for n in n_words]
    )


def test_releases_memory_only_after_last_result(monkeypatch):
    events = []

    class FakeMemoryPool:
        def release_unused(self):
            events.append("released")

    monkeypatch.setattr(pa, "default_memory_pool", FakeMemoryPool)
    for result in release_memory_after(["first", "last"]):
        events.append(result)
    assert events == ["first", "last", "released"]
