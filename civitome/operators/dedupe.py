"""Streaming deduplication that avoids skew from heavily duplicated events."""

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row per value of ``key_col``, assuming rows with the same key are exact duplicates.

    Unlike in batch mode, streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so
    all duplicates of one event would go to one task. Each task therefore deduplicates its own batches first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key_col])
