"""Split a stored table into deliveries (input batches) for backfilling an incremental job.

Every row appears unchanged in exactly one batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` batches covering equal ``sent_at`` intervals, earliest first."""
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', sent_at)"
    )
    start, end = (
        bound or 0
        for bound in df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    batch_index = F.floor((epoch_seconds - start) * n_batches / (end - start + 1))
    return [df.filter(batch_index == i) for i in range(n_batches)]


def split_evenly(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``df`` by row hash into ``n_batches`` batches of similar size, for data without a timestamp."""
    batch_index = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
    return [df.filter(batch_index == i) for i in range(n_batches)]
