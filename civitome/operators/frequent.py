"""Find frequent values without counting every distinct value (Fang et al., "Computing Iceberg Queries", 1998)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_FREQUENT_VALUE = 32
_MIN_SHARE = 1e-6


def find_frequent_values(
    df: DataFrame, value_col: str, min_support: float
) -> DataFrame:
    """Return the values in at least a ``min_support`` fraction of rows, with exact ``row_ct`` and ``total_ct``.

    The first pass counts rows per hash bucket; the number of buckets depends only on ``min_support``. A frequent
    value makes its bucket frequent, so the second pass counts values only within those few buckets.
    """
    if not _MIN_SHARE <= min_support <= 1:
        raise ValueError(f"share must be between {_MIN_SHARE} and 1")
    bucket = F.pmod(
        F.xxhash64(value_col), F.lit(int(_BUCKETS_PER_FREQUENT_VALUE / min_support))
    )
    hashed = df.select(value_col, bucket.alias("_bucket"))
    total_ct = df.count()
    # The tolerance prevents rounding error from excluding a value that is exactly at the threshold.
    is_frequent = F.col("row_ct") >= min_support * total_ct * (1 - 1e-12)
    row_ct = F.expr("count(*) AS row_ct")

    # Safe to broadcast: at most 1 / min_support buckets can reach the threshold.
    frequent_buckets = F.broadcast(
        hashed.groupBy("_bucket").agg(row_ct).filter(is_frequent)
    )
    candidates = hashed.join(frequent_buckets, "_bucket", "left_semi")
    frequent_values = candidates.groupBy(value_col).agg(row_ct).filter(is_frequent)
    return frequent_values.withColumn("total_ct", F.lit(total_ct).cast("bigint"))
