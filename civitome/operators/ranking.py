"""Top-k and latest-record selection per group, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``position``.

    For ``k`` up to 1,000, Spark also pushes the limit into every input task, so a group of any
    size shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_cols``.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*version_cols, *value_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*")
