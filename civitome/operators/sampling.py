"""Exact-size stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitome.functions.draws import random_bits
from civitome.operators.skew import profile_key, salted_join

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows, adding a ``weight`` that sums to n.

    Each row's unique ``id_col`` is hashed with the seed, and the rows with the lowest hashes are selected.
    A 4,096-bucket histogram of the hashes identifies the cutoff bucket in which a stratum reaches its quota.
    Rows in higher buckets are dropped before sorting, and no task sorts more than one bucket at a time.
    """
    row_hash = random_bits(id_col, seed, "sample")
    hashed_df = df.withColumns(
        {
            "_stratum": F.struct(stratum_col),
            "_ticket": row_hash,
            "_lot": F.shiftright(row_hash, 64 - _BUCKET_BITS),
        }
    )
    bucket_counts_df = hashed_df.groupBy("_stratum", "_lot").count()
    cutoffs_df = (
        bucket_counts_df.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY _stratum ORDER BY _lot) - count AS earlier",
            "sum(count) OVER (PARTITION BY _stratum) AS total",
        )
        .withColumn("quota", F.expr(f"(total + {one_in - 1}) DIV {one_in}"))
        .filter("earlier < quota AND quota <= earlier + count")
        .selectExpr(
            "_stratum",
            "_lot AS _last_lot",
            "quota - earlier AS _needed",
            "total / quota AS weight",
        )
    )
    return (
        salted_join(hashed_df, cutoffs_df, profile_key(hashed_df, "_stratum"))
        .filter("_lot <= _last_lot")
        .withColumn(
            "_place",
            F.expr(
                f"row_number() OVER (PARTITION BY _stratum, _lot ORDER BY _ticket, {id_col})"
            ),
        )
        .filter("_lot < _last_lot OR _place <= _needed")
        .select(*df.columns, "weight")
    )
