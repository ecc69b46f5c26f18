"""Assign rows to shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed.
Adding shards moves only the rows assigned to the new shards, each of which receives an equal share.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitome.llm.columns import unused_column_name
from civitome.operators.ordered import with_running_totals
from civitome.operators.skew import fits_broadcast, profile_key, get_shuffle_partitions
from civitome.plans.scratch import stage
from civitome.plans.shipping import ship_package

# Multiplier of the 64-bit linear congruential generator from the paper.
_MULTIPLIER = np.uint64(2862933555777941757)
_SLICES_PER_PARTITION = 16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the zero-based shard of each 64-bit key, iterating until every key's next jump is out of range."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _MULTIPLIER + 1
        next_shards = np.floor(
            (shards[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def with_shard(
    df: DataFrame, n_shards: int, *, key_col: str = "doc_id", output: str = "shard"
) -> DataFrame:
    """Add or replace the ``output`` column with the shard for the key's xxHash64, without a shuffle.

    Supports any key type and treats null as a regular key. Integer keys hash the same regardless of width.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be 1 or more")
    ship_package(df.sparkSession)

    @F.arrow_udf("int")
    def compute_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return df.withColumn(output, compute_shard(_key_hash(df, key_col)))


def assign_shards(
    df: DataFrame, n_shards: int, *, key_col: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by key hash, giving a deterministic pseudo-random order. To avoid sorting a whole shard
    in one task, each shard is split into hash-range slices, offset by the row count of the preceding slices.
    Rows with equal keys, including null, share a shard and get consecutive slots in unspecified order.
    A hot key too large for one task is split further without affecting the slots of other rows.
    Document text does not affect the assignment. Empty input produces empty output.
    """
    if profile_key(df.select(F.col(key_col).alias("key")), "key").hot:
        return _assign_with_hot_keys(df, n_shards, key_col)
    n_slices = -(
        -_SLICES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
        // max(n_shards, 1)
    )
    slice_col = unused_column_name(df, "slice")
    first_slot_col = unused_column_name(df, "first_slot")
    hash_col = unused_column_name(df, "hash")
    hashed_df = df.withColumn(hash_col, _key_hash(df, key_col))
    sliced_df = with_shard(hashed_df, n_shards, key_col=key_col).withColumn(
        slice_col, F.shiftright(hash_col, 64 - n_slices.bit_length())
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(slice_col)
    ) - F.col("count")
    counts_df = sliced_df.groupBy("shard", slice_col).count()
    offsets_df = stage(
        counts_df.select("shard", slice_col, slice_offset.alias(first_slot_col)),
        "first-slots",
    )

    row_number = F.row_number().over(
        Window.partitionBy("shard", slice_col).orderBy(hash_col)
    )
    joined_df = sliced_df.join(
        F.broadcast(offsets_df) if fits_broadcast(offsets_df) else offsets_df,
        ["shard", slice_col],
        "left",
    )
    numbered_df = joined_df.withColumn("slot", F.col(first_slot_col) + row_number - 1)
    return numbered_df.to(
        df.withColumns(
            {"shard": F.lit(None).cast("int"), "slot": F.lit(None).cast("bigint")}
        ).schema
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files in name order preserves slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(output_dir))


def _assign_with_hot_keys(df: DataFrame, n_shards: int, key_col: str) -> DataFrame:
    """Assign shards and slots using sampled (hash, input partition) ranges, as the hash alone cannot split a key."""
    partition_id = F.spark_partition_id().alias("origin")
    packed_df = df.select(
        F.struct("*").alias("row"), F.col(key_col).alias("key"), partition_id
    )
    sharded_df = with_shard(packed_df, n_shards, key_col="key").withColumn(
        "hash", _key_hash(packed_df, "key")
    )
    numbered_df = with_running_totals(
        sharded_df, profile_key(sharded_df, "shard"), ["hash", "origin"], slots=F.lit(1)
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slots_so_far") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def _key_hash(df: DataFrame, key_col: str) -> Column:
    is_narrow_int = df.select(key_col).dtypes[0][1] in ("tinyint", "smallint", "int")
    return F.xxhash64(F.col(key_col).cast("bigint") if is_narrow_int else key_col)
