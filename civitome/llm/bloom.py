"""Detect potentially duplicate hashes with a pair of blocked Bloom filters.

Both filters are split into 64-bit blocks. A hash selects one block and one bit in each 16-bit quarter.
A bit that is already set in the *once* filter gets set in the *twice* filter. Filter pairs merge by
the same rule, so there are no false negatives, regardless of partitioning.

The filters scale with the input and are never collected on a single node. Each task builds partial
filters for the blocks it touches, and each segment of blocks is then merged by a separate task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.llm.arrays import split_bytes, find_run_starts
from civitome.operators.skew import get_shuffle_partitions
from civitome.plans.scratch import stage
from civitome.plans.shipping import ship_package

# 16 bits per hash gives a false positive rate of about 0.5%.
_HASHES_PER_BLOCK = 4
_QUARTERS = range(4)
_MAX_SEGMENT_BLOCKS = 1 << 21
_HASH_BATCH_SIZE = 1 << 20
_BLOCK_DTYPE = np.dtype([("place", "<u4"), ("once", "<i8"), ("twice", "<i8")])


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """The *twice* filter as a staged table of ``block`` and ``bits``, omitting blocks that cannot match."""

    n_blocks: int
    blocks: DataFrame

    def block_of(self, hash_col: Column) -> Column:
        """Return the block index for a hash."""
        return _block_index(hash_col, self.n_blocks)

    @staticmethod
    def matches(hash_col: Column) -> Column:
        """Check whether a hash is a potential duplicate according to its block's ``bits`` column."""
        return _bit_mask(hash_col).bitwiseAND(F.bitwise_not("bits")) == 0


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, expected: int
) -> DuplicateBloomFilter:
    """Build a duplicate filter from a bigint hash column, sized for ``expected`` rows.

    Underestimating the row count only increases the false positive rate.
    """
    spark = df.sparkSession
    ship_package(spark)
    n_blocks = expected // _HASHES_PER_BLOCK + 1
    segment_blocks = min(
        -(-n_blocks // get_shuffle_partitions(spark)), _MAX_SEGMENT_BLOCKS
    )

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _merge_segment(key[0].as_py(), batches, segment_blocks)

    entries_df = df.select(
        _block_index(hash_col, n_blocks).alias("block"),
        _bit_mask(hash_col).alias("mask"),
    )
    partial_df = entries_df.mapInArrow(
        partial(_build_partial_filters, segment_blocks=segment_blocks),
        "segment bigint, blocks binary",
    )
    merged_df = partial_df.groupBy("segment").applyInArrow(
        merge, "block bigint, bits bigint"
    )
    return DuplicateBloomFilter(n_blocks, stage(merged_df, "twice-seen"))


def _block_index(hash_col: Column, n_blocks: int) -> Column:
    return F.shiftrightunsigned(hash_col, 16) % n_blocks


def _bit_mask(hash_col: Column) -> Column:
    shifts = (
        F.shiftright(hash_col, 4 * quarter).bitwiseAND(15).cast("int") + 16 * quarter
        for quarter in _QUARTERS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], segment_blocks: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _HASH_BATCH_SIZE:
            yield _build_segments(pa.Table.from_batches(buffer), segment_blocks)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_segments(pa.Table.from_batches(buffer), segment_blocks)


def _build_segments(entries: pa.Table, segment_blocks: int) -> pa.RecordBatch:
    """Build both filters for a batch of hashes, returning one row per non-empty segment."""
    block_ids, masks = (
        column.to_numpy() for column in entries.sort_by("block").columns
    )
    starts = find_run_starts(block_ids)
    blocks = np.zeros(len(starts), _BLOCK_DTYPE)
    segments, blocks["place"] = np.divmod(block_ids[starts], segment_blocks)
    blocks["once"] = np.bitwise_or.reduceat(masks, starts)
    for bit in range(64):
        bit_counts = np.add.reduceat((masks >> bit) & 1, starts)
        blocks["twice"] |= (bit_counts > 1).astype(np.int64) << bit
    offsets = find_run_starts(segments)
    return pa.record_batch(
        {
            "segment": segments[offsets],
            "blocks": split_bytes(blocks, np.append(offsets, len(blocks))),
        }
    )


def _merge_segment(
    segment: int, batches: Iterator[pa.RecordBatch], segment_blocks: int
) -> pa.RecordBatch:
    seen_once, seen_twice = np.zeros((2, segment_blocks), np.int64)
    for batch in batches:
        for packed in batch["blocks"].to_pylist():
            blocks = np.frombuffer(packed, _BLOCK_DTYPE)
            seen_twice[blocks["place"]] |= blocks["twice"] | (
                seen_once[blocks["place"]] & blocks["once"]
            )
            seen_once[blocks["place"]] |= blocks["once"]
    indices = np.flatnonzero(
        seen_twice.view(np.uint16).reshape(-1, len(_QUARTERS)).all(axis=1)
    )
    return pa.record_batch(
        {"block": segment * segment_blocks + indices, "bits": seen_twice[indices]}
    )
