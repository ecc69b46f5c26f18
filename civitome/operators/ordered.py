"""Skew-aware window functions for groups that may be too large for one task.

A standard window sorts each group in a single task. Here, hot groups are first range-partitioned into
slices of consecutive rows. The window runs within each slice, and a small broadcast table supplies the
values needed from other slices. Non-skewed groups use a standard window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitome.operators.skew import KeyProfile
from civitome.plans.scratch import stage

Order = Sequence[Column | str]

_SLICE_KEY = ["_group", "_slice"]


def with_running_totals(
    df: DataFrame, group_key: KeyProfile, order_by: Order, **measures: Column
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` columns for each named measure.

    The first is the group's running total, including the current row; the second is the group total.
    A constant measure of 1 gives row numbers. Measures must not be null, and ``order_by`` must have no ties.
    """
    if not group_key.hot:
        return df.withColumns(_window_sums(group_key.columns, order_by, measures))

    sliced_df, hot_df = _slice(df, group_key, order_by)
    subtotals = {name: F.sum(measure) for name, measure in measures.items()}
    cross_slice_sums = _window_sums(["_group"], ["_slice"], subtotals)
    offset_cols = [
        (cross_slice_sums[f"{name}_{suffix}"] - subtotal).alias(f"{name}_{suffix}")
        for name, subtotal in subtotals.items()
        for suffix in ("so_far", "total")
    ]
    is_split = (
        _window_sums(["_group"], ["_slice"], {"slices": F.lit(1)})["slices_total"] > 1
    )
    offsets_df = hot_df.groupBy(*_SLICE_KEY).agg(
        F.when(is_split, F.struct(*offset_cols)).alias("_carried")
    )

    slice_sums = _window_sums(_SLICE_KEY, order_by, measures)
    joined_df = _join_per_slice(sliced_df.withColumns(slice_sums), offsets_df)
    adjusted_sums = {
        name: F.expr(f"{name} + coalesce(_carried.{name}, 0)") for name in slice_sums
    }
    return joined_df.withColumns(adjusted_sums).drop("_carried")


def with_next_value(
    df: DataFrame,
    group_key: KeyProfile,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the group's next ``value_col`` in ascending ``order_by``, or null for its last row.

    Values must not be null, and ``order_by`` must have no ties.
    """
    if not group_key.hot:
        return df.withColumn(
            output_col, _window_lead(value_col, group_key.columns, order_by)
        )

    sliced_df, hot_df = _slice(df, group_key, order_by)
    first_values_df = hot_df.groupBy(*_SLICE_KEY).agg(
        F.min_by(value_col, F.struct(*order_by)).alias("_head")
    )
    next_df = first_values_df.select(
        *_SLICE_KEY, _window_lead("_head", ["_group"], ["_slice"]).alias("_carried")
    )
    joined_df = _join_per_slice(
        sliced_df.withColumn(output_col, _window_lead(value_col, _SLICE_KEY, order_by)),
        next_df,
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, "_carried")).drop(
        "_carried"
    )


def _slice(
    df: DataFrame, group_key: KeyProfile, order_by: Order
) -> tuple[DataFrame, DataFrame]:
    """Assign slice IDs and return two DataFrames: all rows, and only the rows of hot groups."""
    df = df.withColumn("_group", F.struct(*group_key.columns))
    is_hot = group_key.is_hot if group_key.lists_all_hot else F.lit(True)
    partitioned_df = df.filter(is_hot).repartitionByRange(*group_key.columns, *order_by)
    # Range boundaries are resampled for every plan, so materialise the slices before they are used twice.
    hot_df = stage(
        partitioned_df.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    return (
        df.filter(~is_hot).withColumn("_slice", F.lit(-1)).unionByName(hot_df),
        hot_df,
    )


def _join_per_slice(df: DataFrame, carryover_df: DataFrame) -> DataFrame:
    # Only a range's first and last groups can span slices, so at most two rows per shuffle partition are broadcast.
    return df.join(
        F.broadcast(carryover_df.filter("_carried IS NOT NULL")), _SLICE_KEY, "left"
    ).drop(*_SLICE_KEY)


def _window_sums(
    partition_by: Sequence[str], order_by: Order, measures: Mapping[str, Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": F.sum(measure).over(frame)
        for name, measure in measures.items()
        for suffix, frame in frames.items()
    }


def _window_lead(
    value_col: str, partition_by: Sequence[str], order_by: Order
) -> Column:
    return F.lead(value_col).over(Window.partitionBy(*partition_by).orderBy(*order_by))
