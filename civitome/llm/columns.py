"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.operators.sieve import bloom_filter_join
from civitome.operators.skew import KeyProfile, profile_key
from civitome.plans.scratch import stage

ColumnBuilder = Callable[[Column], Mapping[str, Column]]


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_computed(df: DataFrame, value: Column, build_cols: ColumnBuilder) -> DataFrame:
    """Add or replace the columns from ``build_cols(value)``, evaluating the expensive ``value`` once per row.

    The value passes through a generator because the optimizer would otherwise inline it into downstream filters.
    """
    name = unused_column_name(df, "value")
    return (
        df.withColumn(name, F.explode(F.array(value)))
        .withColumns(dict(build_cols(F.col(name))))
        .drop(name)
    )


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null composite key from the id and a content hash, to distinguish rows with null or reused ids."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("content")
    )


def with_annotations(
    df: DataFrame, key: Column, annotations_df: DataFrame, build_cols: ColumnBuilder
) -> DataFrame:
    """Left join ``annotations_df`` on ``key`` and add or replace the columns from ``build_cols(annotation)``.

    ``annotations_df`` must be unique on its join key column, ``row``. Unmatched rows get a null annotation.
    """
    key_col = unused_column_name(df, "key")
    annotation_col = unused_column_name(df, "note")
    fields = [name for name in annotations_df.columns if name != "row"]
    packed_df = annotations_df.select(
        F.col("row").alias(key_col), F.struct(*fields).alias(annotation_col)
    )
    joined_df = df.withColumn(key_col, key).join(packed_df, key_col, "left")
    return joined_df.withColumns(dict(build_cols(F.col(annotation_col)))).drop(
        key_col, annotation_col
    )


def with_sparse_annotations(
    df: DataFrame,
    key: Column,
    annotations_df: DataFrame,
    build_cols: ColumnBuilder,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Like ``with_annotations`` on ``prepare(df)``, but optimised for wide rows where many have no annotation.

    Unannotated rows skip the shuffle, and hot keys are salted. ``df`` is scanned several times, but each row
    is prepared only once. Passing a ``profile`` of the keys (as a column named ``row``) saves one scan.
    """

    def pack(input_df: DataFrame) -> DataFrame:
        return input_df.select(F.struct("*").alias("fields"), key.alias("row"))

    def prepare_packed(packed_df: DataFrame) -> DataFrame:
        return pack(prepare(packed_df.select("fields.*")))

    fields = [name for name in annotations_df.columns if name != "row"]
    staged_df = stage(
        annotations_df.select("row", F.struct(*fields).alias("note")), "notes"
    )
    joined_df = bloom_filter_join(
        pack(df),
        staged_df,
        profile or profile_key(pack(df), "row"),
        "left",
        "row",
        prepare_packed,
    )
    name = unused_column_name(df, "note")
    return (
        joined_df.select("fields.*", F.col("note").alias(name))
        .withColumns(dict(build_cols(F.col(name))))
        .drop(name)
    )
