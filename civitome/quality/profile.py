"""Column profiling with exact statistics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import finite
from civitome.regional.cleaning import with_parsed_gdp_and_area
from civitome.sources.tables import read_table

# The type each column is cast to before its values are compared. Unlisted types are cast to string.
_TYPE_FAMILIES = {
    **dict.fromkeys(["tinyint", "smallint", "int", "bigint"], "bigint"),
    **dict.fromkeys(["float", "double"], "double"),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and distinct counts for every column, plus the min, max and mean of numeric columns.

    NaN and infinities count as null. Each column is scanned once, and values are partially aggregated
    before the shuffle, so a frequent value does not cause skew.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(_TYPE_FAMILIES.get(dtype, "string"), []).append(name)
    return reduce(
        DataFrame.unionByName,
        (
            _profile_type_family(df, columns, dtype)
            for dtype, columns in columns_by_type.items()
        ),
    )


def _profile_type_family(df: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    casts_sql = ", ".join(f"{dtype}(`{name}`)" for name in columns)
    values_df = df.selectExpr(f"posexplode(array({casts_sql})) AS (place, value)")
    if dtype == "double":
        values_df = values_df.withColumn("value", finite("value"))
    numeric_sql = "double(NULL)" if dtype == "string" else "double(value)"
    statistics = {
        "null_ct": "sum(if(value IS NULL, count, 0))",
        "distinct_ct": "count(value)",
        "min_value": f"min({numeric_sql})",
        "max_value": f"max({numeric_sql})",
        "mean_value": f"try_divide(sum({numeric_sql} * count), sum(if(value IS NULL, 0, count)))",
    }
    # Add a zero-count row per column so that every column is profiled even when the input is empty.
    placeholder_df = df.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    grouped_counts = (
        values_df.groupBy("place", "value")
        .count()
        .union(placeholder_df)
        .groupBy("place")
    )
    profile_df = grouped_counts.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in statistics.items())
    )
    return profile_df.select(
        F.get(F.lit(columns), "place").alias("column_name"), *statistics
    )


def profile_city_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the 81 source columns of ``cities``, with GDP and area parsed as numbers."""
    return profile_columns(
        with_parsed_gdp_and_area(read_table(spark, tables_dir, "cities").drop("row_id"))
    )
