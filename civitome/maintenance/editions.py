"""Derive corrections by diffing a new full snapshot of the city files against the city table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import parse_decimal_comma
from civitome.plans.scratch import new_folder
from civitome.schemas import CITY_FIELDS, CITY_KEY, CORRECTED_METRICS
from civitome.sources.delimited import CITY_DIALECT
from civitome.sources.line_archive import split_lines
from civitome.sources.tables import read_table
from civitome.sources.versioned import VersionedTable

_CHANGE_KIND = """CASE
    WHEN line_ct IS NULL THEN 'removed'
    WHEN delivered IS NULL THEN NULL
    WHEN listed IS NULL THEN 'added'
    WHEN listed <> delivered THEN 'changed' END AS change_kind"""


def diff_city_editions(cities_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the cities ``added``, ``changed`` or ``removed`` in a line archive, with their five new metrics.

    The metrics in each city's first row are compared numerically with those in its last complete line. Cities
    with only incomplete lines are skipped, so malformed input does not cause a deletion.
    """
    old_df = (
        cities_df.dropna(subset=CITY_KEY)
        .groupBy(*CITY_KEY)
        .agg(F.min_by(_figures(), "row_id").alias("listed"))
    )
    complete_line_order = F.expr("if(is_complete, struct(file_name, line_no), NULL)")
    new_df = (
        split_lines(lines_df, CITY_DIALECT, CITY_FIELDS)
        .dropna(subset=CITY_KEY)
        .groupBy(*CITY_KEY)
        .agg(
            F.max_by(_figures(), complete_line_order).alias("delivered"),
            F.expr("count(*) AS line_ct"),
        )
    )
    diff_df = old_df.join(new_df, CITY_KEY, "full").selectExpr(
        *CITY_KEY, _CHANGE_KIND, "delivered.*"
    )
    return diff_df.filter("change_kind IS NOT NULL")


def _figures() -> Column:
    metric_exprs = {name: F.col(name).try_cast("int") for name in CORRECTED_METRICS} | {
        "gdp": parse_decimal_comma("gdp")
    }
    return F.struct(*(expr.alias(name) for name, expr in metric_exprs.items()))


def derive_city_corrections(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Diff the ``city_lines`` snapshot against ``cities`` and write the corrections to ``output_dir``."""
    cities_df, lines_df = (
        read_table(spark, tables_dir, name) for name in ("cities", "city_lines")
    )
    return VersionedTable(spark, output_dir or new_folder(spark, "corrections")).write(
        diff_city_editions(cities_df, lines_df)
    )
