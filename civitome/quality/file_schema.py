"""Infer the schema of delimited files and reconcile their fields with the data dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitome.functions.numbers import parse_number
from civitome.functions.text import normalise_text, snake_case
from civitome.plans.scratch import new_folder
from civitome.schemas import to_ddl, to_string_ddl
from civitome.sources.delimited import (
    CITY_DIALECT,
    Dialect,
    read_delimited,
    read_header,
)
from civitome.sources.line_archive import get_header_line, restore_files, split_lines
from civitome.sources.tables import read_table
from civitome.sources.versioned import VersionedTable

# Ordered from narrowest to widest; each type can be widened to any type after it.
_TYPES = ["int", "bigint", "double", "string"]
_INT, _BIGINT, _DOUBLE, _STRING = range(len(_TYPES))


def describe_fields(
    spark: SparkSession, folder: str, dialect: Dialect = CITY_DIALECT
) -> DataFrame:
    """Return the snake_case name, narrowest compatible type and null count of each header field.

    Unlike Spark's schema inference, this never parses ``12,50`` as a number or a code as a date.
    Numbers may have leading or trailing spaces.
    """
    header = read_header(spark, folder, dialect)
    columns = _positional_names(header)
    values_df = _unpivot_fields(
        read_delimited(spark, folder, dialect, to_string_ddl(columns)), columns
    )

    text = F.col("text")
    integer_type_rank = F.expr(f"""CASE
        WHEN length(text) < 10 OR try_cast(text AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_INT}
        WHEN try_cast(text AS bigint) IS NOT NULL THEN {_BIGINT}
        ELSE {_DOUBLE} END""")
    type_rank = (
        F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), integer_type_rank)
        .when(parse_number(text).isNotNull(), _DOUBLE)
        .when(text.isNotNull(), _STRING)
    )
    stats_df = values_df.groupBy("place").agg(
        F.max(type_rank).alias("width"), F.expr("count_if(text IS NULL) AS nulls")
    )
    return (
        _header_table(spark, header)
        .join(stats_df, "place", "left")
        .fillna({"width": _STRING, "nulls": 0})
        .select(
            F.expr("place + 1 AS position"),
            "header",
            snake_case(F.col("header")).alias("column_name"),
            F.get(F.lit(_TYPES), "width").alias("inferred_type"),
            F.expr("nulls AS null_ct"),
        )
    )


def build_schema(description_df: DataFrame) -> StructType:
    """Build the schema for ``read_city_files`` from the output of ``describe_fields``.

    Empty or duplicate column names are suffixed with their position.
    """
    fields: dict[str, str] = {}
    for field in sorted(description_df.collect(), key=lambda row: row.position):
        name = field.column_name
        while not name or name in fields:
            name = f"{name or 'field'}_{field.position}"
        fields[name] = field.inferred_type
    return StructType.fromDDL(to_ddl(fields))


def reconcile_fields(
    lines: DataFrame, dictionary_df: DataFrame, dialect: Dialect = CITY_DIALECT
) -> DataFrame:
    """Report whether each field name appears in the archive's header, the data dictionary or both.

    Names are trimmed and lowercased before matching. ``filled_ct`` is the field's non-null count;
    ``unit`` comes from its first dictionary entry.
    """
    header = dialect.split_header(get_header_line(lines))
    columns = _positional_names(header)
    values_df = _unpivot_fields(split_lines(lines, dialect, columns), columns)
    non_null_counts_df = values_df.groupBy("place").agg(F.expr("count(text) AS filled"))
    file_fields_df = (
        _header_table(lines.sparkSession, header)
        .join(non_null_counts_df, "place", "left")
        .groupBy(normalise_text("header").alias("field_name"))
        .agg(F.expr("min_by(coalesce(filled, 0), place) AS filled_ct"))
    )
    documented_df = dictionary_df.groupBy(
        normalise_text("field_name").alias("field_name")
    ).agg(F.expr("count(*) AS entries"), F.expr("min_by(unit, entry_no) AS unit"))
    status_sql = """CASE
        WHEN entries IS NULL THEN 'undocumented'
        WHEN filled_ct IS NULL THEN 'not_in_data'
        ELSE 'documented' END AS status"""
    joined_df = file_fields_df.join(documented_df, "field_name", "full").filter(
        "field_name <> ''"
    )
    return joined_df.selectExpr(
        "field_name",
        status_sql,
        "coalesce(entries, 0) AS entry_ct",
        "unit",
        "filled_ct",
    )


def _positional_names(header: list[str]) -> list[str]:
    return [f"field_{index}" for index in range(max(len(header), 1))]


def _unpivot_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.selectExpr(f"posexplode(array({', '.join(columns)})) AS (place, text)")


def _header_table(spark: SparkSession, header: list[str]) -> DataFrame:
    return spark.tvf.posexplode(F.lit(header).cast("array<string>")).toDF(
        "place", "header"
    )


def load_stored_schema(spark: SparkSession, folder: str) -> StructType:
    """Load the latest schema that ``infer_city_schema`` wrote to ``folder``."""
    return build_schema(VersionedTable(spark, folder).read())


def infer_city_schema(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Infer the schema of the files archived in ``city_lines`` and write it to ``folder`` for later reads."""
    description_df = describe_fields(
        spark, restore_files(spark, tables_dir, "city_lines")
    )
    return VersionedTable(spark, folder or new_folder(spark, "city-schema")).write(
        description_df
    )


def check_field_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile ``city_lines`` with ``field_dictionary``."""
    lines = read_table(spark, tables_dir, "city_lines")
    return reconcile_fields(lines, read_table(spark, tables_dir, "field_dictionary"))
