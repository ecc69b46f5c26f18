"""Read city files by header name so that reordered, extra or missing columns do not misalign values."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.text import snake_case
from civitome.operators.skew import lookup_join
from civitome.plans.scratch import stage
from civitome.regional.cleaning import ROLLUP_FIELDS, clean, with_parsed_counts
from civitome.schemas import CITY_FIELDS
from civitome.sources.delimited import CITY_DIALECT
from civitome.sources.line_archive import with_field_list
from civitome.sources.tables import read_table


class HeaderWarning(UserWarning):
    """Issued when a city file's header is missing or does not match the expected schema."""


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Return the roll-up field indexes (``places``) and header issues (``faults``) of each archived file.

    Indexes are zero-based, with -1 for a missing field. A duplicate name resolves to its first occurrence.
    """
    first_lines_df = lines.selectExpr(
        "file_name", "if(line_no = 1, line_text, '') AS line_text"
    ).distinct()
    headers_df = stage(
        first_lines_df.groupBy("file_name").agg(F.expr("max(line_text) AS line_text")),
        "headers",
    )
    parsed_df = with_field_list(headers_df, CITY_DIALECT).withColumn(
        "names", F.transform("fields", snake_case)
    )
    actual = F.array_compact("names")
    expected = F.lit(list(CITY_FIELDS))
    checks = {
        "lacks columns": F.size(F.array_except(expected, actual)) > 0,
        "repeats columns": F.size(F.array_distinct(actual)) < F.size(actual),
        "adds columns": F.size(F.array_except(actual, expected)) > 0,
        "reorders columns": F.array_intersect(actual, expected)
        != F.array_intersect(expected, actual),
    }
    issues = F.array_compact(
        F.array(*(F.when(failed, issue) for issue, failed in checks.items()))
    )
    field_indexes = F.transform(
        F.lit(ROLLUP_FIELDS),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    return parsed_df.select(
        "file_name",
        field_indexes.alias("places"),
        F.when(F.col("line_text") == "", F.lit(["is absent"]))
        .otherwise(issues)
        .alias("faults"),
    )


def parse_fields_by_header(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and the roll-up fields of each data line, resolved by its file's header.

    Fields missing from a file are null. Emits one ``HeaderWarning`` per type of header issue.
    """
    layouts_df = stage(detect_file_layouts(lines), "layouts")
    files_by_issue = layouts_df.select(
        F.explode("faults").alias("fault"), "file_name"
    ).groupBy("fault")
    for issue, file_ct, example_file in sorted(
        files_by_issue.agg(F.count("*"), F.min("file_name")).collect()
    ):
        warnings.warn(
            f"the header {issue} in {file_ct} file(s), such as {example_file}",
            HeaderWarning,
            stacklevel=2,
        )

    field_ct = 1 + max(layouts_df.agg(F.max(F.array_max("places"))).first()[0] or 0, 0)
    joined_df = lookup_join(
        lines.filter("line_no > 1 AND line_text <> ''"),
        layouts_df.drop("faults"),
        ["file_name"],
    )
    field_exprs = (
        f"get(fields, places[{index}]) AS {name}"
        for index, name in enumerate(ROLLUP_FIELDS)
    )
    return with_parsed_counts(
        with_field_list(joined_df, CITY_DIALECT, field_ct).selectExpr(
            "file_name", "line_no", *field_exprs
        )
    )


def read_cities_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the roll-up fields from ``city_lines`` by header name and clean them."""
    return clean(parse_fields_by_header(read_table(spark, tables_dir, "city_lines")))
