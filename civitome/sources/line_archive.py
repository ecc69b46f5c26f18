"""Line archives: delimited files stored as a table of ``file_name``, ``line_no`` and ``line_text``.

An archive lets a job trace a rejected record to its source line. Line 1 of each file is its header.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.operators.ordered import with_running_totals
from civitome.operators.skew import profile_key
from civitome.plans.scratch import new_folder, stage
from civitome.schemas import to_string_ddl
from civitome.sources.delimited import (
    Dialect,
    read_catalogue_files,
    read_city_files,
    with_declared_types,
)
from civitome.sources.tables import read_table

# Make the CSV writer emit one column verbatim by setting each special character to a newline, which no line contains.
_VERBATIM_CSV_OPTIONS = {
    **dict.fromkeys(["sep", "quote", "escape", "comment"], "\n"),
    **dict.fromkeys(
        ["escapeQuotes", "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"], "false"
    ),
    "emptyValue": "",
}


def archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a line archive from a directory of text files. Large files are read and numbered in parallel."""
    lines = spark.read.text(input_dir).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    lines = stage(lines, "lines")
    numbered_df = with_running_totals(
        lines, profile_key(lines, "file_name"), ["block", "place"], lines=F.lit(1)
    )
    return numbered_df.select(
        "file_name", F.col("lines_so_far").alias("line_no"), "line_text"
    )


def get_header_line(lines: DataFrame) -> str:
    """Return the header of the first file by name, or an empty string if the archive is empty."""
    header_row = lines.filter("line_no = 1").orderBy("file_name").first()
    return header_row.line_text if header_row else ""


def split_lines(
    lines: DataFrame, dialect: Dialect, column_names: Iterable[str]
) -> DataFrame:
    """Parse the data lines and add their fields as string columns, named by position.

    Missing fields are null and extra fields are ignored; ``is_complete`` is false in both cases.
    """
    column_names = list(column_names)
    options = {**dialect.options, "columnNameOfCorruptRecord": "misfit"}
    fields = F.from_csv("line_text", to_string_ddl([*column_names, "misfit"]), options)
    # The inline generator ensures each line is parsed once. With a plain projection, every filter would reparse it.
    return (
        lines.filter("line_no > 1 AND line_text <> ''")
        .select("*", F.inline(F.array(fields)))
        .withColumn("is_complete", F.isnull("misfit"))
        .drop("misfit")
    )


def with_field_list(
    lines: DataFrame, dialect: Dialect, width: int | None = None
) -> DataFrame:
    """Add ``fields``, an array of each line's first ``width`` fields. By default, scan for a width that fits all lines."""
    width = (
        width
        or lines.agg(
            F.max(F.size(F.split("line_text", re.escape(dialect.separator))))
        ).first()[0]
        or 1
    )
    names = [f"field_{i}" for i in range(width)]
    parsed_df = lines.withColumn(
        "fields",
        F.explode(
            F.array(F.from_csv("line_text", to_string_ddl(names), dialect.options))
        ),
    )
    return parsed_df.withColumn("fields", F.expr("explode(array(array(fields.*)))"))


def write_files(lines: DataFrame, output_dir: str, header: str) -> None:
    """Append the data lines of an archive to a directory as delimited files.

    Every part file starts with ``header``, so no shuffle is needed and a large source file is split into parts.
    Lines containing only whitespace and control characters are quoted so that readers do not skip them.
    """
    text = F.col("line_text")
    line = F.when(text.rlike(r"[^\x00-\x20]"), text).otherwise(
        F.concat(F.lit('"'), text, F.lit('"'))
    )
    output_df = (
        lines.filter("line_no > 1 AND line_text <> ''").select(line).toDF(header)
    )
    output_df.write.options(**_VERBATIM_CSV_OPTIONS).csv(
        output_dir, mode="append", header=True
    )


def restore_files(spark: SparkSession, tables_dir: str, archive_table: str) -> str:
    """Restore an archive table as delimited files in a new shared directory and return its path."""
    lines = read_table(spark, tables_dir, archive_table)
    output_dir = new_folder(spark, archive_table)
    write_files(lines, output_dir, get_header_line(lines))
    return output_dir


def read_city_files_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the files archived in ``city_lines``, inferring numeric types where all values are numeric."""
    return read_city_files(spark, restore_files(spark, tables_dir, "city_lines"))


def read_city_files_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the files archived in ``city_lines`` in one pass with the declared types. Invalid values become null."""
    restored_dir = restore_files(spark, tables_dir, "city_lines")
    return with_declared_types(read_city_files(spark, restored_dir, infer_types=False))


def read_archived_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the files archived in ``catalogue_lines`` as string columns named by the header."""
    return read_catalogue_files(
        spark, restore_files(spark, tables_dir, "catalogue_lines")
    )
