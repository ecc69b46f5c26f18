"""Ingest raw lines into typed tables and quarantine the lines that fail validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import parse_digits, parse_score
from civitome.functions.text import parse_iso_date
from civitome.plans.scratch import new_folder
from civitome.regional.cleaning import (
    CLEANED_FIELDS,
    with_parsed_gdp_and_area,
    fill_missing_store_counts,
)
from civitome.schemas import CATALOGUE_FIELDS, CITY_FIELDS, to_ddl
from civitome.sources.delimited import (
    CATALOGUE_DIALECT,
    CITY_DIALECT,
    with_declared_types,
)
from civitome.sources.line_archive import split_lines
from civitome.sources.tables import read_table
from civitome.sources.versioned import VersionedTable

BOOK_FIELDS = {
    **CATALOGUE_FIELDS,
    "book_id": "bigint",
    "avg_rating": "double",
    "page_ct": "bigint",
    "ratings_ct": "bigint",
    "published": "date",
}

_LINEAGE_FIELDS = {"file_name": "string", "line_no": "bigint"}

# Partition by a normalised state code so that malformed values cannot create extra or invalid directories.
_STATE_CODE = r"if(state RLIKE '\\A *[A-Za-z]{2} *\\z', upper(trim(state)), 'other')"


class ValidatedLineStore:
    """A versioned table of validated lines, partitioned into ``zone=accepted`` and ``zone=quarantine``.

    A single write populates both zones, so lines are parsed once, each lands in exactly one zone,
    and both zones always come from the same run. ``partition_exprs`` maps additional partition
    columns to SQL expressions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Mapping[str, str],
        partition_exprs: Mapping[str, str] | None = None,
    ):
        self._fields = fields
        self._layout = {
            "zone": "if(verdict = 'ok', 'accepted', 'quarantine')",
            **(partition_exprs or {}),
        }
        metadata_fields = dict.fromkeys(
            ["verdict", "line_text", *self._layout], "string"
        )
        self._table = VersionedTable(
            spark, folder, to_ddl({**_LINEAGE_FIELDS, **fields, **metadata_fields})
        )

    def write(self, validated_df: DataFrame) -> DataFrame:
        """Overwrite both zones and return all stored rows."""
        raw_line_sql = "if(verdict = 'ok', NULL, line_text) AS line_text"
        partition_columns = (f"{expr} AS {name}" for name, expr in self._layout.items())
        output_df = validated_df.selectExpr(
            *_LINEAGE_FIELDS, *self._fields, "verdict", raw_line_sql, *partition_columns
        )
        if len(self._layout) > 1:
            # Rebalance to coalesce small partitions into fewer files and split large ones across tasks.
            output_df = output_df.hint("rebalance", *self._layout)
        return self._table.write(output_df, partition_by=list(self._layout))

    def accepted(self) -> DataFrame:
        """Return the typed rows that passed validation."""
        accepted_df = self._table.read().filter("zone = 'accepted'")
        return accepted_df.drop("zone", "verdict", "line_text")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and ``verdict``."""
        return (
            self._table.read()
            .filter("zone = 'quarantine'")
            .select(*_LINEAGE_FIELDS, "line_text", "verdict")
        )


def city_load(spark: SparkSession, folder: str) -> ValidatedLineStore:
    """Return the store for ``check_city_lines`` output, also partitioned by ``state_code``."""
    return ValidatedLineStore(
        spark,
        folder,
        CLEANED_FIELDS,
        {"state_code": f"if(verdict = 'ok', {_STATE_CODE}, 'any')"},
    )


def catalogue_load(spark: SparkSession, folder: str) -> ValidatedLineStore:
    """Return the store for ``check_catalogue_lines`` output."""
    return ValidatedLineStore(spark, folder, BOOK_FIELDS)


def check_city_lines(lines: DataFrame) -> DataFrame:
    """Parse, clean and validate archived city lines, setting ``verdict`` to the first failed check.

    ``field_count``: not exactly 81 fields. ``missing_key``: null city or state. ``bad_number``: a
    numeric field cannot be parsed as its declared type. Otherwise ``ok``.
    """
    numeric_columns = (
        name for name, dtype in CLEANED_FIELDS.items() if dtype != "string"
    )
    null_flags_sql = (
        f"array({', '.join(f'{name} IS NULL' for name in numeric_columns)})"
    )
    raw_df = split_lines(lines, CITY_DIALECT, CITY_FIELDS).withColumn(
        "written_blanks", F.expr(null_flags_sql)
    )
    verdict_sql = f"""CASE
        WHEN NOT is_complete THEN 'field_count'
        WHEN city IS NULL OR state IS NULL THEN 'missing_key'
        WHEN {null_flags_sql} <> written_blanks THEN 'bad_number'
        ELSE 'ok' END"""
    validated_df = with_parsed_gdp_and_area(with_declared_types(raw_df)).withColumn(
        "verdict", F.expr(verdict_sql)
    )
    return fill_missing_store_counts(validated_df.drop("written_blanks", "is_complete"))


def check_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate archived catalogue lines, setting ``verdict`` to the first failed check.

    ``field_count``: not exactly eight fields, e.g. because of an unquoted comma. ``bad_id``: the
    id is not 1 to 18 digits. Otherwise ``ok``; any other malformed value becomes null.
    The book columns of rejected lines are null.
    """
    parsed_columns = {
        "book_id": parse_digits(F.col("book_id")),
        "avg_rating": parse_score(F.col("avg_rating")),
        "page_ct": parse_digits(F.col("page_ct")),
        "ratings_ct": parse_digits(F.col("ratings_ct")),
        "published": parse_iso_date(F.col("published")),
    }
    verdict_sql = "CASE WHEN NOT is_complete THEN 'field_count' WHEN book_id IS NULL THEN 'bad_id' ELSE 'ok' END"
    books_df = split_lines(lines, CATALOGUE_DIALECT, CATALOGUE_FIELDS).withColumns(
        parsed_columns
    )
    book_exprs = (f"if(verdict = 'ok', {name}, NULL) AS {name}" for name in BOOK_FIELDS)
    return books_df.withColumn("verdict", F.expr(verdict_sql)).selectExpr(
        *_LINEAGE_FIELDS, "line_text", "verdict", *book_exprs
    )


def ingest_cities(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest ``city_lines`` into ``folder`` and return the stored validation result of every data line."""
    validated_df = check_city_lines(read_table(spark, tables_dir, "city_lines"))
    stored_df = city_load(spark, folder or new_folder(spark, "cities")).write(
        validated_df
    )
    return stored_df.select(*_LINEAGE_FIELDS, "city", "state", "verdict")


def ingest_catalogue(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest ``catalogue_lines`` into ``folder`` and return the stored row for every data line."""
    validated_df = check_catalogue_lines(
        read_table(spark, tables_dir, "catalogue_lines")
    )
    stored_df = catalogue_load(spark, folder or new_folder(spark, "catalogue")).write(
        validated_df
    )
    return stored_df.selectExpr(*_LINEAGE_FIELDS, "verdict", *BOOK_FIELDS)
