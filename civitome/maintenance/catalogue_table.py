"""Persisted book catalogue that supports upserts from new batches of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.books.catalogue import with_main_author
from civitome.operators.ranking import latest_per_key
from civitome.operators.skew import profile_key, salted_join, get_shuffle_partitions
from civitome.plans.scratch import new_folder, stage
from civitome.schemas import CATALOGUE_FIELDS
from civitome.sources.bucketed import BucketedTable
from civitome.sources.delimited import CATALOGUE_DIALECT
from civitome.sources.line_archive import split_lines
from civitome.sources.tables import read_table
from civitome.sources.versioned import VersionedTable

_LINEAGE_COLUMNS = ["file_name", "line_no"]
_VALIDATION_STATUS = "CASE WHEN NOT is_complete THEN 'field_count' WHEN book_id IS NULL THEN 'missing_key' ELSE 'ok' END"


class CatalogueTable:
    """Book records stored as strings, with their main author and the outcome of the latest upsert.

    An upsert reads and rewrites only the buckets that contain an incoming book ID.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._books = BucketedTable(spark, f"{table_dir}/books", ["book_id"])
        self._quarantine = VersionedTable(spark, f"{table_dir}/quarantine")

    def create_if_missing(
        self, catalogue_df: DataFrame, n_buckets: int | None = None
    ) -> None:
        """Create the table if it does not exist. Defaults to one bucket per shuffle partition."""
        if not self._books.exists():
            books_df = _to_table_schema(
                catalogue_df.withColumn("outcome", F.lit("kept"))
            )
            self._books.create(
                books_df, n_buckets or get_shuffle_partitions(catalogue_df.sparkSession)
            )

    def upsert(self, lines_df: DataFrame) -> None:
        """Upsert a line archive: the last line per book ID replaces all matching rows, or is inserted.

        Lines that lack an ID or do not have exactly eight fields are quarantined.
        """
        validated_df = split_lines(
            lines_df, CATALOGUE_DIALECT, CATALOGUE_FIELDS
        ).withColumn("verdict", F.expr(_VALIDATION_STATUS))
        validated_df = stage(
            validated_df.withColumn(
                "line_text", F.expr("if(verdict = 'ok', NULL, line_text)")
            ),
            "delivery",
        )
        self._quarantine.write(
            validated_df.filter("verdict <> 'ok'").selectExpr(
                *_LINEAGE_COLUMNS, "line_text", "verdict"
            )
        )

        valid_df = validated_df.filter("verdict = 'ok'")
        self._books.update(
            valid_df, lambda target_df: _upsert_books(target_df, valid_df)
        )

    def read(self) -> DataFrame:
        """Return the current books. ``outcome`` is ``kept``, ``updated`` or ``inserted``."""
        outcome = F.when(self._books.in_last_write(), F.col("outcome")).otherwise(
            "kept"
        )
        return self._books.read().withColumn("outcome", outcome)

    def quarantine(self) -> DataFrame:
        """Return the lines rejected by the latest upsert, with the rejection reason in ``verdict``."""
        return self._quarantine.read()


def _upsert_books(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    source_ids_df = source_df.select("book_id").distinct()
    unchanged_df = salted_join(
        target_df, source_ids_df, profile_key(target_df, "book_id"), "left_anti"
    )
    existing_ids_df = target_df.selectExpr("book_id", "'updated' AS outcome").distinct()
    latest_df = latest_per_key(
        source_df.selectExpr(*_LINEAGE_COLUMNS, *CATALOGUE_FIELDS),
        ["book_id"],
        _LINEAGE_COLUMNS,
    )
    upserts_df = (
        latest_df.join(existing_ids_df, "book_id", "left")
        .fillna("inserted", "outcome")
        .drop(*_LINEAGE_COLUMNS)
    )
    return _to_table_schema(
        unchanged_df.selectExpr(*CATALOGUE_FIELDS, "'kept' AS outcome").unionByName(
            upserts_df
        )
    )


def _to_table_schema(books_df: DataFrame) -> DataFrame:
    return with_main_author(books_df).selectExpr(
        *CATALOGUE_FIELDS, "main_author", "outcome"
    )


def upsert_catalogue(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``catalogue_lines`` into a copy of ``book_catalogue`` in ``output_dir`` and return the result."""
    table = CatalogueTable(spark, output_dir or new_folder(spark, "catalogue-table"))
    table.create_if_missing(read_table(spark, tables_dir, "book_catalogue"))
    table.upsert(read_table(spark, tables_dir, "catalogue_lines"))
    return table.read()
