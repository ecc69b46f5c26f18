"""Validate incoming ratings before loading them as book records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.plans.scratch import new_folder, stage
from civitome.schemas import (
    HIGHEST_RATING,
    LANGUAGES,
    LOWEST_RATING,
    MAX_BOOK_AGE,
    RECORD_FIELDS,
)
from civitome.sources.tables import read_table
from civitome.sources.versioned import VersionedTable

# Validation rule for each record column. Nulls fail every rule.
FEED_RULES = {
    "name": "trim(name) <> ''",
    "title": "trim(title) <> ''",
    "rating": f"rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}",
    "year": f"year BETWEEN year(rated_at) - {MAX_BOOK_AGE} AND year(rated_at)",
    "lang": f"lang IN {tuple(LANGUAGES)}",
}


def with_validation_results(feed_df: DataFrame) -> DataFrame:
    """Add ``failed``, a comma-separated list of the columns that fail validation, and ``is_valid``."""
    failure_exprs = ", ".join(
        f"if({rule}, NULL, '{name}')" for name, rule in FEED_RULES.items()
    )
    validated_df = feed_df.withColumn(
        "failed", F.expr(f"concat_ws(',', {failure_exprs})")
    )
    return validated_df.withColumn("is_valid", F.expr("failed = ''"))


def validate_and_store_feed(feed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid events as book records, quarantine invalid ones, and return each event's validation result.

    Writes the ``records`` and ``quarantine`` tables under ``output_dir``. Redelivered events are deduplicated.
    The feed is read and shuffled once.
    """
    spark = feed_df.sparkSession
    validated_df = stage(with_validation_results(feed_df.distinct()), "checked-feed")
    VersionedTable(spark, f"{output_dir}/records").write(
        validated_df.filter("is_valid").select(*RECORD_FIELDS)
    )
    VersionedTable(spark, f"{output_dir}/quarantine").write(
        validated_df.filter("NOT is_valid").drop("is_valid")
    )
    return validated_df.select("event_id", "is_valid", "failed")


def validate_rating_feed(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate ``rating_feed`` and write the valid and quarantined events to ``output_dir``."""
    return validate_and_store_feed(
        read_table(spark, tables_dir, "rating_feed"),
        output_dir or new_folder(spark, "feed"),
    )
