"""Generate book records and append batches to them."""

from pyspark.sql import DataFrame, SparkSession

from civitome.schemas import RECORD_FIELDS
from civitome.sources.generator import DEFAULT_BASE_YEAR, DEFAULT_SEED, generate
from civitome.sources.tables import read_table, require_columns


def run_generator(
    word_lists: DataFrame,
    count: int,
    seed: int = DEFAULT_SEED,
    base_year: int = DEFAULT_BASE_YEAR,
    preview: bool = True,
) -> DataFrame:
    """Generate ``count`` records and validate the row count. ``preview`` prints 20 rows and the schema."""
    records = generate(word_lists, count, seed, base_year)
    if (actual_count := records.count()) != count:
        raise RuntimeError(f"generated {actual_count} records instead of {count}")
    if preview:
        records.show(20)
        records.printSchema()
    return records


def append(records: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch to the records without deduplicating.

    Raises ``ValueError`` if a record column is missing from the batch or has a different type. A plain
    union would silently widen the type.
    """
    return require_columns(records, RECORD_FIELDS).unionByName(
        require_columns(batch, RECORD_FIELDS)
    )


def get_complete_events(feed: DataFrame) -> DataFrame:
    """Return the deduplicated feed events whose id and five record columns are all non-null."""
    return (
        require_columns(feed, {"event_id": "bigint", **RECORD_FIELDS})
        .dropna()
        .distinct()
    )


def generate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate synthetic records from ``word_lists``, matching the row count of ``book_records``."""
    count = read_table(spark, tables_dir, "book_records").count()
    return run_generator(read_table(spark, tables_dir, "word_lists"), count)


def append_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ``book_records`` with the complete ``rating_feed`` events appended, and print the new row count."""
    batch = get_complete_events(read_table(spark, tables_dir, "rating_feed"))
    records = append(read_table(spark, tables_dir, "book_records"), batch)
    print(f"{records.count()} book records after the append")
    return records


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the row count of ``book_records``, which Spark reads from the Parquet footers without a column scan."""
    return read_table(spark, tables_dir, "book_records").selectExpr(
        "count(*) AS record_ct"
    )
