"""Extracts of the city table: a globally sorted export and a stratified sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.operators.sampling import stratified_sample
from civitome.plans.scratch import new_folder
from civitome.sources.tables import read_table

SAMPLE_SEED = 42


def export_sorted(cities: DataFrame, folder: str) -> DataFrame:
    """Write the globally sorted cities to a new folder and return all columns plus ``position``.

    Capitals sort first, then rows are ordered by state, city and row id. The order holds across files sorted
    by name (Spark uses five-digit part numbers, enough for 100,000 shuffle partitions). ``position`` is the
    row's number within its file plus the row counts of preceding files, which avoids a second shuffle.
    """
    cities.orderBy(F.desc("capital"), "state", "city", "row_id").write.parquet(folder)
    exported = cities.sparkSession.read.schema(cities.schema).parquet(folder)
    exported = exported.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    row_counts = exported.groupBy("_file").count()
    offsets = row_counts.selectExpr(
        "_file", "sum(count) OVER (ORDER BY length(_file), _file) - count AS _offset"
    )
    # The offsets are small enough to broadcast: one row per file, i.e. per shuffle partition.
    with_offsets = exported.join(F.broadcast(offsets), "_file")
    return with_offsets.withColumn("position", F.expr("_offset + _index + 1")).drop(
        "_file", "_index", "_offset"
    )


def sort_cities(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Export sorted ``cities`` to ``folder``, print the first ten rows and return every row's position."""
    exported = export_sorted(
        read_table(spark, tables_dir, "cities"), folder or new_folder(spark, "sorted")
    )
    positions = exported.select("row_id", "position", "city", "state", "capital")
    positions.orderBy("position").show(10)
    return positions


def sample_cities_by_state(
    spark: SparkSession, tables_dir: str, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a reproducible 10% sample of ``cities``, stratified by state, with weights for estimating totals."""
    cities = read_table(spark, tables_dir, "cities").select(
        "row_id", "state", "city", "pop_gdp"
    )
    return stratified_sample(cities, "state", "row_id", one_in=10, seed=seed)
