"""Persisted city table that supports merging corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.maintenance.corrections import (
    IS_NEWER,
    NULL_VERSION_COLUMNS,
    VERSION_COLUMNS,
    get_pending_changes,
)
from civitome.operators.skew import profile_key, salted_join, get_shuffle_partitions
from civitome.plans.scratch import new_folder, stage
from civitome.schemas import CITY_KEY, CORRECTED_METRICS
from civitome.sources.bucketed import BucketedTable
from civitome.sources.tables import read_table
from civitome.sources.versioned import VersionedTable

_CORE_COLUMNS = [*CITY_KEY, "capital", *CORRECTED_METRICS]

_OUTCOME = """CASE
    WHEN NOT applies THEN outcome
    WHEN change.is_removal THEN 'removed'
    WHEN row_id IS NULL THEN 'inserted'
    ELSE 'updated' END"""


class CityTable:
    """Full city records, with the version and ``outcome`` of each row's latest change.

    The 73 columns unaffected by corrections are written once, to ``details``. A merge reads and
    rewrites only the buckets of the narrow ``figures`` table that contain a corrected city.

    Deleted rows are retained as tombstones and filtered out on read. This prevents an older, late-arriving
    change from restoring a deleted city, so the result does not depend on how corrections are batched.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._figures = BucketedTable(spark, f"{table_dir}/figures", CITY_KEY)
        self._details = VersionedTable(spark, f"{table_dir}/details")

    def create_if_missing(
        self, cities_df: DataFrame, n_buckets: int | None = None
    ) -> None:
        """Create the table if it does not exist. ``row_id`` must be unique in ``cities_df``.

        Defaults to one bucket per shuffle partition.
        """
        if not self._figures.exists():
            self._details.write(cities_df.drop(*_CORE_COLUMNS))
            metrics_df = cities_df.selectExpr(
                "row_id", *_CORE_COLUMNS, *NULL_VERSION_COLUMNS, "'kept' AS outcome"
            )
            self._figures.create(
                metrics_df, n_buckets or get_shuffle_partitions(cities_df.sparkSession)
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Write a new table version with each city's latest change applied. Unmatched cities are inserted."""
        changes_df = stage(get_pending_changes(updates_df), "changes")
        self._figures.update(
            changes_df, lambda target_df: _merge_changes(target_df, changes_df)
        )

    def figures(self) -> DataFrame:
        """Return the current keys and correctable metrics. ``outcome`` is ``kept``, ``updated`` or ``inserted``."""
        return self._figures.read().filter("outcome <> 'removed'")

    def read(self) -> DataFrame:
        """Return the current cities with all columns. Most columns are null for inserted cities."""
        metrics_df = self.figures()
        matched_df = metrics_df.join(self._details.read(), "row_id")
        return matched_df.unionByName(
            metrics_df.filter("row_id IS NULL"), allowMissingColumns=True
        )


def _merge_changes(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    # Union a left join with the unmatched changes, because a full outer join cannot split a hot key.
    existing_df = salted_join(
        target_df, changes_df, profile_key(target_df, *CITY_KEY), "left"
    )
    unmatched_df = changes_df.join(
        target_df.select(*CITY_KEY).distinct(), CITY_KEY, "left_anti"
    )
    combined_df = existing_df.unionByName(
        unmatched_df, allowMissingColumns=True
    ).withColumn("applies", F.expr(IS_NEWER))
    update_exprs = {
        name: f"if(applies, change.{name}, {name})"
        for name in (*CORRECTED_METRICS, *VERSION_COLUMNS)
    }
    update_exprs["outcome"] = _OUTCOME
    return combined_df.selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in target_df.columns)
    )


def merge_city_updates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge ``city_updates`` into a copy of ``cities`` in ``output_dir`` and return the stored metrics."""
    table = CityTable(spark, output_dir or new_folder(spark, "city-table"))
    table.create_if_missing(read_table(spark, tables_dir, "cities"))
    table.merge(read_table(spark, tables_dir, "city_updates"))
    return table.figures().drop("changed_at")
