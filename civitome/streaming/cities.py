"""Streams of city files and corrections."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from civitome.maintenance.corrections import get_latest_changes
from civitome.regional.cleaning import ROLLUP_FIELDS, with_parsed_counts
from civitome.regional.rollup import aggregate_by_state
from civitome.schemas import CITY_FIELDS, CITY_KEY, CORRECTED_METRICS
from civitome.sources.delimited import CITY_DIALECT
from civitome.sources.deliveries import split_by_arrival
from civitome.sources.tables import read_table
from civitome.sources.versioned import CHANGES, FULL, VersionedTable
from civitome.streaming.backfill import NUM_DELIVERIES, backfill_lines, backfill_rows
from civitome.streaming.folder_stream import (
    LARGE_STATE_CONF,
    FolderStream,
    SummaryStream,
)


class StateRollup(SummaryStream):
    """The 17-column state rollup, computed from delimited city files."""

    def _summary(self) -> DataFrame:
        cities = self._delimited_source(CITY_DIALECT, CITY_FIELDS).selectExpr(
            *ROLLUP_FIELDS
        )
        return aggregate_by_state(with_parsed_counts(cities))


class LatestCityFigures(FolderStream):
    """The latest metrics for each city, from Parquet files of corrections.

    The state store retains the latest change per city, including deletes, so a late change never overwrites
    a newer one. Each micro-batch writes only the affected cities. Every ``merge_every`` batches,
    these upserts and deletes are compacted into a full version to bound read cost.
    """

    settings = LARGE_STATE_CONF
    merge_every = 16

    def read(self) -> DataFrame:
        return self._current().selectExpr(*CITY_KEY, "update_id", *CORRECTED_METRICS)

    def _writer(self) -> DataStreamWriter:
        changes = get_latest_changes(self._parquet_source("city_updates"))
        return changes.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, changes: DataFrame, _batch_id: int) -> None:
        self._table.write(changes, CHANGES)
        if len(self._table.since_full()) > self.merge_every:
            self._table.write(self._current(), FULL)

    def _current(self) -> DataFrame:
        return get_latest_changes(self._table.read(self._table.since_full())).filter(
            "NOT is_removal"
        )

    @cached_property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self._table_dir)


def stream_state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill ``StateRollup`` from ``city_lines`` and return the totals used by the ranking reports."""
    states = backfill_lines(
        StateRollup(spark), read_table(spark, tables_dir, "city_lines")
    )
    count_columns = [
        "post_offices_ct",
        "wal_mart_ct",
        "mc_donalds_ct",
        "cars_ct",
        "moto_ct",
    ]
    return states.selectExpr(
        "state", "capital", "pop_2016", "gdp_2016", "area", *count_columns, "agr_area"
    )


def stream_latest_city_metrics(
    spark: SparkSession, tables_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Backfill ``LatestCityFigures`` from ``city_updates``, in order of arrival."""
    updates = read_table(spark, tables_dir, "city_updates")
    stream = LatestCityFigures(spark, state_partitions=state_partitions)
    return backfill_rows(stream, split_by_arrival(updates, NUM_DELIVERIES))
