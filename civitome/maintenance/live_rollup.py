"""Materialized state rollup, maintained incrementally by applying corrections as deltas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import (
    DECIMAL_SUM_TYPE,
    split_decimal_parts,
    combine_decimal_parts,
    parse_decimal_comma,
)
from civitome.maintenance.corrections import (
    IS_NEWER,
    NULL_VERSION_COLUMNS,
    VERSION_COLUMNS,
    get_pending_changes,
)
from civitome.plans.scratch import new_folder, stage
from civitome.regional.rollup import gdp_per_capita
from civitome.schemas import CITY_KEY, CORRECTED_METRICS
from civitome.sources.deliveries import split_by_arrival
from civitome.sources.tables import read_table
from civitome.sources.versioned import CHANGES, FULL, VersionedTable

_COUNT_ALIASES = {
    "pop_gdp": "pop_2016",
    "post_offices": "post_offices_ct",
    "cars": "cars_ct",
    "motorcycles": "moto_ct",
}

# Measures that can be added and retracted. Non-null counts distinguish a zero sum from a null sum.
_ADDITIVE_COLUMNS = [
    "city_ct",
    *_COUNT_ALIASES,
    "gdp_decimal",
    *(f"{name}_known" for name in CORRECTED_METRICS),
]

# A GDP value that does not fit a decimal cannot be retracted from a floating-point sum, so it is never stored summed.
# Instead, entries and totals are grouped by this value, and ``city_ct`` records how many times it occurs.
_OUTLIER_COLUMN = "gdp_outlier"

# Taken from a city's latest journal entry: its original row count and the version of its latest change.
_STATUS_COLUMNS = ["listed_ct", "revision", *VERSION_COLUMNS]


class IncrementalRollup:
    """State totals backed by a journal of per-city contributions.

    The journal starts with one entry per city. For each changed city, a batch appends one entry that
    retracts the old contribution and one that adds the new one. Only unapplied entries are added to the
    totals, so the cities table is never rescanned and writes scale with the batch size. If a run fails
    between the journal and totals writes, the next run completes it. Every ``merge_every`` batches,
    the journal is compacted to one entry per city.
    """

    merge_every = 16

    def __init__(self, spark: SparkSession, table_dir: str):
        self._journal = VersionedTable(spark, f"{table_dir}/journal")
        self._totals = VersionedTable(spark, f"{table_dir}/totals")

    def create_if_missing(self, cities_df: DataFrame) -> None:
        """Create the rollup from ``cities_df`` if it does not exist."""
        if not self._journal.exists():
            baseline_df = (
                _to_contributions(cities_df.withColumn("city_ct", F.lit(1)))
                .groupBy(*CITY_KEY, _OUTLIER_COLUMN)
                .agg(*_sum_aggregates())
            )
            status_exprs = [
                "sum(city_ct) OVER (PARTITION BY state, city) AS listed_ct",
                "0 AS revision",
                *NULL_VERSION_COLUMNS,
            ]
            self._journal.write(
                baseline_df.selectExpr(
                    *CITY_KEY, *status_exprs, _OUTLIER_COLUMN, *_ADDITIVE_COLUMNS
                ),
                FULL,
            )
        self._post()

    def apply(self, updates_df: DataFrame) -> None:
        """Apply the corrections that are newer than each city's current version."""
        changes_df = get_pending_changes(updates_df)
        entries_df = self._journal.read(self._journal.since_full()).join(
            changes_df, CITY_KEY, "left_semi"
        )
        current_df = stage(_aggregate_journal(entries_df), "balances")
        newer_changes_df = changes_df.join(
            current_df.groupBy(*CITY_KEY).agg(*_latest_aggregates()), CITY_KEY, "left"
        ).filter(IS_NEWER)
        # New metrics apply to all of a city's original rows. A city not in the base table counts as one row.
        status_exprs = [
            "coalesce(listed_ct, 1) AS listed_ct",
            "coalesce(revision, 0) + 1 AS revision",
        ]
        metrics_df = newer_changes_df.selectExpr(*CITY_KEY, *status_exprs, "change.*")
        additions_df = _to_contributions(
            metrics_df.withColumn("city_ct", F.expr("if(is_removal, 0, listed_ct)"))
        )
        superseded_df = current_df.drop(*_STATUS_COLUMNS).join(
            metrics_df.select(*CITY_KEY, *_STATUS_COLUMNS), CITY_KEY
        )
        entry_columns = [*CITY_KEY, *_STATUS_COLUMNS, _OUTLIER_COLUMN]
        retractions_df = superseded_df.filter("city_ct > 0").selectExpr(
            *entry_columns, *(f"-{name} AS {name}" for name in _ADDITIVE_COLUMNS)
        )
        self._journal.write(
            retractions_df.unionByName(
                additions_df.select(*entry_columns, *_ADDITIVE_COLUMNS)
            ),
            CHANGES,
        )
        if len(versions := self._journal.since_full()) > self.merge_every:
            self._journal.write(_aggregate_journal(self._journal.read(versions)), FULL)
        self._post()

    def read(self) -> DataFrame:
        """Return the current totals for each state with at least one city."""
        total_exprs = {
            alias: F.expr(f"if({metric}_known > 0, {metric}, NULL)")
            for metric, alias in _COUNT_ALIASES.items()
        }
        total_exprs["gdp_2016"] = F.when(
            F.expr("gdp_known > 0"),
            combine_decimal_parts(F.col("gdp_decimal"), F.col("outliers")),
        )
        outlier_sum = F.expr(f"sum({_OUTLIER_COLUMN} * city_ct) AS outliers")
        states_df = (
            self._totals.read()
            .groupBy("state")
            .agg(outlier_sum, *_sum_aggregates())
            .withColumns(total_exprs)
        )
        states_df = states_df.selectExpr(
            "state",
            "city_ct",
            "pop_2016",
            "gdp_2016",
            "post_offices_ct",
            "cars_ct",
            "moto_ct",
        )
        return states_df.withColumn(
            "gdp_capita", gdp_per_capita("gdp_2016", "pop_2016")
        )

    def _post(self) -> None:
        """Apply pending journal versions to the totals. The totals' label records the last version applied."""
        totals_version = next(self._totals.history(), None)
        last_applied = int(totals_version.label) if totals_version else 0
        pending_versions = [
            version
            for version in self._journal.since_full()
            if version.number > last_applied
        ]
        if not pending_versions:
            return
        entries_df = self._journal.read(pending_versions).selectExpr(
            "state", _OUTLIER_COLUMN, *_ADDITIVE_COLUMNS
        )
        if pending_versions[-1].label != FULL:
            entries_df = entries_df.unionByName(self._totals.read([totals_version]))
        totals_df = (
            entries_df.groupBy("state", _OUTLIER_COLUMN)
            .agg(*_sum_aggregates())
            .filter("city_ct > 0")
        )
        self._totals.write(totals_df, label=str(pending_versions[0].number))


def _sum_aggregates() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in _ADDITIVE_COLUMNS]


def _latest_aggregates() -> list[Column]:
    return [F.expr(f"max_by({name}, revision) AS {name}") for name in _STATUS_COLUMNS]


def _aggregate_journal(entries_df: DataFrame) -> DataFrame:
    """Aggregate entries to one row per city and outlier value, with the latest status and summed measures."""
    return entries_df.groupBy(*CITY_KEY, _OUTLIER_COLUMN).agg(
        *_latest_aggregates(), *_sum_aggregates()
    )


def _to_contributions(metrics_df: DataFrame) -> DataFrame:
    """Convert the five metrics to additive contributions weighted by ``city_ct``."""
    as_decimal, as_double = split_decimal_parts(F.col("gdp"))
    contribution_exprs = {
        name: f"coalesce({name}, 0L) * city_ct" for name in _COUNT_ALIASES
    }
    contribution_exprs |= {
        f"{name}_known": f"if({name} IS NULL, 0L, city_ct)"
        for name in CORRECTED_METRICS
    }
    contribution_exprs["gdp_decimal"] = (
        f"cast(coalesce(gdp_decimal, 0) * cast(city_ct AS decimal(12, 0)) AS {DECIMAL_SUM_TYPE})"
    )
    return (
        metrics_df.withColumn("gdp", parse_decimal_comma("gdp"))
        .withColumns({"gdp_decimal": as_decimal, _OUTLIER_COLUMN: as_double})
        .withColumns({name: F.expr(expr) for name, expr in contribution_exprs.items()})
    )


def refresh_state_rollup(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the rollup of ``cities`` in ``output_dir`` and apply ``city_updates`` in two batches."""
    rollup = IncrementalRollup(spark, output_dir or new_folder(spark, "live-rollup"))
    rollup.create_if_missing(read_table(spark, tables_dir, "cities"))
    for batch_df in split_by_arrival(read_table(spark, tables_dir, "city_updates"), 2):
        rollup.apply(batch_df)
    return rollup.read()
