"""End-to-end regional job that builds nine reports from one shared roll-up."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from civitome.plans.reuse import ReuseMode, ReuseScope, union_with_label
from civitome.regional.by_header import parse_fields_by_header
from civitome.regional.cleaning import ROLLUP_FIELDS, with_parsed_counts
from civitome.regional.reports import (
    REPORTS,
    build_report,
    combine_reports,
    postal_rates,
)
from civitome.regional.rollup import preview_states, aggregate_by_state
from civitome.sources.delimited import read_city_files
from civitome.sources.line_archive import archive_files, restore_files
from civitome.sources.tables import read_table


def run_regional_job(
    spark: SparkSession,
    input_dir: str,
    mode: ReuseMode | str = ReuseMode.CHECKPOINT,
    checkpoint_dir: str | None = None,
    infer_types: bool = True,
    preview: bool = True,
    by_header: bool = False,
) -> dict[str, DataFrame]:
    """Compute the nine reports from a folder of city files and return them keyed by name.

    ``preview`` prints ten input rows, their schema and the first five states. That schema is inferred
    in an extra pass unless ``infer_types`` is false; the totals are the same either way. Fields are
    resolved by position, or by the names in each file's header if ``by_header`` is true.
    """
    if preview:
        cities_df = read_city_files(spark, input_dir, infer_types)
        cities_df.show(10)
        cities_df.printSchema()
    return compute_reports(
        read_rollup_fields(spark, input_dir, by_header),
        mode,
        checkpoint_dir,
        preview=preview,
    )


def read_rollup_fields(
    spark: SparkSession, input_dir: str, by_header: bool = False
) -> DataFrame:
    """Read the roll-up fields from a folder of city files without schema inference."""
    if by_header:
        return parse_fields_by_header(archive_files(spark, input_dir))
    return with_parsed_counts(
        read_city_files(spark, input_dir, infer_types=False).selectExpr(*ROLLUP_FIELDS)
    )


def compute_reports(
    cities_df: DataFrame,
    mode: ReuseMode | str = ReuseMode.CHECKPOINT,
    checkpoint_dir: str | None = None,
    names: Collection[str] = REPORTS,
    preview: bool = False,
) -> dict[str, DataFrame]:
    """Materialise the named reports from a city table, each sorted by rank.

    The roll-up and the postal table derived from it are reused according to ``mode`` and released
    before returning. Every mode except ``none`` scans the input once.
    """
    with ReuseScope(cities_df.sparkSession, mode, checkpoint_dir) as scope:
        states_df = scope.share(aggregate_by_state(cities_df))
        if preview:
            preview_states(states_df).show()
        postal_df = scope.share(postal_rates(states_df))
        # Run a postal report first, because it materialises both shared DataFrames.
        ordered_names = sorted(names, key=lambda name: not REPORTS[name].reads_postal)
        reports = scope.deliver_each(
            ordered_names, lambda name: build_report(name, states_df, postal_df)
        )
    return {name: reports[name] for name in names}


def regional_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job on the files archived in ``city_lines`` and combine its nine reports into one DataFrame."""
    return combine_reports(
        run_regional_job(spark, restore_files(spark, tables_dir, "city_lines"))
    )


def regional_statistics_all_modes(
    spark: SparkSession, tables_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Compute the nine reports in each reuse mode, starting from the ``cities`` table every time."""
    cities_df = read_table(spark, tables_dir, "cities")
    return union_with_label(
        {
            mode: combine_reports(compute_reports(cities_df, mode, checkpoint_dir))
            for mode in ReuseMode
        },
        "mode",
    )


def reports_recomputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the reports without reuse, using nine column-pruned scans of ``cities``."""
    return combine_reports(
        compute_reports(read_table(spark, tables_dir, "cities"), ReuseMode.NONE)
    )


def reports_from_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the reports from a roll-up of ``cities`` cached on the executors."""
    return combine_reports(
        compute_reports(read_table(spark, tables_dir, "cities"), ReuseMode.CACHE)
    )


def reports_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the reports from a roll-up of ``cities`` eagerly checkpointed to shared storage."""
    return combine_reports(
        compute_reports(read_table(spark, tables_dir, "cities"), ReuseMode.CHECKPOINT)
    )


def reports_from_lazy_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the reports from a lazily checkpointed roll-up of ``cities``; the first report triggers the write."""
    return combine_reports(
        compute_reports(
            read_table(spark, tables_dir, "cities"), ReuseMode.CHECKPOINT_LAZY
        )
    )


def postal_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute only the two postal reports, caching both the roll-up and the postal table derived from it."""
    names = [name for name, report in REPORTS.items() if report.reads_postal]
    return combine_reports(
        compute_reports(
            read_table(spark, tables_dir, "cities"), ReuseMode.CACHE, names=names
        )
    )
