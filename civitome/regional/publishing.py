"""Publish the state reports as tables, resuming from where a previous run stopped."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civitome.plans.concurrent import run_concurrently
from civitome.plans.scratch import new_folder
from civitome.regional.reports import REPORTS, build_report, combine_reports
from civitome.regional.rollup import aggregate_by_state
from civitome.sources.tables import read_table
from civitome.sources.versioned import VersionedTable


class ReportPublisher:
    """Publishes one edition of the reports to a folder containing the roll-up and one table per report.

    Progress is tracked solely through the folder's contents. A Spark checkpoint would not work
    here, because only the application that wrote it can locate it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._rollup = VersionedTable(spark, f"{folder}/state_rollup")
        self._reports = {
            name: VersionedTable(spark, f"{folder}/{name}") for name in REPORTS
        }

    def publish(
        self, load_cities: Callable[[], DataFrame], names: Collection[str] = REPORTS
    ) -> list[str]:
        """Write any of the named reports that are not yet published and return their names.

        ``load_cities`` is called only if no roll-up has been committed yet.
        """
        pending_names = [name for name in names if not self._reports[name].exists()]
        if pending_names:
            states_df = self._stored_rollup(load_cities)
            run_concurrently(
                self._spark,
                pending_names,
                lambda name: self._reports[name].write(build_report(name, states_df)),
            )
        return pending_names

    def read(self) -> dict[str, DataFrame]:
        """Read all nine report tables. Raises ``FileNotFoundError`` if any is not yet published."""
        return run_concurrently(
            self._spark, REPORTS, lambda name: self._reports[name].read()
        )

    def _stored_rollup(self, load_cities: Callable[[], DataFrame]) -> DataFrame:
        return (
            self._rollup.read()
            if self._rollup.exists()
            else self._rollup.write(aggregate_by_state(load_cities()))
        )


def resume_regional_reports(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the reports on the ``cities`` table in two runs and return the combined result.

    The first run skips the postal reports. The second resumes from the folder's contents and publishes them.
    """
    folder = folder or new_folder(spark, "reports")
    load_cities = partial(read_table, spark, tables_dir, "cities")
    non_postal_names = [
        name for name, report in REPORTS.items() if not report.reads_postal
    ]
    ReportPublisher(spark, folder).publish(load_cities, non_postal_names)
    resumed_publisher = ReportPublisher(spark, folder)
    resumed_publisher.publish(load_cities)
    return combine_reports(resumed_publisher.read())
