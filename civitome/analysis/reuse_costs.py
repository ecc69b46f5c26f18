"""Benchmark the regional and ratings jobs in every reuse mode, to choose one for a given cluster and dataset."""

import time
from collections.abc import Iterator
from statistics import median

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.books.ratings import COUNTS, counted_columns
from civitome.books.records import generate_records
from civitome.plans.reuse import ReuseMode, ReuseScope
from civitome.regional.job import read_rollup_fields
from civitome.regional.reports import REPORTS, build_report, postal_rates
from civitome.regional.rollup import aggregate_by_state
from civitome.sources.line_archive import restore_files
from civitome.sources.tables import read_table


def benchmark_reuse_modes(
    cities: DataFrame, records: DataFrame, repeats: int = 1
) -> DataFrame:
    """Time each step of the ``regional`` and ``ratings`` jobs in each reuse mode, in seconds.

    ``job_seconds`` is the sum over a job's steps and ``speedup`` is relative to mode ``none``. Caching
    and lazy checkpointing incur most of their cost in the first step that reads the data.

    Each job is warmed up first, and no persisted data carries over between modes. With ``repeats`` above
    1 the mode order rotates on each repeat and medians are reported.
    """
    spark = cities.sparkSession
    modes = list(ReuseMode)
    timings: dict[tuple[str, str, int, str], list[float]] = {}
    for job, run_steps, source in (
        ("regional", _run_regional_steps, cities),
        ("ratings", _run_rating_steps, records),
    ):
        with ReuseScope(spark, ReuseMode.CHECKPOINT) as scope:
            list(run_steps(source, scope))
        for iteration in range(repeats):
            offset = iteration % len(modes)
            for mode in modes[offset:] + modes[:offset]:
                with ReuseScope(spark, mode) as scope:
                    for step_no, (step, seconds) in enumerate(
                        _time_steps(run_steps(source, scope)), start=1
                    ):
                        timings.setdefault((job, mode.value, step_no, step), []).append(
                            seconds
                        )

    columns = ("job", "mode", "step_no", "step", "seconds")
    rows = [
        dict(zip(columns, (*key, median(durations))))
        for key, durations in timings.items()
    ]
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .withColumn("job_seconds", F.expr("sum(seconds) OVER (PARTITION BY job, mode)"))
        .withColumn(
            "speedup",
            F.expr(
                "sum(if(mode = 'none', seconds, 0)) OVER (PARTITION BY job) / job_seconds"
            ),
        )
        .orderBy("job", "job_seconds", "step_no")
    )


def _run_regional_steps(cities: DataFrame, scope: ReuseScope) -> Iterator[str]:
    """Run the regional job, yielding the name of each step as it completes."""
    states = scope.share(aggregate_by_state(cities))
    yield "share_rollup"
    postal = scope.share(postal_rates(states))
    yield "share_postal"
    for name in REPORTS:
        _force_evaluation(build_report(name, states, postal))
        yield name


def _run_rating_steps(records: DataFrame, scope: ReuseScope) -> Iterator[str]:
    """Run the ratings job, yielding the name of each step as it completes."""
    selection = scope.share(counted_columns(records))
    yield "share_selection"
    for dimension, count_fn in COUNTS.items():
        _force_evaluation(count_fn(selection))
        yield f"count_by_{dimension}"


def _force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` with the ``noop`` sink, so the only writes timed are those made by the reuse mode."""
    df.write.format("noop").mode("append").save()


def _time_steps(steps: Iterator[str]) -> Iterator[tuple[str, float]]:
    start_time = time.perf_counter()
    for step in steps:
        yield step, time.perf_counter() - start_time
        start_time = time.perf_counter()


def compare_reuse_costs(
    spark: SparkSession, tables_dir: str, repeats: int = 1
) -> DataFrame:
    """Benchmark the reuse modes on ``cities`` and ``book_records``, listing each job's fastest mode first."""
    cities = read_table(spark, tables_dir, "cities")
    return benchmark_reuse_modes(
        cities, read_table(spark, tables_dir, "book_records"), repeats
    )


def reuse_costs_from_sources(
    spark: SparkSession, tables_dir: str, repeats: int = 1
) -> DataFrame:
    """Benchmark the reuse modes where recomputation is expensive: on ``city_lines`` files and generated records."""
    cities = read_rollup_fields(spark, restore_files(spark, tables_dir, "city_lines"))
    return benchmark_reuse_modes(cities, generate_records(spark, tables_dir), repeats)
