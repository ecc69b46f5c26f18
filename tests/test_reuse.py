"""Test that each reuse mode takes effect and restores the session state afterwards."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from civitome.analysis.reuse_costs import compare_reuse_costs, reuse_costs_from_sources
from civitome.books import sql
from civitome.plans.concurrent import run_concurrently
from civitome.plans.reuse import ReuseMode, ReuseScope
from civitome.plans.scratch import get_scratch_dir, stage, temporary_stages
from civitome.regional.job import compute_reports
from civitome.sources.tables import read_table
from tests.support import get_file_mtimes, get_physical_plan


@pytest.mark.parametrize(
    ("mode", "after_sharing", "after_three_uses"),
    [("none", 0, 3), ("cache", 0, 1), ("checkpoint", 1, 1), ("checkpoint_lazy", 0, 2)],
)
def test_source_evaluation_count_per_reuse_mode(
    spark, tmp_path, mode, after_sharing, after_three_uses
):
    """A lazy checkpoint evaluates its source twice: once for the first action and once to write the checkpoint."""
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluations(batches):
        evaluation_count.add(1)
        yield from batches

    with ReuseScope(spark, mode, tmp_path) as scope:
        shared_df = scope.share(
            spark.range(0, 10, numPartitions=1).mapInArrow(
                count_evaluations, "id bigint"
            )
        )
        assert evaluation_count.value == after_sharing
        assert bool(get_file_mtimes(tmp_path)) == (mode == "checkpoint")
        assert [shared_df.agg(F.sum("id")).collect()[0][0] for _ in range(3)] == [
            45
        ] * 3
        assert evaluation_count.value == after_three_uses
        assert bool(get_file_mtimes(tmp_path)) == mode.startswith("checkpoint")
        assert ("Range" in get_physical_plan(shared_df.select("id"))) == (
            mode in ("none", "cache")
        )


@pytest.mark.parametrize("mode", ReuseMode)
def test_regional_job_reuses_and_unpersists_both_tables(
    spark, sample_tables, tmp_path, mode
):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    reports = compute_reports(
        read_table(spark, sample_tables.dir, "cities"), mode, str(tmp_path)
    )
    shared_checkpoint_count = 2 if mode.startswith("checkpoint") else 0
    assert len(list(tmp_path.glob("*/rdd-*"))) == len(reports) + shared_checkpoint_count
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.parametrize("mode", ReuseMode)
def test_regional_job_scans_cities_once_unless_reuse_is_disabled(
    spark, sample_tables, mode
):
    cities = read_table(spark, sample_tables.dir, "cities")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    compute_reports(cities.mapInArrow(count_rows, cities.schema), mode)
    assert rows_read.value == cities.count() * (9 if mode == "none" else 1)


def test_small_aggregate_is_cached_in_one_partition(spark):
    with ReuseScope(spark, "cache") as scope:
        counts = scope.share(spark.range(1000).groupBy(F.expr("id % 50")).count())
        assert counts.select(F.spark_partition_id()).distinct().count() == 1


def test_scope_unpersists_on_error_but_preserves_caller_cache(spark):
    scope_cached_df = spark.range(5)
    caller_cached_df = spark.range(6).cache()
    with pytest.raises(ZeroDivisionError), ReuseScope(spark, "cache") as scope:
        scope.share(scope_cached_df)
        scope.share(caller_cached_df)
        raise ZeroDivisionError
    assert scope_cached_df.storageLevel == StorageLevel.NONE
    assert caller_cached_df.storageLevel != StorageLevel.NONE
    caller_cached_df.unpersist()


def test_staged_tables_are_written_to_session_scratch_dir(spark):
    (path,) = stage(spark.range(0, 3, numPartitions=1), "numbers").inputFiles()
    assert get_scratch_dir(spark).removeprefix("file:") in path


def test_local_session_creates_and_reuses_default_scratch_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_scratch_dir(local_session) == get_scratch_dir(local_session) == dirs[1]


def test_cluster_session_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    spark.sparkContext.setLocalProperty("civitome.test", "inherited")
    properties = run_concurrently(
        spark, "ab", lambda _: spark.sparkContext.getLocalProperty("civitome.test")
    )
    assert properties == {"a": "inherited", "b": "inherited"}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [1, 0], lambda divisor: 1 / divisor)


@pytest.mark.parametrize("measure", [compare_reuse_costs, reuse_costs_from_sources])
def test_costs_cover_every_step_of_both_jobs_in_every_mode(
    spark, awkward_tables, measure
):
    costs = measure(spark, awkward_tables.dir).toPandas()
    steps = costs.groupby(["job", "mode"]).size().to_dict()
    assert steps == {
        (job, mode): count
        for job, count in (("ratings", 3), ("regional", 11))
        for mode in ReuseMode
    }
    assert (costs.seconds > 0).all()
    assert costs[costs["mode"] == "none"].speedup.to_numpy() == pytest.approx(1)


def test_temporary_stages_deletes_only_tables_staged_in_its_scope(spark):
    outer_df = stage(spark.range(3), "lasting")
    with temporary_stages(spark):
        temp_df = stage(outer_df, "passing")
        assert temp_df.count() == 3
    assert outer_df.count() == 3
    assert not any(
        Path(urlparse(file).path).parent.exists() for file in temp_df.inputFiles()
    )
