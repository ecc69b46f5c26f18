"""Tests that sketches and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitome.analysis.distribution import PERCENTILES, approx_city_quantiles
from civitome.analysis.extracts import SAMPLE_SEED, sample_cities_by_state
from civitome.books import sql
from civitome.operators.sampling import stratified_sample
from civitome.sources.sql import NUMERIC_CITIES
from civitome.sources.tables import read_table
from tests.support import collect_tuples


def test_approx_quantiles_are_input_values_within_rank_error(spark, tables):
    query = f"""
        SELECT state, measure, list(value ORDER BY value)
        FROM (SELECT state, pop_gdp::DOUBLE AS pop_gdp, area, gdp_capita FROM {NUMERIC_CITIES})
        UNPIVOT (value FOR measure IN (pop_gdp, area, gdp_capita)) WHERE isfinite(value) GROUP BY ALL"""
    groups = {(state, measure): values for state, measure, values in tables.rows(query)}
    actual = collect_tuples(approx_city_quantiles(spark, tables.dir))
    assert {row[:3] for row in actual} == {
        (*group, pct) for group in groups for pct in PERCENTILES
    }
    for state, measure, pct, count, estimate in actual:
        values = groups[state, measure]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(values) and estimate in values
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_samples_ten_percent_per_state_regardless_of_input_order(spark, tables):
    sample = sample_cities_by_state(spark, tables.dir).collect()
    assert {row[:4] for row in sample} <= set(
        tables.rows("SELECT row_id, state, city, pop_gdp FROM cities")
    )
    for state, count in tables.rows(
        "SELECT state, count(*) FROM cities GROUP BY state"
    ):
        weights = {row.row_id: row.weight for row in sample if row.state == state}
        assert (len(weights), sum(weights.values())) == (
            math.ceil(count / 10),
            pytest.approx(count),
        )

    shuffled_df = read_table(spark, tables.dir, "cities").repartition(5, "city")
    resampled_df = stratified_sample(
        shuffled_df, "state", "row_id", 10, SAMPLE_SEED
    ).select("row_id")
    assert sorted(row.row_id for row in resampled_df.collect()) == sorted(
        row.row_id for row in sample
    )


def test_large_stratum_sample_has_exact_size_and_is_uniform(spark):
    df = spark.range(100_001).withColumn("stratum", F.lit("all"))
    sampled_ids = np.sort(
        [row.id for row in stratified_sample(df, "stratum", "id", 10, seed=1).collect()]
    )
    assert len(set(sampled_ids)) == 10_001
    assert abs(
        sampled_ids / 100_001 - np.linspace(0, 1, len(sampled_ids))
    ).max() < 2 / math.sqrt(len(sampled_ids))
