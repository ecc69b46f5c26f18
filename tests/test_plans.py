"""Test that the physical plans use scans, shuffles, joins and windows that scale to large inputs."""

import re

import pytest

from civitome.analysis import access, distribution, extracts, indicators
from civitome.books import catalogue, coauthors
from civitome.maintenance import corrections
from civitome.models import vehicles
from civitome.operators.nearest import find_nearest_site
from civitome.quality import consistency, feed, ingest, profile
from civitome.regional import cleaning, reports, rollup
from civitome.sources.tables import read_table
from tests.support import get_physical_plan


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, flags=re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.clean_cities, 0),
        (consistency.check_city_totals, 0),
        (consistency.repair_gdp_scale, 0),
        (catalogue.main_author, 0),
        (rollup.read_states, 1),
        (rollup.state_capital, 1),
        (reports.rank_vehicles, 1),
        (distribution.top_cities_per_state, 1),
        (distribution.approx_city_quantiles, 1),
        (distribution.indicator_correlations, 1),
        (reports.regional_suite, 2),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(
    spark, sample_tables, query, shuffles
):
    plan = get_physical_plan(query(spark, sample_tables.dir))
    assert (count_nodes(plan, "Scan"), count_nodes(plan, "Exchange")) == (1, shuffles)


def test_report_prunes_columns_and_avoids_global_sort(spark, sample_tables):
    plan = get_physical_plan(reports.rank_population(spark, sample_tables.dir))
    assert (
        "ReadSchema: struct<city:string,state:string,capital:int,pop_gdp:int>" in plan
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("query", [distribution.top_cities_per_state])
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_tables, query):
    assert "row_number(), 5, Partial" in get_physical_plan(
        query(spark, sample_tables.dir)
    )


def test_filter_does_not_duplicate_csv_parsing(spark, sample_tables):
    validated = ingest.check_catalogue_lines(
        read_table(spark, sample_tables.dir, "catalogue_lines")
    )
    assert get_physical_plan(validated.filter("verdict = 'ok'")).count("from_csv(") == 1


@pytest.mark.parametrize(
    "query",
    [
        access.nearest_restaurant_city,
        coauthors.coauthor_pairs,
        consistency.duplicate_cities,
        corrections.city_history,
        distribution.city_population_shares,
        distribution.gdp_inequality,
        extracts.sample_cities_by_state,
        indicators.sector_specialisation,
        profile.profile_city_columns,
        vehicles.impute_vehicle_counts,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(
    spark, awkward_tables, as_if_large, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_physical_plan(query(spark, awkward_tables.dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        distribution.city_population_shares,
        distribution.gdp_inequality,
        corrections.city_history,
    ],
)
def test_all_windows_split_hot_keys_into_slices(
    spark, awkward_tables, as_if_large, query
):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_physical_plan(query(spark, awkward_tables.dir)),
    )
    assert windows and all("_slice" in window for window in windows)


def test_nearest_site_join_is_salted_when_all_points_match_one_site(spark, as_if_large):
    query_points = spark.range(60_000).selectExpr(
        "id", "id % 300 / 10D AS lat", "(id DIV 300) / 10D AS long"
    )
    distant_sites = spark.range(1, 400).selectExpr(
        "id", "id % 20 / 10D - 50 AS lat", "(id DIV 20) / 10D - 150 AS long"
    )
    result = find_nearest_site(
        query_points, distant_sites.union(query_points.filter("id = 0"))
    )
    assert re.search(
        r"hashpartitioning\(seeker_cell#\w+, _salt", get_physical_plan(result)
    )
    assert {row.site_id for row in result.collect()} == {0}


def test_state_rollup_hash_aggregates_sums_and_prunes_sort_input(spark, sample_tables):
    nodes = get_physical_plan(rollup.state_rollup(spark, sample_tables.dir)).split(
        "\n\n"
    )
    assert all("HashAggregate" in node for node in nodes if "sum(" in node)
    assert any(
        "ReadSchema: struct<city:string,state:string,capital:int>" in node
        for node in nodes
    )


def test_feed_validation_result_does_not_rescan_feed(spark, sample_tables):
    plan = get_physical_plan(feed.validate_rating_feed(spark, sample_tables.dir))
    assert "rating_feed" not in plan and count_nodes(plan, "Exchange") == 0
