"""Test the generic operators against brute-force implementations on adversarial inputs."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitome.books import sql
from civitome.books.coauthors import author_influence, count_shared_books
from civitome.operators import nearest as nearest_module
from civitome.operators import pagerank as pagerank_module
from civitome.operators.clipping import sigma_clip
from civitome.operators.components import connected_components
from civitome.operators.frequent import find_frequent_values
from civitome.operators.kmeans import kmeans
from civitome.operators.nearest import find_nearest_site
from civitome.operators.ordered import with_running_totals, with_next_value
from civitome.operators.reach import compute_reachability
from civitome.operators.skew import profile_key, salted_join
from civitome.plans.settings import session_settings
from civitome.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id DIV 10 END AS key"
    return spark.range(0, 2400, numPartitions=8).selectExpr(
        "id", key_expr, "id * 7919 % 101 AS amount"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup = make_df(
        spark,
        "key bigint, note string",
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (-1, "e")],
    )
    key_profile = profile_key(skewed, "key")
    assert len(key_profile.hot) == 2
    assert_same_rows(
        collect_tuples(salted_join(skewed, lookup, key_profile, how)),
        collect_tuples(skewed.join(lookup, "key", how)),
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, skewed, profile_key(skewed, "key"), "full")


def test_salted_join_distributes_hot_keys_evenly(spark, skewed, as_if_large):
    joined = salted_join(
        skewed, spark.range(300).toDF("key"), profile_key(skewed, "key"), "left"
    )
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1.3 * 2400 / 8


def test_salted_join_balances_partitions_when_hot_keys_exceed_limit(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr("civitome.operators.skew._MAX_HOT_KEYS", 1)
    lookup = spark.range(300).selectExpr("id AS key", "-id AS note")
    joined = salted_join(skewed, lookup, profile_key(skewed, "key"), "left")
    assert_same_rows(
        collect_tuples(joined), collect_tuples(skewed.join(lookup, "key", "left"))
    )
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1.3 * 2400 / 8


def test_detects_hot_keys_with_default_settings(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert collect_tuples(df.filter(profile_key(df, "key").is_hot).distinct()) == [
        (-1,)
    ]


@pytest.mark.parametrize("room", [1000, 1], ids=["hot keys listed", "too many to list"])
def test_sliced_windows_match_plain_windows(skewed, as_if_large, monkeypatch, room):
    monkeypatch.setattr("civitome.operators.skew._MAX_HOT_KEYS", room)
    key_profile = profile_key(skewed, "key")
    assert key_profile.lists_all_hot == (room > 1)
    totals = with_running_totals(
        skewed, key_profile, [F.desc("amount"), "id"], sums=F.col("amount")
    )
    expected = skewed.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY key ORDER BY amount DESC, id)",
        "sum(amount) OVER (PARTITION BY key)",
    )
    assert_same_rows(collect_tuples(totals), collect_tuples(expected))

    expected = skewed.selectExpr(
        "*", "lead(id) OVER (PARTITION BY key ORDER BY amount, id)"
    )
    assert_same_rows(
        collect_tuples(
            with_next_value(skewed, key_profile, ["amount", "id"], "id", "next")
        ),
        collect_tuples(expected),
    )


def test_frequent_values_threshold_is_inclusive(spark):
    df = spark.range(7000).selectExpr(
        "CASE WHEN id < 490 THEN -1 WHEN id < 979 THEN -2 ELSE id END AS value"
    )
    assert collect_tuples(find_frequent_values(df, "value", 0.07)) == [(-1, 490, 7000)]


def test_connected_components_on_chain_star_and_sparse_graph(
    spark, as_if_large, monkeypatch
):
    rng = Random(1)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    rng.shuffle(edges)
    monkeypatch.setattr("civitome.operators.components._EDGES_AT_ONCE", 20)
    nodes_by_component = defaultdict(set)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        for node, component in collect_tuples(
            connected_components(make_df(spark, "a bigint, b bigint", edges))
        ):
            nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )


def test_reachability_does_not_expand_large_set_into_pairs(spark, as_if_large):
    members = make_df(
        spark,
        "set string, member int",
        [("huge", n) for n in range(300)] + [("duo", 0), ("duo", -1)],
    )
    result = compute_reachability(members.withColumnRenamed("member", "owner"), members)
    assert result.crowds.count() == 300
    assert set(collect_tuples(result.paths)) == {
        (0, 0, True),
        (0, -1, False),
        (-1, 0, False),
        (-1, -1, False),
    }


def test_reachability_output_size_is_linear_for_large_overlapping_sets(spark):
    members = spark.range(15_000).selectExpr(
        "id DIV 5000 AS set", "id % 5000 + 100 * (id DIV 5000) AS member"
    )
    result = compute_reachability(members.withColumnRenamed("member", "owner"), members)
    assert (
        sum(df.count() for df in (result.paths, result.crowds, result.crowd_members))
        < 4 * 15_000
    )


def test_pagerank_graph_keeps_one_row_per_member_of_large_set(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(pagerank_module, "NEIGHBOURS_PER_ROW", 16)
    graph = pagerank_module._Graph(
        make_df(spark, "set string, member bigint", [("huge", n) for n in range(300)])
    )
    assert collect_tuples(graph.nodes.select("degree", "parts").distinct()) == [
        (299, 1)
    ]


def assert_scores(actual: list[tuple], members: list[tuple]) -> None:
    expected = brute_force.pagerank(members)
    assert {member: degree for member, degree, _ in actual} == {
        member: row[0] for member, row in expected.items()
    }
    assert [score for *_, score in actual] == pytest.approx(
        [expected[row[0]][1] for row in actual], rel=1e-3
    )


def test_pagerank_on_hub_chain_and_large_overlapping_sets(
    spark, as_if_large, monkeypatch
):
    members = (
        [("crowd", n) for n in range(30)]
        + [("other crowd", n) for n in range(20, 40)]
        + [("alone", -1)]
    )
    members += [(f"spoke {n}", member) for n in range(100, 250) for member in (0, n)]
    members += [(f"link {n}", member) for n in range(300, 320) for member in (n, n + 1)]
    monkeypatch.setattr(pagerank_module, "NEIGHBOURS_PER_ROW", 16)
    assert_scores(
        collect_tuples(
            pagerank_module.pagerank(
                make_df(spark, "set string, member bigint", members)
            )
        ),
        members,
    )


def test_author_influence_matches_brute_force_pagerank(spark, tables):
    authorships = tables.rows(f"SELECT book_id, author FROM ({sql.AUTHORSHIP})")
    assert_scores(collect_tuples(author_influence(spark, tables.dir)), authorships)


def test_splitting_author_lists_into_blocks_preserves_coauthor_pairs(
    spark, awkward_tables
):
    catalogue = read_table(spark, awkward_tables.dir, "book_catalogue")
    awkward_tables.assert_gives(
        count_shared_books(catalogue, authors_per_block=4), sql.COAUTHOR_PAIRS
    )


def test_sigma_clip_is_exact_for_values_concentrated_in_few_bins(spark):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tails": rng.standard_t(2, 20_000),
        "one bin": 9 + rng.normal(0, 1e-7, 2000),
        "ties": np.round(rng.normal(0, 1, 2000), 1),
        "constant but one": np.array([0.1] * 50 + [0.3]),
        "alone": np.array([-4.0]),
        None: np.concatenate([rng.normal(3, 0.5, 300), rng.normal(10, 0.5, 2500)]),
    }
    rows = [
        (group, index, x)
        for group, values in groups.items()
        for index, x in enumerate(values)
    ]
    clipped = sigma_clip(
        make_df(spark, "name string, place int, x double", rows),
        "name",
        F.col("x"),
        2.5,
    )
    assert {
        (row.name, row.place): row.removed_in_round for row in clipped.collect()
    } == {
        (group, index): removed_in_round
        for group, values in groups.items()
        for index, removed_in_round in enumerate(brute_force.sigma_clip(values, 2.5))
    }


def test_kmeans_finds_singleton_clusters_in_large_input(spark):
    points = spark.range(200_000).selectExpr(
        "id", "if(id < 3, id / 10, id % 2 * 2 - 1) AS x"
    )
    clusters = collect_tuples(
        kmeans(points, ["x"], "id", k=5, seed=0).drop("id").distinct()
    )
    assert sorted(cluster_id for _, cluster_id, _ in clusters) == list(range(5))
    assert all(distance == 0 for *_, distance in clusters)


def make_locations_df(spark, coordinates):
    return make_df(
        spark,
        "id bigint, lat double, long double",
        [(n, *point) for n, point in enumerate(coordinates)],
    )


def test_nearest_site_handles_dense_clusters_poles_and_antimeridian(spark):
    rng = np.random.default_rng(5)

    def generate_points(count: int) -> np.ndarray:
        worldwide = rng.uniform((-90, -180), (90, 180), (count // 10, 2))
        dense_cluster = rng.normal((48, 2), 1e-3, (count, 2))
        polar = rng.uniform((89.9, -180), (90, 180), (count // 4, 2))
        antimeridian = rng.uniform((-1, 179.9), (1, 180), (count // 4, 2))
        antimeridian[::2, 1] *= -1
        return np.concatenate([worldwide, dense_cluster, polar, antimeridian])

    query_points = generate_points(2000)
    sites = generate_points(400)
    actual = sorted(
        collect_tuples(
            find_nearest_site(
                make_locations_df(spark, query_points), make_locations_df(spark, sites)
            )
        )
    )
    distances = [brute_force.distances_km(point, sites) for point in query_points]
    assert [site for _, site, _ in actual] == [row.argmin() for row in distances]
    assert [km for *_, km in actual] == pytest.approx(
        [row.min() for row in distances], abs=1e-8
    )


@pytest.mark.parametrize(
    ("sites", "site", "km"),
    [
        ([], None, None),
        ([(50.0, 50.0), (10.0, 20.0), (10.0, 20.0)], 1, 0.0),
        ([(10.0, 21.0), (10.0, 19.0)], 0, pytest.approx(109.5, abs=0.1)),
        ([(-10.0, -160.0)], 0, pytest.approx(6371 * np.pi)),
    ],
    ids=["no site", "same place", "tie", "antipode"],
)
def test_nearest_site_edge_cases(spark, sites, site, km):
    assert collect_tuples(
        find_nearest_site(
            make_locations_df(spark, [(10.0, 20.0)]), make_locations_df(spark, sites)
        )
    ) == [(0, site, km)]


def test_nearest_site_avoids_all_pairs_comparison_for_points_centimetres_apart(
    spark, monkeypatch
):
    original_comparisons = nearest_module._comparisons
    candidate_dfs = []

    def record_comparisons(locations):
        candidate_dfs.append(original_comparisons(locations))
        return candidate_dfs[-1]

    monkeypatch.setattr(nearest_module, "_comparisons", record_comparisons)
    query_points, sites = np.random.default_rng(6).uniform(
        (10, 20), (10 + 1e-6, 20 + 1e-6), (2, 2000, 2)
    )
    actual = sorted(
        collect_tuples(
            find_nearest_site(
                make_locations_df(spark, query_points), make_locations_df(spark, sites)
            )
        )
    )
    expected_km = [
        brute_force.distances_km(point, sites).min() for point in query_points
    ]
    assert [km for *_, km in actual] == pytest.approx(expected_km, abs=1e-11)
    assert candidate_dfs[0].count() <= 128 * len(query_points)
