"""Test that the models outperform their baselines on held-out rows and handle degenerate input."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitome.books.coauthors import author_influence
from civitome.models import city_labels
from civitome.models.peer_groups import cluster_cities, cluster_peer_groups
from civitome.models.tastes import predict_ratings
from civitome.models.vehicles import estimate_missing_vehicles, impute_vehicle_counts
from civitome.schemas import TABLES
from civitome.sources.tables import read_table
from tests import brute_force
from tests.support import Tables, assert_same_rows, make_df, collect_tuples


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def test_development_index_beats_mean_baseline(spark, sample_tables):
    predictions, evaluation = city_labels.estimate_development(
        read_table(spark, sample_tables.dir, "cities")
    )
    predicted = {
        row.row_id: row.predicted for row in predictions.filter("held_out").collect()
    }
    labelled_rows = sample_tables.rows(
        "SELECT row_id, idhm FROM cities WHERE idhm BETWEEN 0 AND 1"
    )
    train_mean = np.mean([value for row_id, value in labelled_rows if row_id % 5])
    held_out = [(row_id, value) for row_id, value in labelled_rows if row_id % 5 == 0]
    assert evaluation.error == pytest.approx(
        rmse(predicted[row_id] - value for row_id, value in held_out)
    )
    assert evaluation.baseline_error == pytest.approx(
        rmse(train_mean - value for _, value in held_out)
    )
    assert evaluation.error <= 0.7 * evaluation.baseline_error


def test_settlement_type_beats_majority_class_baseline(spark, sample_tables):
    predictions, evaluation = city_labels.estimate_settlement_type(
        read_table(spark, sample_tables.dir, "cities")
    )
    predicted = {
        row.row_id: row.predicted for row in predictions.filter("held_out").collect()
    }
    held_out = sample_tables.rows(
        "SELECT row_id, rural_urban kind FROM cities WHERE row_id % 5 = 0 AND kind NOT NULL"
    )
    assert evaluation.error == pytest.approx(
        np.mean([predicted[row_id] != label for row_id, label in held_out])
    )
    assert evaluation.error <= 0.75 * evaluation.baseline_error


@pytest.mark.parametrize(
    ("estimate", "column", "other", "is_allowed"),
    [
        (city_labels.estimate_development, "idhm", 0.0, lambda value: 0 <= value <= 1),
        (
            city_labels.estimate_settlement_type,
            "rural_urban",
            "new",
            {"urban", "rural", "Urban", ""}.__contains__,
        ),
    ],
    ids=["development", "settlement"],
)
def test_predicts_every_city_without_leaking_held_out_labels(
    spark, awkward_tables, estimate, column, other, is_allowed
):
    cities = read_table(spark, awkward_tables.dir, "cities")
    predictions = collect_tuples(estimate(cities)[0])
    assert len(predictions) == cities.count()
    assert all(
        held_out == (row_id % 5 == 0) and is_allowed(value)
        for row_id, held_out, value in predictions
    )
    relabelled = cities.withColumn(
        column, F.when(cities.row_id % 5 == 0, other).otherwise(cities[column])
    )
    assert_same_rows(collect_tuples(estimate(relabelled)[0]), predictions)


def test_classifier_handles_high_cardinality_label_noise(spark):
    cities = [
        {"row_id": n, "rural_urban": "urban" if n % 2 else f"junk {n}"}
        for n in range(400)
    ]
    predictions, _ = city_labels.estimate_settlement_type(
        make_df(spark, "cities", cities)
    )
    assert {row.predicted for row in predictions.collect()} == {"urban"}


def test_classifier_learns_separable_minority_class_among_many_classes(spark):
    villages = [(f"village {n // 40}", 900, 1) for n in range(40 * 150)]
    rows = enumerate(villages + [("metro", 800_000 + n, 10) for n in range(29)])
    labelled_rows = [
        {
            "row_id": n,
            "rural_urban": label,
            "pop_gdp": pop,
            "area": "300",
            "ibge_du": 10,
            "ibge_du_urban": urban_units,
        }
        for n, (label, pop, urban_units) in rows
    ]
    predictions, _ = city_labels.estimate_settlement_type(
        make_df(spark, "cities", labelled_rows)
    )
    assert {
        row.predicted
        for row in predictions.filter(f"row_id >= {len(villages)}").collect()
    } == {"metro"}


def test_settlement_type_does_not_depend_on_partitioning(spark, sample_tables):
    cities = read_table(spark, sample_tables.dir, "cities").withColumn(
        "copy", F.explode(F.lit(list(range(10))))
    )
    cities = cities.withColumns(
        {
            "row_id": F.expr("row_id * 10 + copy"),
            "pop_gdp": F.expr("pop_gdp * (copy + 1)"),
        }
    )
    first, second = (
        city_labels.estimate_settlement_type(cities.repartition(partitions))[0]
        for partitions in (2, 7)
    )
    assert_same_rows(collect_tuples(first), collect_tuples(second))


@pytest.mark.parametrize(
    ("labels", "index", "kinds"),
    [
        ([], 0.5, {None}),
        ([(0.25, "urban")], 0.25, {"urban"}),
        ([(0.25, "urban"), (0.5, "rural")], 0.375, {"rural"}),
    ],
    ids=["no label", "one label", "no figure"],
)
def test_models_handle_missing_features_and_few_labels(spark, labels, index, kinds):
    labelled_rows = [
        {"row_id": n, "idhm": idhm, "rural_urban": kind}
        for n, (idhm, kind) in enumerate(labels, start=1)
    ]
    cities = make_df(spark, "cities", [{"row_id": 0}, *labelled_rows])
    predicted_indexes = [
        row.predicted for row in city_labels.estimate_development(cities)[0].collect()
    ]
    assert predicted_indexes == pytest.approx([index] * (len(labels) + 1))
    assert {
        row.predicted
        for row in city_labels.estimate_settlement_type(cities)[0].collect()
    } == kinds


@pytest.mark.parametrize(
    "cars",
    ["cars", "if(row_id % 300 = 0, cars * row_id, cars)"],
    ids=["as listed", "outliers"],
)
def test_peer_group_cost_is_close_to_converged_kmeans(spark, sample_tables, cars):
    features_sql = f"""
        SELECT row_id, ln(pop_gdp), ln(gdp_capita), idhm, ibge_du_urban / ibge_du, {cars} / pop_gdp FROM cities
        WHERE pop_gdp > 0 AND gdp_capita > 0 AND isfinite(idhm + ibge_du_urban / ibge_du + cars) ORDER BY row_id"""
    expected = np.array(sample_tables.rows(features_sql))
    points = (expected[:, 1:] - expected[:, 1:].mean(axis=0)) / expected[:, 1:].std(
        axis=0
    )
    cities = read_table(spark, sample_tables.dir, "cities").withColumn(
        "cars", F.expr(cars)
    )
    row_ids, labels, distances = np.array(
        sorted(collect_tuples(cluster_peer_groups(cities)))
    ).T

    assert list(row_ids) == list(expected[:, 0]) and set(labels) == set(range(8))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels.astype(int)], axis=1)
    )
    assert np.mean(brute_force.nearest_centre(points, centroids) == labels) >= 0.98
    assert (distances**2).sum() <= 1.1 * min(
        brute_force.kmeans_cost(points, 8, seed) for seed in range(10)
    )


def test_clustering_excludes_cities_with_undefined_features(spark, awkward_tables):
    valid_ids_sql = """
        SELECT row_id FROM cities
        WHERE pop_gdp > 0 AND gdp_capita > 0 AND ibge_du <> 0 AND isfinite(gdp_capita + idhm + ibge_du_urban + cars)"""
    clusters = cluster_cities(spark, awkward_tables.dir)
    awkward_tables.assert_gives(
        clusters.filter("distance < 100").select("row_id"), valid_ids_sql
    )
    assert {row.cluster_no for row in clusters.collect()} == set(range(8))


@pytest.mark.parametrize("different", [1, 3, 8, 9])
def test_cluster_count_is_min_of_distinct_points_and_k(spark, different):
    sizes = [10 + n for n in range(different - 1)] + [5_000_000] * 200
    defaults = {
        "gdp_capita": 0.1,
        "idhm": 0.7,
        "ibge_du": 3,
        "ibge_du_urban": 1,
        "cars": 0,
    }
    cities = make_df(
        spark,
        "cities",
        [{"row_id": n, "pop_gdp": size, **defaults} for n, size in enumerate(sizes)],
    )
    assignments = {
        (sizes[row.row_id], row.cluster_no)
        for row in cluster_peer_groups(cities).collect()
    }
    assert len(assignments) == different
    assert len({cluster_id for _, cluster_id in assignments}) == min(different, 8)


def test_vehicle_estimates_match_least_squares_fit(spark, tables):
    expected = []
    for target_col in ("cars", "motorcycles"):
        from_clause = (
            "FROM cities WHERE pop_gdp > 0 AND gdp_capita > 0 AND isfinite(gdp_capita)"
        )
        regressors = "1, ln(pop_gdp), ln(gdp_capita)"
        train_rows = np.array(
            tables.rows(
                f"SELECT ln({target_col}), {regressors} {from_clause} AND {target_col} > 0"
            )
        )
        coefficients = np.linalg.lstsq(train_rows[:, 1:], train_rows[:, 0])[0]
        rows_to_impute = tables.rows(
            f"SELECT row_id, {regressors} {from_clause} AND {target_col} IS NULL"
        )
        expected += [
            (row_id, target_col, math.exp(coefficients @ features))
            for row_id, *features in rows_to_impute
        ]
    assert expected
    assert_same_rows(collect_tuples(impute_vehicle_counts(spark, tables.dir)), expected)


@pytest.mark.parametrize(
    "known",
    [
        [],
        [(10, 2.0), (30, 9.0)],
        [(10, 0.1), (20, 0.1), (70, 0.1)],
        [(10, 30.0), (20, 60.0), (70, 210.0)],
    ],
    ids=["no rows", "two rows", "constant", "collinear"],
)
def test_vehicle_estimate_is_null_when_fit_is_rank_deficient(spark, known):
    rows = [
        {"pop_gdp": pop, "gdp_capita": gdp_capita, "cars": pop, "motorcycles": 0}
        for pop, gdp_capita in known
    ]
    cities = make_df(
        spark,
        "cities",
        [*rows, {"row_id": 1, "pop_gdp": 5, "gdp_capita": 5.0, "motorcycles": 0}],
    )
    assert collect_tuples(estimate_missing_vehicles(cities)) == [(1, "cars", None)]


EVENTS = "SELECT DISTINCT event_id, name, title, rating FROM rating_feed WHERE name NOT NULL AND title NOT NULL"


def test_rating_predictions_beat_mean_baseline(spark, sample_tables, capsys):
    predicted = dict(collect_tuples(predict_ratings(spark, sample_tables.dir)))
    ratings = [
        (event, rating)
        for event, *_, rating in sample_tables.rows(
            f"{EVENTS} AND rating BETWEEN 3 AND 6"
        )
    ]
    [(train_mean,)] = sample_tables.rows("SELECT avg(rating) FROM book_records")
    model_rmse = rmse(predicted[event] - rating for event, rating in ratings)
    baseline_rmse = rmse(train_mean - rating for _, rating in ratings)
    assert model_rmse <= 0.9 * baseline_rmse
    assert f"{model_rmse:.4f} (baseline {baseline_rmse:.4f})" in capsys.readouterr().out


def test_each_event_has_one_prediction_determined_by_reader_and_title(
    spark, awkward_tables, as_if_large
):
    predictions = collect_tuples(predict_ratings(spark, awkward_tables.dir))
    events = awkward_tables.rows(EVENTS)
    assert sorted(event for event, _ in predictions) == sorted(
        event for event, *_ in events
    )
    assert all(3 <= value <= 6 for _, value in predictions)
    pair_predictions = {
        (name, title, dict(predictions)[event]) for event, name, title, _ in events
    }
    assert len(pair_predictions) == len({(name, title) for _, name, title, _ in events})


def test_feed_ratings_do_not_leak_into_predictions(spark, awkward_tables, tmp_path):
    rows_by_table = {name: awkward_tables.rows(f"FROM {name}") for name in TABLES}
    rows_by_table["rating_feed"] = awkward_tables.rows(
        "SELECT * REPLACE (3 AS rating) FROM rating_feed"
    )
    modified_tables = Tables.write(tmp_path, rows_by_table)
    assert_same_rows(
        collect_tuples(predict_ratings(spark, modified_tables.dir)),
        collect_tuples(predict_ratings(spark, awkward_tables.dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        city_labels.predict_development_index,
        city_labels.classify_settlement_type,
        cluster_cities,
        impute_vehicle_counts,
        predict_ratings,
        author_influence,
    ],
)
def test_returns_empty_result_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables.dir).collect() == []
