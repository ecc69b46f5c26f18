"""Multi-start k-means over all rows.

A single run can converge to a poor local optimum, especially with outliers. So twenty starts are initialised
with k-means++, iterated and scored together: they share each pass over the table, and only their
centres are collected. The best start is then refined. MLlib's k-means can neither share passes
between starts nor accept initial centres, so the passes are plain aggregations.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from civitome.functions.draws import random_bits
from civitome.plans.shipping import ship_package

_NUM_STARTS = 20
_INIT_ITERATIONS = 5

# Refinement stops when less than this fraction of the rows would change cluster.
_CONVERGENCE_THRESHOLD = 0.01

# Squared distances up to this value are treated as rounding error.
_SQUARED_DISTANCE_EPSILON = 1e-18


def kmeans(
    points: DataFrame, features: Sequence[str], id_col: str, k: int, seed: int
) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to the mean of that cluster's rows.

    There must be at least one row. The features must be non-null and scaled to mean 0 and a standard
    deviation of 1 or 0. Fewer than ``k`` clusters are used only if there are fewer distinct points.
    """
    centres = _select_initial_centres(points, features, id_col, k, seed)
    # The centres whose cluster assignments were averaged to get the current centres, if any.
    prev_centres = None
    while True:
        prev_assigned = (
            points.withColumn("was", F.lit(-1))
            if prev_centres is None
            else _assign_clusters(points, features, prev_centres, "was")
        )
        assigned = _assign_clusters(prev_assigned, features, centres, "now")
        agg_exprs = [
            F.expr("count(*) AS size"),
            F.expr("count_if(now <> was) AS moved"),
            *map(F.avg, features),
        ]
        clusters = sorted(assigned.groupBy("now").agg(*agg_exprs).collect())
        means = np.array([row[-len(features) :] for row in clusters])

        if len(means) < k and (
            farthest_point := _find_farthest_point(points, features, means)
        ):
            prev_centres = None
            centres = np.vstack([means, farthest_point])
        elif sum(row.moved for row in clusters) >= _CONVERGENCE_THRESHOLD * sum(
            row.size for row in clusters
        ):
            prev_centres = centres if len(means) == len(centres) else None
            centres = means
        else:
            return assigned.selectExpr(
                *points.columns, "was AS cluster_no", "sqrt(squares[was]) AS distance"
            )


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, output_col: str
) -> DataFrame:
    """Add the squared distances to all centres as ``squares`` and the nearest centre's index as ``output_col``."""
    sq_dist_exprs = (
        " + ".join(
            f"pow({name} - {value}D, 2)" for name, value in zip(features, centre)
        )
        for centre in centres
    )
    with_distances = points.withColumn(
        "squares", F.expr(f"array({', '.join(sq_dist_exprs)})")
    )
    return with_distances.withColumn(
        output_col, F.expr("int(array_position(squares, array_min(squares)) - 1)")
    )


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> Row | None:
    """Return the point farthest from its nearest centre, or None if every point coincides with a centre."""
    with_distances = _assign_clusters(points, features, centres, "now").withColumn(
        "gap", F.array_min("squares")
    )
    return (
        with_distances.filter(F.col("gap") > _SQUARED_DISTANCE_EPSILON)
        .orderBy(F.desc("gap"), *features)
        .select(*features)
        .first()
    )


def _select_initial_centres(
    points: DataFrame, features: Sequence[str], id_col: str, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost start's centres after a few passes. Candidates are indexed by start, cluster, feature."""
    ship_package(points.sparkSession)
    vectors = points.select(
        F.array(*features).cast("array<double>").alias("point"),
        F.col(id_col).alias("identity"),
    )
    centres = _init_kmeans_plus_plus(vectors, len(features), k, seed)
    for _ in range(_INIT_ITERATIONS):
        partial_sums = vectors.select("point").mapInArrow(
            partial(_cluster_sums, centres=centres), "place bigint, value double"
        )
        totals = np.array(
            [
                row[1]
                for row in sorted(partial_sums.groupBy("place").sum("value").collect())
            ]
        )
        sizes, costs, sums = np.split(
            totals.reshape(*centres.shape[:2], -1), [1, 2], axis=2
        )
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres[costs.sum(axis=(1, 2)).argmin()]


def _init_kmeans_plus_plus(
    vectors: DataFrame, n_features: int, k: int, seed: int
) -> np.ndarray:
    """Sample one new centre per start in each pass, weighted by squared distance to the nearest existing centre."""
    centres = np.zeros((_NUM_STARTS, 0, n_features))
    for step in range(k):
        bits = random_bits("identity", seed, f"kmeans {step}")
        draws = F.transform(
            F.lit(list(range(_NUM_STARTS))), lambda start: F.xxhash64(bits, start)
        )
        with_draws = vectors.select("point", draws.alias("draws"))
        candidates = with_draws.mapInArrow(
            partial(_sample_centre_candidates, centres=centres),
            "start int, time double, point array<double>",
        )
        new_centres = sorted(
            candidates.groupBy("start")
            .agg(F.expr("min(struct(time, point)).point"))
            .collect()
        )
        if len(new_centres) < _NUM_STARTS:
            break
        centres = np.concatenate(
            [centres, np.array([[row[1]] for row in new_centres])], axis=1
        )
    return centres


def _sample_centre_candidates(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the row with the smallest exponential sampling key per batch and start, favouring distant rows."""
    for batch in batches:
        x = _to_matrix(batch["point"])
        weights = (
            _squared_distances(x, centres).min(axis=2)
            if centres.size
            else np.ones((len(x), _NUM_STARTS))
        )
        uniform = ((_to_matrix(batch["draws"]).view(np.uint64) >> 11) + 1) / 2.0**53
        sampling_keys = np.where(
            weights > _SQUARED_DISTANCE_EPSILON,
            -np.log(uniform) / np.maximum(weights, _SQUARED_DISTANCE_EPSILON),
            np.inf,
        )
        starts = np.flatnonzero(np.isfinite(sampling_keys).any(axis=0)).astype(np.int32)
        row_indices = sampling_keys.argmin(axis=0)[starts]
        yield pa.record_batch(
            {
                "start": starts,
                "time": sampling_keys[row_indices, starts],
                "point": batch["point"].take(row_indices),
            }
        )


def _cluster_sums(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's size, cost and feature sums for every cluster of every start, as one flat array."""
    n_starts, n_clusters, n_features = centres.shape
    totals = np.zeros((n_starts * n_clusters, 2 + n_features))
    for batch in batches:
        x = _to_matrix(batch["point"])
        sq_distances = _squared_distances(x, centres)
        clusters = (
            sq_distances.argmin(axis=2) + n_clusters * np.arange(n_starts)
        ).ravel()
        for stat_idx, weights in enumerate(
            [None, sq_distances.min(axis=2).ravel(), *x.T.repeat(n_starts, axis=1)]
        ):
            totals[:, stat_idx] += np.bincount(clusters, weights, len(totals))
    yield pa.record_batch({"place": np.arange(totals.size), "value": totals.ravel()})


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (values[:, None, None] - centres[:, :, feature_idx]) ** 2
        for feature_idx, values in enumerate(x.T)
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
