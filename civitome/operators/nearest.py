"""Exact nearest-neighbour search on a sphere, at any distance, without a cross join.

Query points and sites are gridded at several resolutions, and the search traverses the two grids
together (the dual-tree method of Gray and Moore, 2000). For each query cell, a site cell is pruned
if its minimum distance exceeds the maximum distance to another site cell. Few candidates remain per cell, and
only their subcells are compared at the next resolution. A query cell with few candidate sites is not subdivided,
so only the points in dense regions reach the finer levels. Distance bounds use bounding boxes of unit vectors,
so the poles and the antimeridian need no special handling.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitome.operators.skew import profile_key, salted_join
from civitome.plans.scratch import stage

EARTH_RADIUS_KM = 6371.0

# A level has 2**level cells per degree. The first is a single cell; the last is at the limit of double precision.
_LEVELS = list(range(-9, 42, 2))

# The traversal skips levels while there are few cells, and stops for a query cell with few candidate sites.
_MAX_INITIAL_CELLS = 128
_SITES_PER_QUERY_POINT = 128

# Chord length tolerance, well above rounding error, so that pruning never breaks a tie. It is under 0.1 µm.
_DISTANCE_TOLERANCE = 1e-14

_AXES = {
    "x": "cos(radians(lat)) * cos(radians(long))",
    "y": "cos(radians(lat)) * sin(radians(long))",
    "z": "sin(radians(lat))",
}

_HAVERSINE = """pow(sin(radians(site_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(site_lat)) * pow(sin(radians(site_long - long) / 2), 2)"""


def find_nearest_site(query_points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return ``id``, ``site_id`` and ``distance_km`` per query point; the last two are null if there are no sites.

    Both inputs have the columns ``id``, ``lat`` and ``long``, in valid degrees. Ties go to the smaller
    site id. Coordinates are deduplicated before the search.
    """
    combined = query_points.withColumn("is_site", F.lit(False)).unionByName(
        sites.withColumn("is_site", F.lit(True))
    )
    distinct = combined.groupBy("is_site", "lat", "long").agg(F.expr("min(id) AS id"))
    places = stage(
        distinct.selectExpr("*", *(f"{sql} AS {axis}" for axis, sql in _AXES.items())),
        "places",
    )
    distance_sql = f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({_HAVERSINE}, 1D)))"
    nearest_expr = F.expr(
        f"min(struct({distance_sql} AS distance_km, site_id)) AS best"
    )
    nearest_sites = _comparisons(places).groupBy("lat", "long").agg(nearest_expr)
    joined = salted_join(
        query_points, nearest_sites, profile_key(query_points, "lat", "long"), "left"
    )
    return joined.select("id", "best.site_id", "best.distance_km")


def _comparisons(places: DataFrame) -> DataFrame:
    """Pair each query point's coordinates with the candidate sites that remain after pruning."""
    pairs, cell_assignments = _refine_cell_pairs(places)
    sites = cell_assignments.filter("is_site").selectExpr(
        *(f"{name} AS site_{name}" for name in ("cell", "id", "lat", "long"))
    )
    query_points = cell_assignments.filter("NOT is_site").selectExpr(
        "cell AS seeker_cell", "lat", "long"
    )
    candidates = salted_join(pairs, sites, profile_key(pairs, "site_cell"))
    return salted_join(
        query_points, candidates, profile_key(query_points, "seeker_cell")
    )


def _refine_cell_pairs(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the leaf cell pairs from all levels, and the points with their ``cell`` at each level they reached."""
    leaf_pairs, cell_assignments = [], []
    pairs, level = None, _LEVELS[0]
    while True:
        parent_level = level
        level = _next_level(places, level)
        cells = places.withColumns(
            {"parent": F.expr(_cell(parent_level)), "cell": F.expr(_cell(level))}
        )
        candidate_pairs = stage(_prune(_subdivide(pairs, cells)), "cell-pairs")
        is_leaf = F.expr(
            f"sites_left <= {_SITES_PER_QUERY_POINT} OR {level == _LEVELS[-1]}"
        )
        leaf_pairs.append(candidate_pairs.filter(is_leaf))
        cell_assignments.append(cells)
        pairs = candidate_pairs.filter(~is_leaf)
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, leaf_pairs), reduce(
                DataFrame.unionByName, cell_assignments
            )
        active_cells = pairs.selectExpr(
            "stack(2, false, seeker_cell, true, site_cell) AS (is_site, cell)"
        ).distinct()
        remaining = salted_join(
            cells, active_cells, profile_key(cells, "is_site", "cell"), "left_semi"
        )
        places = stage(remaining.drop("parent", "cell"), "places")


def _cell(level: int) -> str:
    # Cells whose hashes collide act as one larger cell, which adds candidates but loses none.
    scale = f"{2.0**level}D"
    return (
        f"xxhash64({level}, floor((lat + 90) * {scale}), floor((long + 180) * {scale}))"
    )


def _next_level(places: DataFrame, level: int) -> int:
    """Return the finest level with few occupied cells, advancing at least one level. This affects only performance."""
    finer_levels = _LEVELS[_LEVELS.index(level) + 1 :]
    cells = places.selectExpr(
        f"posexplode(array({', '.join(map(_cell, finer_levels))})) AS (step, cell)"
    )
    cell_counts = cells.groupBy("step").agg(
        F.expr("approx_count_distinct(cell, 0.2) AS cells")
    )
    return finer_levels[
        max(
            (
                row.step
                for row in cell_counts.collect()
                if row.cells <= _MAX_INITIAL_CELLS
            ),
            default=0,
        )
    ]


def _bounding_boxes(cells: DataFrame, side: str) -> DataFrame:
    grouped = cells.groupBy(
        F.expr(f"parent AS {side}_parent"), F.expr(f"cell AS {side}_cell")
    )
    bounds_sql = ", ".join(
        f"{agg_fn}({axis}) AS {agg_fn}_{axis}"
        for axis in _AXES
        for agg_fn in ("min", "max")
    )
    return grouped.agg(F.expr(f"struct({bounds_sql}, count(*) AS size) AS {side}"))


def _subdivide(pairs: DataFrame | None, cells: DataFrame) -> DataFrame:
    """Expand cell pairs into pairs of child bounding boxes, starting from the root cell if ``pairs`` is None."""
    query_boxes = _bounding_boxes(cells.filter("NOT is_site"), "seeker")
    site_boxes = _bounding_boxes(cells.filter("is_site"), "site")
    if pairs is None:
        return query_boxes.join(
            site_boxes.withColumnRenamed("site_parent", "seeker_parent"),
            "seeker_parent",
        )
    # An isolated site can appear in many pairs and become a hot key, so the join is salted.
    parents = pairs.selectExpr(
        "seeker_cell AS seeker_parent", "site_cell AS site_parent"
    )
    return salted_join(parents, site_boxes, profile_key(parents, "site_parent")).join(
        query_boxes, "seeker_parent"
    )


def _prune(box_pairs: DataFrame) -> DataFrame:
    min_deltas = [
        f"greatest(seeker.min_{axis} - site.max_{axis}, site.min_{axis} - seeker.max_{axis}, 0D)"
        for axis in _AXES
    ]
    max_deltas = [
        f"greatest(seeker.max_{axis} - site.min_{axis}, site.max_{axis} - seeker.min_{axis})"
        for axis in _AXES
    ]
    min_sq_dist, max_sq_dist = (
        " + ".join(f"pow({delta}, 2)" for delta in deltas)
        for deltas in (min_deltas, max_deltas)
    )
    cell_window = "OVER (PARTITION BY seeker_parent, seeker_cell)"
    return (
        box_pairs.withColumns(
            {
                "at_best": F.expr(f"sqrt({min_sq_dist})"),
                "at_worst": F.expr(f"sqrt({max_sq_dist})"),
            }
        )
        .withColumn("bound", F.expr(f"min(at_worst) {cell_window}"))
        .filter(f"at_best <= bound + {_DISTANCE_TOLERANCE}D")
        .selectExpr(
            "seeker_cell", "site_cell", f"sum(site.size) {cell_window} AS sites_left"
        )
    )
