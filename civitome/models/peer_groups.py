"""Cluster similar cities into peer groups, for fairer comparisons than by state."""

from pyspark.sql import DataFrame, SparkSession

from civitome.models.common import select_features
from civitome.operators.kmeans import kmeans
from civitome.plans.scratch import stage
from civitome.sources.tables import read_table

PEER_FEATURES = {
    "people": "ln(pop_gdp)",
    "wealth": "ln(gdp_capita)",
    "development": "idhm",
    "urbanisation": "try_divide(ibge_du_urban, ibge_du)",
    "car_ownership": "try_divide(cars, pop_gdp)",
}


def cluster_peer_groups(cities: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Return ``cluster_no`` and the ``distance`` to the cluster centre for each city with all five features.

    Features are standardised to zero mean and unit variance before clustering; a constant feature becomes 0.
    """
    points = select_features(cities, PEER_FEATURES, "row_id").dropna()
    moments = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0D))"
        for name in PEER_FEATURES
    )
    stats = dict(zip(PEER_FEATURES, points.selectExpr(*moments).first()))
    if not any(stddev for _, stddev in stats.values()):
        return points.selectExpr("row_id", "0 AS cluster_no", "0D AS distance")

    z_scores = (
        f"({name} - {mean}D) / {stddev}D" if stddev else "0D"
        for name, (mean, stddev) in stats.items()
    )
    scaled = stage(
        points.selectExpr("row_id", *z_scores).toDF(*points.columns), "peer-features"
    )
    return kmeans(scaled, list(PEER_FEATURES), "row_id", k, seed).select(
        "row_id", "cluster_no", "distance"
    )


def cluster_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster ``cities`` into eight peer groups by size, wealth, development, urbanisation and car ownership."""
    return cluster_peer_groups(read_table(spark, tables_dir, "cities"))
