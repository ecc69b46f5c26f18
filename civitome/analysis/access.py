"""Distance from cities to the nearest chain restaurant."""

from pyspark.sql import DataFrame, SparkSession

from civitome.operators.nearest import find_nearest_site
from civitome.sources.tables import read_table

# The source files encode missing coordinates as (0, 0).
_HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND NOT (lat = 0 AND long = 0)"


def nearest_restaurants(cities: DataFrame) -> DataFrame:
    """For each geolocated city without a chain restaurant, find the nearest city that has one, in any state."""
    geolocated = cities.filter(_HAS_VALID_COORDINATES).selectExpr(
        "row_id AS id", "lat", "long", "mac"
    )
    unserved = geolocated.filter("mac IS NULL OR mac <= 0")
    served = geolocated.filter("mac > 0")
    return find_nearest_site(unserved.drop("mac"), served.drop("mac")).toDF(
        "row_id", "nearest_row_id", "distance_km"
    )


def nearest_restaurant_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the great-circle distance to the nearest chain restaurant for the ``cities`` without one."""
    return nearest_restaurants(read_table(spark, tables_dir, "cities"))
