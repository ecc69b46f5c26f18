"""Impute the missing vehicle counts that cause the vehicle report to understate state totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.models.common import select_features
from civitome.sources.tables import read_table

VEHICLE_COUNTS = ["cars", "motorcycles"]

# Predictors whose squared correlation is this close to 1 are collinear, up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def estimate_missing_vehicles(cities: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each missing count of a city with known population and GDP per capita.

    Per ``measure``, the log of the count (y) is fitted by least squares on the logs of population (p)
    and GDP per capita (g). With two predictors, the closed-form solution needs one pass to compute covariances.
    The estimate is null if the fit has no unique solution.
    """
    predictors = {"p": "ln(pop_gdp)", "g": "ln(gdp_capita)"}
    valid_cities = select_features(
        cities, predictors, "row_id", *VEHICLE_COUNTS
    ).dropna(subset=list(predictors))
    counts = valid_cities.unpivot(
        ["row_id", *predictors], VEHICLE_COUNTS, "measure", "vehicles"
    )

    moments = [
        *(f"avg({name}) AS mean_{name}" for name in "pgy"),
        *(f"covar_pop({a}, {b}) AS {a}{b}" for a, b in ("pp", "gg", "pg", "py", "gy")),
        "min(p) < max(p) AND min(g) < max(g) AS both_vary",
    ]
    training_rows = counts.filter("vehicles > 0").withColumn("y", F.log("vehicles"))
    determinant = f"if(both_vary AND pg * pg < (1 - {_COLLINEARITY_TOLERANCE}D) * pp * gg, pp * gg - pg * pg, NULL)"
    slopes = [
        f"(gg * py - pg * gy) / {determinant} AS by_p",
        f"(pp * gy - pg * py) / {determinant} AS by_g",
    ]
    coefficients = (
        training_rows.groupBy("measure")
        .agg(*map(F.expr, moments))
        .selectExpr("*", *slopes)
    )

    # Safe to broadcast: there is one row of coefficients per measure.
    missing = counts.filter("vehicles IS NULL").join(
        F.broadcast(coefficients), "measure", "left"
    )
    log_estimate_sql = "mean_y + by_p * (p - mean_p) + by_g * (g - mean_g)"
    return missing.selectExpr(
        "row_id", "measure", f"exp({log_estimate_sql}) AS estimate"
    )


def impute_vehicle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the car and motorcycle counts missing from the ``cities`` table."""
    return estimate_missing_vehicles(read_table(spark, tables_dir, "cities"))
