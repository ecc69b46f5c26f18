"""Distribution of population, wealth and services across cities."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import finite, truncate, truncated_rate
from civitome.operators.ordered import with_running_totals
from civitome.operators.ranking import top_k_per_group
from civitome.operators.skew import profile_key
from civitome.regional.cleaning import (
    with_parsed_gdp_and_area,
    fill_missing_store_counts,
)
from civitome.regional.rollup import gdp_per_capita
from civitome.sources.tables import read_table

PERCENTILES = (10, 25, 50, 75, 90, 99)

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000

# Indicators used as is, and counts that are divided by the population.
_DIRECT_INDICATORS = ["idhm", "gdp_capita"]
_PER_CAPITA_COLUMNS = [
    "cars",
    "motorcycles",
    "post_offices",
    "pay_tv",
    "fixed_phones",
    "comp_tot",
    "mac",
    "wal_mart",
]


def get_top_cities(cities: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cities per state for four report measures, breaking ties by lowest row id."""
    vehicles = F.expr("bigint(cars) + motorcycles")
    measures = {
        "population": F.expr("double(pop_gdp)"),
        "gdp_per_capita": truncate(gdp_per_capita("gdp", "pop_gdp")),
        "post_by_population": truncated_rate(
            "post_offices", "pop_gdp", per=1_000_000, decimals=2
        ),
        "vehicles": truncated_rate(vehicles, "pop_gdp", per=1000, decimals=2),
    }
    city_measures = with_parsed_gdp_and_area(cities).withColumns(measures)
    unpivoted = city_measures.unpivot(
        ["state", "row_id", "city"], list(measures), "report", "value"
    )
    top_k = top_k_per_group(
        unpivoted.dropna(subset="value"),
        ["state", "report"],
        [F.desc("value"), "row_id"],
        k,
    )
    return top_k.select("report", "state", "position", "row_id", "city", "value")


def compute_population_shares(cities: DataFrame) -> DataFrame:
    """Compute each inhabited city's rank within its state and its share of the state and national population."""
    inhabited = cities.filter("pop_gdp > 0").select("row_id", "state", "pop_gdp")
    order = [F.desc("pop_gdp"), "row_id"]
    ranked = with_running_totals(
        inhabited,
        profile_key(inhabited, "state"),
        order,
        cities=F.lit(1),
        people=F.col("pop_gdp"),
    )
    return ranked.withColumn(
        "nation", inhabited.agg(F.sum("pop_gdp")).scalar()
    ).selectExpr(
        "row_id",
        "state",
        "cities_so_far AS position",
        "pop_gdp / people_total AS state_share",
        "people_so_far / people_total AS cumulative_share",
        "pop_gdp / nation AS national_share",
    )


def compute_gdp_inequality(cities: DataFrame) -> DataFrame:
    """Compute the population-weighted mean, median and Gini coefficient of GDP per capita for each state.

    Sorted ascending, each value is greater than all preceding values and less than all following ones,
    so the Gini sum of pairwise differences can be derived from running totals.
    """
    valid_cities = cities.select(
        "state", "pop_gdp", finite("gdp_capita").alias("x")
    ).filter("pop_gdp > 0 AND x > 0")
    value_weights = valid_cities.groupBy("state", "x").agg(
        F.expr("count(*) AS cities"), F.expr("sum(pop_gdp) AS w")
    )
    running_totals = with_running_totals(
        value_weights, profile_key(valid_cities, "state"), ["x"], w=F.col("w")
    )
    weight_below = "(w_so_far - w)"
    weight_above = "(w_total - w_so_far)"
    return running_totals.groupBy("state").agg(
        F.expr("sum(cities) AS city_ct"),
        F.expr("sum(w * x) / sum(w) AS weighted_mean"),
        F.expr("min(if(2 * w_so_far >= w_total, x, NULL)) AS weighted_median"),
        F.expr(
            f"sum(w * x * ({weight_below} - {weight_above})) / sum(w) / sum(w * x) AS gini"
        ),
    )


def compute_quantiles(
    cities: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimated percentiles of population, area and GDP per head in each state, from mergeable summaries."""
    measures = {
        "pop_gdp": F.expr("double(pop_gdp)"),
        "area": F.col("area"),
        "gdp_capita": finite("gdp_capita"),
    }
    fractions = F.lit([pct / 100 for pct in percentiles])
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("value_ct"),
            F.percentile_approx(value, fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name, value in measures.items()
    )
    return (
        with_parsed_gdp_and_area(cities)
        .groupBy("state")
        .agg(F.array(*summaries).alias("summaries"))
        .selectExpr("state", "inline(summaries)")
        .selectExpr(
            "state", "measure", "value_ct", "posexplode(estimates) AS (place, estimate)"
        )
        .select(
            "state",
            "measure",
            F.get(F.lit(list(percentiles)), "place").alias("pct"),
            "value_ct",
            "estimate",
        )
    )


def compute_correlations(cities: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of ten city indicators, using rows where both are non-null."""
    indicators = {name: finite(name) for name in _DIRECT_INDICATORS}
    indicators |= {
        name: F.expr(f"if(pop_gdp > 0, {name} / pop_gdp, NULL)")
        for name in _PER_CAPITA_COLUMNS
    }
    names = sorted(indicators)
    a_indices, b_indices = (
        f"array{indices}" for indices in zip(*combinations(range(len(names)), 2))
    )

    vectors = fill_missing_store_counts(cities).select(
        F.array(*(indicators[name] for name in names)).alias("v")
    )
    points = vectors.selectExpr("v", f"posexplode({a_indices}) AS (pair, first)")
    points = points.selectExpr("pair", "v[first] AS a", f"v[{b_indices}[pair]] AS b")
    pairwise_complete = points.selectExpr(
        "pair", "if(b IS NULL, NULL, a) AS a", "if(a IS NULL, NULL, b) AS b"
    )
    # Detect constant indicators with min/max, because their computed variance may not be exactly 0.
    both_vary = "min(a) < max(a) AND min(b) < max(b)"
    pearson = f"if({both_vary}, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL)"
    pairs = pairwise_complete.groupBy("pair").agg(
        F.expr("count(a) AS pair_ct"), F.expr(f"{pearson} AS correlation")
    )
    return pairs.selectExpr(
        f"array{tuple(names)}[{a_indices}[pair]] AS indicator_a",
        f"array{tuple(names)}[{b_indices}[pair]] AS indicator_b",
        "pair_ct",
        "correlation",
    )


def top_cities_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five ``cities`` per state by population, GDP per capita, post offices and vehicles."""
    return get_top_cities(read_table(spark, tables_dir, "cities"))


def city_population_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure population concentration within each state in ``cities``."""
    return compute_population_shares(read_table(spark, tables_dir, "cities"))


def gdp_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure inequality of GDP per capita within each state in ``cities``."""
    return compute_gdp_inequality(read_table(spark, tables_dir, "cities"))


def approx_city_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate quantiles of population, area and GDP per capita for each state in ``cities``."""
    return compute_quantiles(read_table(spark, tables_dir, "cities"))


def indicator_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return correlations between the wealth, development and service indicators in ``cities``."""
    return compute_correlations(read_table(spark, tables_dir, "cities"))
