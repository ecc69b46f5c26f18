"""State indicators that supplement the nine reports. Each first aggregates the cities to a few rows per state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import exact_sum
from civitome.regional.cleaning import with_parsed_gdp_and_area
from civitome.regional.rollup import (
    HECTARES_PER_KM2,
    MONEY_UNIT,
    gdp_per_capita,
    read_states,
)
from civitome.schemas import SECTOR_COLUMNS, SECTORS
from civitome.sources.tables import read_table

_PLANTED_HECTARES = f"rint(agr_area * {HECTARES_PER_KM2})"

# The raw measure for each report, without the scaling or truncation that could introduce ties.
SCORECARD_MEASURES = {
    "population": "double(pop_2016)",
    "area": "area",
    "mcdonalds": "try_divide(mc_donalds_ct, pop_2016)",
    "walmart": "try_divide(wal_mart_ct, pop_2016)",
    "gdp": "try_divide(gdp_2016, pop_2016)",
    "post_pop": "try_divide(post_offices_ct, pop_2016)",
    "vehicles": "try_divide(cars_ct + moto_ct, pop_2016)",
    "post_area": "try_divide(post_offices_ct, area)",
    "agriculture": f"try_divide({_PLANTED_HECTARES}, area)",
}


def build_scorecard(states: DataFrame) -> DataFrame:
    """Rank each state in a rollup on all nine measures. Ties share a rank; null measures get a null rank."""
    measures = f"posexplode(array({', '.join(SCORECARD_MEASURES.values())})) AS (measure, value)"
    rank_expr = "if(value IS NULL, NULL, rank() OVER (PARTITION BY measure ORDER BY value DESC))"
    ranks = states.selectExpr("state", measures).withColumn("rank", F.expr(rank_expr))
    pivot_exprs = (
        f"max(if(measure = {i}, rank, NULL)) AS {name}_rank"
        for i, name in enumerate(SCORECARD_MEASURES)
    )
    return ranks.groupBy("state").agg(*map(F.expr, pivot_exprs))


def compute_extra_indicators(states: DataFrame) -> DataFrame:
    """Compute ratios from totals that no report uses: foreign residents, crop revenue and hotel capacity."""
    return states.selectExpr(
        "state",
        "try_divide(pop_foreign, pop_brazil + pop_foreign) * 100 AS foreign_pct",
        f"try_divide(agr_prod, {_PLANTED_HECTARES}) * {MONEY_UNIT} AS crop_value_per_hectare",
        "try_divide(beds_ct, pop_2016) * 1000 AS beds_1k_inh",
        "try_divide(beds_ct, hotels_ct) AS beds_per_hotel",
    )


def build_settlement_cube(cities: DataFrame) -> DataFrame:
    """Aggregate cities by state and settlement type, with subtotals and a grand total; ``grain`` labels the level."""
    measures = with_parsed_gdp_and_area(cities).selectExpr(
        "state",
        "rural_urban",
        "1 AS city_ct",
        "pop_gdp AS pop_2016",
        "gdp AS gdp_2016",
        "area",
    )
    sums = [
        *(F.sum(name).alias(name) for name in ("city_ct", "pop_2016")),
        *(exact_sum(name).alias(name) for name in ("gdp_2016", "area")),
    ]
    # Pre-aggregate so that the cube does not expand every city into four rows.
    preaggregated = measures.groupBy("state", "rural_urban").agg(*sums)
    grain = F.expr(
        "array('state_type', 'state', 'type', 'all')[grouping_id()] AS grain"
    )
    ratios = {
        "gdp_capita": gdp_per_capita("gdp_2016", "pop_2016"),
        "density": F.try_divide("pop_2016", "area"),
    }
    cube = preaggregated.cube("state", "rural_urban").agg(grain, *sums)
    return cube.selectExpr("grain", *preaggregated.columns).withColumns(ratios)


def compute_location_quotients(cities: DataFrame) -> DataFrame:
    """Compute each sector's company count, share and location quotient (state share / national share) per state."""
    sums = ", ".join(
        f"'{sector}', coalesce(sum({name}), 0)"
        for sector, name in zip(SECTORS, SECTOR_COLUMNS)
    )
    state_share = "try_divide(company_ct, sum(company_ct) OVER (PARTITION BY state))"
    # Every state has a row for every sector, so summing national counts within a state gives the grand total.
    national_share = (
        "try_divide(national_ct, sum(national_ct) OVER (PARTITION BY state))"
    )
    return (
        cities.groupBy("state")
        .agg(F.expr(f"map({sums}) AS companies"))
        .selectExpr("state", "explode(companies) AS (sector, company_ct)")
        .withColumn("national_ct", F.expr("sum(company_ct) OVER (PARTITION BY sector)"))
        .selectExpr(
            "state",
            "sector",
            "company_ct",
            f"{state_share} AS state_share",
            f"try_divide({state_share}, {national_share}) AS location_quotient",
        )
    )


def state_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ranks of each state in ``cities``, with one column per measure."""
    return build_scorecard(read_states(spark, tables_dir))


def state_extra_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return foreign resident, crop revenue and hotel capacity indicators for each state in ``cities``."""
    return compute_extra_indicators(read_states(spark, tables_dir))


def rollup_by_settlement_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate ``cities`` by state and settlement type."""
    return build_settlement_cube(read_table(spark, tables_dir, "cities"))


def sector_specialisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return location quotients by state and sector for ``cities``. Values above 1 indicate specialisation."""
    return compute_location_quotients(read_table(spark, tables_dir, "cities"))
