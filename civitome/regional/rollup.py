"""The state-level rollup shared by all regional reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import exact_sum
from civitome.regional.cleaning import clean
from civitome.sources.tables import read_table

# GDP and crop values are reported in thousands; planted areas in hectares.
MONEY_UNIT = 1000
HECTARES_PER_KM2 = 100


def capital_city_agg() -> Column:
    """Return an aggregate that selects the first city by capital flag descending, then name, both nulls last.

    Using ``min`` makes the result deterministic without requiring sorted input.
    """
    return F.expr(
        "min(struct(capital IS NULL, -bigint(capital), city IS NULL, city)).city"
    )


def gdp_per_capita(gdp: Column | str, population: Column | str) -> Column:
    """Return GDP per capita in currency units (not thousands), or null if the population is zero or null."""
    return F.try_divide(gdp, population) * MONEY_UNIT


def aggregate_by_state(cities: DataFrame, columnar: bool = False) -> DataFrame:
    """Clean the cities and aggregate them into one 17-column row per state. Sums that overflow 64 bits are null.

    Partial aggregation reduces each task's input to one row per state before the shuffle, so large
    states do not cause skew. ``cities`` may be a streaming DataFrame.

    Selecting the capital forces a sort aggregate. ``columnar`` moves it to a separate three-column scan
    so the sums can use a hash aggregate, which is faster when most of them are read from Parquet.
    """
    sum_exprs = [
        F.expr("try_sum(ibge_res_pop_bras) AS pop_brazil"),
        F.expr("try_sum(ibge_res_pop_estr) AS pop_foreign"),
        F.expr("try_sum(pop_gdp) AS pop_2016"),
        exact_sum("gdp").alias("gdp_2016"),
        F.expr("try_sum(post_offices) AS post_offices_ct"),
        F.expr("try_sum(wal_mart) AS wal_mart_ct"),
        F.expr("try_sum(mac) AS mc_donalds_ct"),
        F.expr("try_sum(cars) AS cars_ct"),
        F.expr("try_sum(motorcycles) AS moto_ct"),
        exact_sum("area").alias("area"),
        F.expr(f"try_sum(ibge_planted_area) / {HECTARES_PER_KM2} AS agr_area"),
        F.expr("try_sum(ibge_crop_production) AS agr_prod"),
        F.expr("try_sum(hotels) AS hotels_ct"),
        F.expr("try_sum(beds) AS beds_ct"),
    ]
    capital = capital_city_agg().alias("capital")
    if columnar:
        capitals = cities.groupBy("state").agg(capital)
        totals = clean(cities).groupBy(F.expr("state AS summed_state")).agg(*sum_exprs)
        states = capitals.join(totals, F.expr("state <=> summed_state")).drop(
            "summed_state"
        )
    else:
        states = clean(cities).groupBy("state").agg(capital, *sum_exprs)
    return states.withColumn("gdp_capita", gdp_per_capita("gdp_2016", "pop_2016"))


def read_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the unsorted state rollup of the ``cities`` table."""
    return aggregate_by_state(read_table(spark, tables_dir, "cities"))


def state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rollup of the ``cities`` table, sorted by state."""
    return aggregate_by_state(
        read_table(spark, tables_dir, "cities"), columnar=True
    ).orderBy("state")


def preview_states(states: DataFrame) -> DataFrame:
    """Return the first five states by code, as a deterministic preview that avoids a full sort."""
    return states.orderBy("state").limit(5)


def preview_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five states in the rollup of the ``cities`` table."""
    return preview_states(read_states(spark, tables_dir))


def find_state_capitals(cities: DataFrame) -> DataFrame:
    """Return each state's capital, with counts that reveal missing or multiple capital flags."""
    return cities.groupBy("state").agg(
        capital_city_agg().alias("capital"),
        F.expr("count_if(capital = 1) AS flagged_ct"),
        F.expr("count(*) AS city_ct"),
    )


def state_capital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the capital of each state in the ``cities`` table."""
    return find_state_capitals(read_table(spark, tables_dir, "cities"))
