"""Detect city rows that would distort state totals: mismatched sums, unit errors, duplicates and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import finite, parse_decimal_comma
from civitome.functions.text import compose_accents, normalise_text
from civitome.operators.clipping import sigma_clip
from civitome.operators.skew import profile_key, salted_join
from civitome.plans.scratch import stage
from civitome.regional.cleaning import with_parsed_gdp_and_area
from civitome.regional.rollup import MONEY_UNIT, gdp_per_capita
from civitome.schemas import AGE_COLUMNS, CITY_KEY, SECTOR_COLUMNS
from civitome.sources.tables import read_table

# Maps each rule to its total column and the component columns that should sum to it.
TOTAL_RULES = {
    "residents": ("ibge_res_pop", ["ibge_res_pop_bras", "ibge_res_pop_estr"]),
    "homes": ("ibge_du", ["ibge_du_urban", "ibge_du_rural"]),
    "ages": ("ibge_pop", AGE_COLUMNS),
    "companies": ("comp_tot", SECTOR_COLUMNS),
}

# A stated GDP below this fraction of population times GDP per capita is treated as a unit error.
_IMPLAUSIBLE_SHARE = 0.01


def find_total_mismatches(cities_df: DataFrame) -> DataFrame:
    """Return one row per city and rule where the stated total differs from the sum of its components.

    Null components count as 0, but a rule is skipped if its total or all of its components are null.
    """
    checks = []
    for rule_name, (total_col, component_cols) in TOTAL_RULES.items():
        sum_expr = " + ".join(f"coalesce({name}, 0L)" for name in component_cols)
        checks.append(
            f"'{rule_name}', bigint({total_col}), if(coalesce({', '.join(component_cols)}) IS NULL, NULL, {sum_expr})"
        )
    stack_expr = (
        f"stack({len(checks)}, {', '.join(checks)}) AS (rule_name, stated, summed)"
    )
    return cities_df.selectExpr("row_id", stack_expr).filter("stated <> summed")


def with_gdp_repair(cities_df: DataFrame) -> DataFrame:
    """Add the stated GDP, the GDP implied by population and GDP per capita, and the repaired value.

    A stated GDP far below the implied value is multiplied by 1,000. Missing values are not imputed.
    """
    stated = F.col("gdp_stated")
    implied = F.col("gdp_implied")
    is_unit_error = F.coalesce(
        (stated > 0) & (stated < implied * _IMPLAUSIBLE_SHARE), F.lit(False)
    )
    gdp_cols = {
        "gdp_stated": parse_decimal_comma("gdp"),
        "gdp_implied": F.col("pop_gdp") * finite("gdp_capita") / MONEY_UNIT,
    }
    repair_cols = {
        "repaired": is_unit_error,
        "gdp_repaired": F.when(is_unit_error, stated * MONEY_UNIT).otherwise(stated),
    }
    return cities_df.withColumns(gdp_cols).withColumns(repair_cols)


def match_keys() -> dict[str, Column]:
    """Return the deduplication keys: state and city name, normalised for case, padding and accent encoding."""
    return {
        f"{name}_key": normalise_text(compose_accents(F.col(name))) for name in CITY_KEY
    }


def find_duplicate_cities(cities_df: DataFrame) -> DataFrame:
    """Return all rows of each duplicated city, with the ID of the row to keep and the city's row count."""
    keys = match_keys()
    keyed_df = cities_df.select("row_id", *CITY_KEY).dropna().withColumns(keys)
    counts_df = keyed_df.groupBy(*keys).agg(
        F.expr("min(row_id) AS keep_row_id"), F.expr("count(*) AS copy_ct")
    )
    return salted_join(
        keyed_df, counts_df.filter("copy_ct > 1"), profile_key(keyed_df, *keys)
    ).drop(*keys)


def flag_gdp_outliers(cities_df: DataFrame, num_stddevs: float = 2.5) -> DataFrame:
    """Return cities with positive GDP and population, flagging outliers within each state by sigma clipping.

    Clipping is applied to log GDP per capita. ``removed_in_round`` is the clipping iteration, or null for inliers.
    """
    valid_df = with_parsed_gdp_and_area(cities_df).filter("gdp > 0 AND pop_gdp > 0")
    per_capita_df = valid_df.select(
        "row_id", "state", gdp_per_capita("gdp", "pop_gdp").alias("gdp_per_head")
    )
    # Clipping scans its input several times, so stage it to parse the strings only once.
    return sigma_clip(
        stage(per_capita_df, "gdp-per-head"),
        "state",
        finite(F.log("gdp_per_head")),
        num_stddevs,
    )


def check_city_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the totals in ``cities`` that do not match the sum of their components."""
    return find_total_mismatches(read_table(spark, tables_dir, "cities"))


def repair_gdp_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the GDP of every row in ``cities``, rescaling values recorded 1,000 times too small."""
    repaired_df = with_gdp_repair(read_table(spark, tables_dir, "cities"))
    return repaired_df.select(
        "row_id", "state", "gdp_stated", "gdp_implied", "repaired", "gdp_repaired"
    )


def duplicate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the duplicate rows in ``cities``, which the state aggregation counts more than once."""
    return find_duplicate_cities(read_table(spark, tables_dir, "cities"))


def clip_gdp_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag the rows of ``cities`` whose GDP per capita is an outlier within their state."""
    return flag_gdp_outliers(read_table(spark, tables_dir, "cities"))
