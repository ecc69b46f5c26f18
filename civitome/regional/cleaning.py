"""Cleaning steps applied to the city data before aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import parse_decimal_comma, parse_grouped
from civitome.schemas import CITY_FIELDS
from civitome.sources.tables import read_table

CLEANED_FIELDS = {**CITY_FIELDS, "gdp": "double", "area": "double"}

# The city fields that the state roll-up reads.
ROLLUP_FIELDS = [
    "city",
    "state",
    "capital",
    "ibge_res_pop_bras",
    "ibge_res_pop_estr",
    "pop_gdp",
    "gdp",
    "area",
    "ibge_planted_area",
    "ibge_crop_production",
    "post_offices",
    "wal_mart",
    "mac",
    "cars",
    "motorcycles",
    "hotels",
    "beds",
]


def with_parsed_counts(cities_df: DataFrame) -> DataFrame:
    """Cast the roll-up's count columns from string to bigint. Non-integer values become null.

    Every job that aggregates files parses counts this way, so a parsed value never depends on other rows.
    """
    count_columns = (name for name in ROLLUP_FIELDS if CITY_FIELDS[name] != "string")
    return cities_df.withColumns(
        {name: F.expr(f"try_cast({name} AS bigint)") for name in count_columns}
    )


def with_parsed_gdp_and_area(cities_df: DataFrame) -> DataFrame:
    """Parse ``gdp`` (decimal comma or point) and ``area`` (thousands separators) as doubles, or null if malformed."""
    return cities_df.withColumns(
        {"gdp": parse_decimal_comma("gdp"), "area": parse_grouped("area")}
    )


def fill_missing_store_counts(cities_df: DataFrame) -> DataFrame:
    """Fill null chain store counts with 0, since the source files leave them blank for cities with no stores."""
    return cities_df.fillna(0, ["wal_mart", "mac"])


def clean(cities_df: DataFrame) -> DataFrame:
    """Parse GDP and area and fill missing store counts. No rows are dropped and other columns are unchanged."""
    return fill_missing_store_counts(with_parsed_gdp_and_area(cities_df))


def clean_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every city row with the cleaned columns that the reports use."""
    return clean(
        read_table(spark, tables_dir, "cities").selectExpr("row_id", *ROLLUP_FIELDS)
    )


def parse_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's raw and parsed GDP and area, to help trace values excluded from the totals."""
    cities_df = read_table(spark, tables_dir, "cities")
    return with_parsed_gdp_and_area(
        cities_df.selectExpr(
            "row_id", "gdp AS gdp_text", "gdp", "area AS area_text", "area"
        )
    )
