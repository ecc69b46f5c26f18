"""Measure how data quality issues and a new edition of the city data affect the state totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import exact_sum
from civitome.plans.reuse import union_with_label
from civitome.quality.consistency import match_keys, with_gdp_repair
from civitome.regional.cleaning import ROLLUP_FIELDS, with_parsed_counts
from civitome.regional.rollup import gdp_per_capita, read_states, aggregate_by_state
from civitome.schemas import CITY_FIELDS
from civitome.sources.delimited import CITY_DIALECT
from civitome.sources.line_archive import split_lines
from civitome.sources.tables import read_table


def compute_repair_effects(cities_df: DataFrame) -> DataFrame:
    """Compute each state's population and GDP per capita before and after two repairs.

    The repairs deduplicate cities, keeping the first row, and rescale GDP values that were recorded
    1,000 times too small. ``dropped_ct`` and ``rescaled_ct`` count the affected rows.
    """
    dedup_keys = {
        **match_keys(),
        "unnamed_row": F.expr("if(state IS NULL OR city IS NULL, row_id, NULL)"),
    }
    keyed_df = with_gdp_repair(cities_df).withColumns(dedup_keys)
    first_row = F.expr(
        "min(struct(row_id, state, pop_gdp, gdp_repaired, repaired)) AS first"
    )
    deduped_df = (
        keyed_df.groupBy(*dedup_keys)
        .agg(first_row)
        .select("first.*")
        .withColumnRenamed("pop_gdp", "pop_repaired")
    )
    reported_df = keyed_df.selectExpr(
        "state", "pop_gdp", "gdp_stated", "true AS is_reported"
    )
    return (
        reported_df.unionByName(deduped_df, allowMissingColumns=True)
        .groupBy("state")
        .agg(
            F.expr("count(is_reported) - count(row_id) AS dropped_ct"),
            F.expr("count_if(repaired) AS rescaled_ct"),
            F.expr("sum(pop_gdp) AS pop_reported"),
            F.expr("sum(pop_repaired) AS pop_repaired"),
            gdp_per_capita(exact_sum("gdp_stated"), F.sum("pop_gdp")).alias(
                "gdp_capita_reported"
            ),
            gdp_per_capita(exact_sum("gdp_repaired"), F.sum("pop_repaired")).alias(
                "gdp_capita_repaired"
            ),
        )
    )


def compare_rollups(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the old value, new value and percent change of each state metric. A state may be in only one roll-up."""
    metrics = [name for name in old_df.columns if name not in ("state", "capital")]
    values_df = union_with_label({"old": old_df, "new": new_df}, "edition").unpivot(
        ["edition", "state"], metrics, "figure", "value"
    )
    comparison_df = values_df.groupBy("state", "figure").agg(
        F.expr("max(if(edition = 'old', value, NULL)) AS old_value"),
        F.expr("max(if(edition = 'new', value, NULL)) AS new_value"),
    )
    return comparison_df.withColumn(
        "change_pct", F.expr("try_divide(new_value - old_value, abs(old_value)) * 100")
    )


def report_repair_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how duplicate rows and incorrectly scaled GDP values in ``cities`` affect the state totals."""
    return compute_repair_effects(read_table(spark, tables_dir, "cities"))


def compare_city_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how the state totals would change if the edition in ``city_lines`` replaced the ``cities`` table."""
    new_cities_df = split_lines(
        read_table(spark, tables_dir, "city_lines"), CITY_DIALECT, CITY_FIELDS
    )
    new_states_df = aggregate_by_state(
        with_parsed_counts(new_cities_df.selectExpr(*ROLLUP_FIELDS))
    )
    return compare_rollups(read_states(spark, tables_dir), new_states_df)
