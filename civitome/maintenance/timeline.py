"""Monthly history of state totals, based on when each correction took effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.maintenance.corrections import VERSION_COLUMNS
from civitome.operators.ranking import latest_per_key
from civitome.schemas import CITY_KEY
from civitome.sources.tables import read_table

_TOTAL_COLUMNS = ["city_ct", "population"]


def compute_month_end_totals(cities_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute each state's month-end city row count and population for every month in which it had changes.

    Totals are valid until ``next_month``, or are current if it is null. The row with a null month holds the
    state's baseline. Gaps between months are not filled, so an outlier date adds only one row.

    ``changed_ct`` is the number of cities corrected or deleted in the month. Null populations count as 0.
    To avoid rebuilding the table for every month, totals are a running sum of deltas between each city's
    last change in a month and its last change before that month, or its baseline if there is none.
    """
    changes_df = updates_df.dropna(subset=CITY_KEY).selectExpr(
        *CITY_KEY,
        "trunc(date(changed_at), 'month') AS month",
        *VERSION_COLUMNS,
        "is_removal",
        "pop_gdp",
    )
    baseline_aggs = [
        F.expr("count(*) AS listed_city_ct"),
        F.expr("sum(coalesce(pop_gdp, 0)) AS listed_population"),
    ]
    lag_template = "lag({0}) OVER (PARTITION BY state, city ORDER BY month)"
    deltas_df = (
        latest_per_key(changes_df, [*CITY_KEY, "month"], VERSION_COLUMNS)
        .join(cities_df.groupBy(*CITY_KEY).agg(*baseline_aggs), CITY_KEY, "left")
        .withColumn("city_ct", F.expr("if(is_removal, 0, coalesce(listed_city_ct, 1))"))
        .withColumn("population", F.expr("city_ct * coalesce(pop_gdp, 0)"))
        .selectExpr(
            "state",
            "month",
            *(
                f"{name} - coalesce({lag_template.format(name)}, listed_{name}, 0) AS {name}"
                for name in _TOTAL_COLUMNS
            ),
        )
    )
    baseline_df = cities_df.selectExpr(
        "state",
        "date(NULL) AS month",
        "1L AS city_ct",
        "coalesce(pop_gdp, 0L) AS population",
    )
    sum_aggs = [F.expr(f"sum({name}) AS {name}") for name in _TOTAL_COLUMNS]
    monthly_df = (
        baseline_df.unionByName(deltas_df)
        .groupBy("state", "month")
        .agg(*sum_aggs, F.expr("count(month) AS changed_ct"))
    )

    # Each state's window has one row per month with changes. The baseline row has a null month and sorts first.
    state_window = "OVER (PARTITION BY state ORDER BY month NULLS FIRST)"
    running_total_exprs = (
        f"sum({name}) {state_window} AS {name}" for name in _TOTAL_COLUMNS
    )
    return monthly_df.selectExpr(
        "state",
        "month",
        *running_total_exprs,
        "changed_ct",
        f"lead(month) {state_window} AS next_month",
    )


def monthly_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return month-end state totals computed from ``cities`` and ``city_updates``."""
    return compute_month_end_totals(
        read_table(spark, tables_dir, "cities"),
        read_table(spark, tables_dir, "city_updates"),
    )
