"""The nine state ranking reports.

Each report contains ``state``, ``capital``, any supporting columns and finally its measure. Rows
are sorted by measure descending with nulls last, then by ``state`` ascending to break ties. Rates
are truncated, not rounded.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import truncate, truncated_rate
from civitome.operators.ranking import top_k_per_group
from civitome.plans.reuse import union_with_label
from civitome.regional.rollup import gdp_per_capita, read_states

LONG_REPORT_LIMIT = 30
SHORT_REPORT_LIMIT = 5


@dataclass(frozen=True)
class Report:
    """Definition of a report that ranks states by one measure."""

    measure: str
    """The name of the column to rank by."""

    formula: Callable[[], Column] | None = None
    """Builds the measure expression; ``None`` if the input already has the column."""

    shown: tuple[str, ...] = ()
    """SQL expressions for the supporting columns that precede the measure."""

    length: int = SHORT_REPORT_LIMIT

    reads_postal: bool = False
    """Whether the input is the postal table rather than the roll-up."""

    is_whole: bool = False
    """Whether the measure is output as a bigint. It is ranked as a double to avoid overflow."""

    def value(self) -> Column:
        """Return the column expression for the measure."""
        return self.formula() if self.formula else F.col(self.measure)

    def rank(self, states_df: DataFrame) -> DataFrame:
        """Return the top ``length`` states in rank order."""
        if self.formula:
            states_df = states_df.withColumn(self.measure, self.formula())
        selected_df = states_df.selectExpr(
            "state", "capital", *self.shown, self.measure
        )
        top_df = selected_df.orderBy(F.desc(self.measure), "state").limit(self.length)
        return (
            top_df.withColumn(self.measure, F.col(self.measure).try_cast("bigint"))
            if self.is_whole
            else top_df
        )

    def listed_value(self) -> Column:
        """Return the measure as a double, derived from the report's output columns."""
        return self.value() if self.is_whole else F.col(self.measure).cast("double")


def _per_million_people(count_column: str) -> Column:
    return truncated_rate(count_column, "pop_2016", per=1_000_000, decimals=2)


REPORTS = {
    "population": Report("pop_2016", length=LONG_REPORT_LIMIT),
    "area": Report("area", lambda: F.round("area", 2), length=LONG_REPORT_LIMIT),
    "mcdonalds": Report(
        "mcd_1m_inh",
        lambda: _per_million_people("mc_donalds_ct"),
        ("pop_2016", "mc_donalds_ct"),
    ),
    "walmart": Report(
        "walmart_1m_inh",
        lambda: _per_million_people("wal_mart_ct"),
        ("pop_2016", "wal_mart_ct"),
    ),
    "gdp_per_capita": Report(
        "gdp_capita",
        lambda: truncate(gdp_per_capita("gdp_2016", "pop_2016")),
        ("pop_2016", "gdp_2016"),
        is_whole=True,
    ),
    "post_by_population": Report(
        "post_office_1m_inh", shown=("pop_2016", "post_offices_ct"), reads_postal=True
    ),
    "post_by_area": Report(
        "post_office_100k_km2", shown=("post_offices_ct", "area"), reads_postal=True
    ),
    "vehicles": Report(
        "veh_1k_inh",
        lambda: truncated_rate(
            F.try_add("cars_ct", "moto_ct"), "pop_2016", per=1000, decimals=2
        ),
        ("pop_2016", "cars_ct", "moto_ct"),
    ),
    "agriculture": Report(
        "agr_area_pct",
        lambda: truncated_rate("agr_area", "area", per=100, decimals=1),
        ("try_cast(area AS bigint) AS area", "agr_area"),
    ),
}


def postal_rates(states_df: DataFrame) -> DataFrame:
    """Compute each state's post offices per million people and per 100,000 sq km, used by both postal reports."""
    return _with_postal_rates(
        states_df.selectExpr("state", "capital", "pop_2016", "post_offices_ct", "area")
    )


def build_report(
    name: str, states_df: DataFrame, postal_df: DataFrame | None = None
) -> DataFrame:
    """Build the named report from the state roll-up. Postal reports reuse ``postal_df`` if provided."""
    report = REPORTS[name]
    if not report.reads_postal:
        return report.rank(states_df)
    return report.rank(postal_rates(states_df) if postal_df is None else postal_df)


def combine_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame of ``report``, ``position``, ``state``, ``capital`` and ``value``."""
    values_by_report = {
        name: report_df.select(
            "state", "capital", REPORTS[name].listed_value().alias("value")
        )
        for name, report_df in reports.items()
    }
    return _rank_within_reports(union_with_label(values_by_report, "report"))


def build_combined_report(states_df: DataFrame) -> DataFrame:
    """Build the ``combine_reports`` output for all nine reports in a single scan of the roll-up."""
    measures = F.array(*(report.value().cast("double") for report in REPORTS.values()))
    values_df = _with_postal_rates(states_df).select(
        "state", "capital", F.posexplode(measures).alias("place", "value")
    )
    ranked_df = _rank_within_reports(
        values_df.withColumn("report", F.expr(f"array{tuple(REPORTS)}[place]"))
    )
    limits_sql = ", ".join(
        f"'{name}', {report.length}" for name, report in REPORTS.items()
    )
    return ranked_df.filter(f"position <= map({limits_sql})[report]")


def _with_postal_rates(states_df: DataFrame) -> DataFrame:
    return states_df.withColumns(
        {
            "post_office_1m_inh": _per_million_people("post_offices_ct"),
            "post_office_100k_km2": truncated_rate(
                "post_offices_ct", "area", per=100_000, decimals=2
            ),
        }
    )


def _rank_within_reports(values_df: DataFrame) -> DataFrame:
    top_df = top_k_per_group(
        values_df, ["report"], [F.desc("value"), "state"], LONG_REPORT_LIMIT
    )
    return top_df.selectExpr("report", "position", "state", "capital", "value")


def postal_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return both postal rates for every state in ``cities``, sorted by post offices per million people descending."""
    return postal_rates(read_states(spark, tables_dir)).orderBy(
        F.desc("post_office_1m_inh"), "state"
    )


def rank_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 30 most populous states in the ``cities`` table."""
    return build_report("population", read_states(spark, tables_dir))


def rank_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 30 largest states, ranked by area rounded to two decimals."""
    return build_report("area", read_states(spark, tables_dir))


def rank_mcdonalds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five states by McDonald's restaurants per million people."""
    return build_report("mcdonalds", read_states(spark, tables_dir))


def rank_walmart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five states by Walmart stores per million people."""
    return build_report("walmart", read_states(spark, tables_dir))


def rank_gdp_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five states by GDP per capita, truncated to whole currency units."""
    return build_report("gdp_per_capita", read_states(spark, tables_dir))


def rank_post_by_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five states by post offices per million people."""
    return build_report("post_by_population", read_states(spark, tables_dir))


def rank_post_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five states by post offices per 100,000 sq km."""
    return build_report("post_by_area", read_states(spark, tables_dir))


def rank_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five states by cars and motorcycles per 1,000 people. The rate is null if either count is null."""
    return build_report("vehicles", read_states(spark, tables_dir))


def rank_agriculture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five states by percentage of land planted, computed before area is truncated to whole sq km."""
    return build_report("agriculture", read_states(spark, tables_dir))


def regional_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all nine reports from the ``cities`` table in one query, without caching or checkpointing."""
    return build_combined_report(read_states(spark, tables_dir))
