"""Process city metric corrections by event time, as they can arrive late, duplicated or out of order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.operators.ordered import with_next_value
from civitome.operators.ranking import latest_per_key
from civitome.operators.skew import profile_key
from civitome.schemas import CITY_KEY, CORRECTED_METRICS
from civitome.sources.tables import read_table

# Sort key for a city's changes.
VERSION_COLUMNS = ["changed_at", "update_id"]
NULL_VERSION_COLUMNS = [
    "cast(NULL AS timestamp_ntz) AS changed_at",
    "cast(NULL AS bigint) AS update_id",
]

# True when a joined ``change`` exists and the target row is older or has no version.
IS_NEWER = """change IS NOT NULL AND (
    update_id IS NULL OR (change.changed_at, change.update_id) > (changed_at, update_id))"""


def _select_keyed_updates(updates_df: DataFrame) -> DataFrame:
    return updates_df.dropna(subset=CITY_KEY).selectExpr(
        *CITY_KEY, *VERSION_COLUMNS, "is_removal", *CORRECTED_METRICS
    )


def get_latest_changes(updates_df: DataFrame) -> DataFrame:
    """Return the latest correction or deletion for each city. Supports streaming DataFrames."""
    return latest_per_key(_select_keyed_updates(updates_df), CITY_KEY, VERSION_COLUMNS)


def get_pending_changes(updates_df: DataFrame) -> DataFrame:
    """Return ``get_latest_changes`` as the city key and a ``change`` struct, ready to join to target rows."""
    fields = ", ".join([*VERSION_COLUMNS, "is_removal", *CORRECTED_METRICS])
    return get_latest_changes(updates_df).selectExpr(
        *CITY_KEY, f"struct({fields}) AS change"
    )


def build_validity_periods(updates_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of corrections, with ``valid_from`` (inclusive) and ``valid_to`` (exclusive).

    A deletion closes a period without opening a new one. ``valid_to`` is null for the current period.
    """
    changes_df = _select_keyed_updates(updates_df)
    periods_df = with_next_value(
        changes_df.distinct(),
        profile_key(changes_df, *CITY_KEY),
        VERSION_COLUMNS,
        "changed_at",
        "valid_to",
    )
    columns = [
        "update_id",
        *CITY_KEY,
        *CORRECTED_METRICS,
        "changed_at AS valid_from",
        "valid_to",
    ]
    return periods_df.filter("NOT is_removal").selectExpr(*columns)


def get_figures_as_of(periods_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``build_validity_periods`` rows valid at the naive datetime ``as_of``, at most one per city."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    return periods_df.filter(
        (F.col("valid_from") <= as_of_ts)
        & (F.isnull("valid_to") | (as_of_ts < F.col("valid_to")))
    )


def city_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validity periods for ``city_updates``."""
    return build_validity_periods(read_table(spark, tables_dir, "city_updates"))
