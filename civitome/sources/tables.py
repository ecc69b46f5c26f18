"""The input tables, stored as Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from civitome.schemas import TABLES, to_ddl


def table_path(tables_dir: str, name: str) -> str:
    """Return a table's path: the file or directory ``<name>.parquet`` under ``tables_dir``."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select the given columns, raising ``ValueError`` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in fields.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError("; ".join(errors))
    return df.select(*fields)
