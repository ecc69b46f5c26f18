"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from civitome.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_FILES_PER_TABLE = 3


def make_arrow_table(
    fields: Mapping[str, str], rows: Iterable[dict | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields.items()])
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows],
        schema,
    )


def make_df(spark, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """A DataFrame with the columns of the named input table, or of a schema such as ``a int, b string``."""
    fields = TABLES.get(schema) or dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(make_arrow_table(fields, rows))


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, ignoring order unless ``ordered``. Doubles are compared to nine significant digits."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return actual == wanted


class Tables:
    """A directory of Parquet input tables registered as DuckDB views."""

    def __init__(self, directory: Path):
        self.dir = str(directory)
        self.db = duckdb.connect()
        for name in TABLES:
            path = directory / f"{name}.parquet"
            self.db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    @classmethod
    def write(cls, directory: Path, rows_by_table: Mapping[str, Iterable]) -> "Tables":
        for name, fields in TABLES.items():
            table = make_arrow_table(fields, rows_by_table[name])
            size = -(-len(table) // _FILES_PER_TABLE)
            (directory / f"{name}.parquet").mkdir()
            for part in range(_FILES_PER_TABLE):
                pq.write_table(
                    table.slice(part * size, size),
                    directory / f"{name}.parquet" / f"{part}.parquet",
                )
        return cls(directory)

    def rows(self, query: str) -> list[tuple]:
        return self.db.sql(query).fetchall()

    def assert_gives(self, df: DataFrame, query: str, ordered: bool = False) -> None:
        """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
        expected = self.db.sql(query)
        expected_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        )
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{df.dtypes} != {expected.description}"
        assert_same_rows(collect_tuples(df), expected.fetchall(), ordered)
