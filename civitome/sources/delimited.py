"""Readers for delimited files with a header. Double quotes enclose fields; a backslash escapes a quote."""

import csv
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitome.functions.numbers import finite, parse_number
from civitome.schemas import CATALOGUE_FIELDS, CITY_FIELDS, to_ddl, to_string_ddl

_NUMERIC_TYPES = ("int", "bigint", "double")


@dataclass(frozen=True)
class Dialect:
    """The field separator and null token of a delimited format. An empty field is always null."""

    separator: str
    null_token: str = ""

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's CSV parser."""
        return {
            "sep": self.separator,
            "nullValue": self.null_token,
            "emptyValue": self.null_token,
        }

    def split_header(self, line: str) -> list[str]:
        """Parse a header line into raw column names. Spark's reader would rename blank and duplicate ones."""
        return next(
            csv.reader(
                [line], delimiter=self.separator, escapechar="\\", doublequote=False
            )
        )


CITY_DIALECT = Dialect(";", null_token="null")
CATALOGUE_DIALECT = Dialect(",")


def read_delimited(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    schema: StructType | str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a file or directory, skipping headers and empty lines.

    A ``schema`` is applied by position. Without one, names come from the header and all columns are
    strings unless ``infer_types`` is set, which costs an extra pass over the data. Missing and
    malformed fields are null; extra fields are ignored.
    """
    reader = spark.read.options(**dialect.options)
    return reader.csv(path, schema=schema, header=True, inferSchema=infer_types)


def read_header(spark: SparkSession, path: str, dialect: Dialect) -> list[str]:
    """Return the column names of the first non-empty file, in file name order."""
    for file_path in sorted(map(unquote, spark.read.text(path).inputFiles())):
        if line := spark.read.text(file_path).first():
            return dialect.split_header(line.value)
    return []


def read_catalogue_files(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue files as string columns named by the header, or by ``CATALOGUE_FIELDS`` if there is none."""
    books = read_delimited(spark, path, CATALOGUE_DIALECT)
    return (
        books
        if books.columns
        else read_delimited(
            spark, path, CATALOGUE_DIALECT, to_string_ddl(CATALOGUE_FIELDS)
        )
    )


def read_city_files(
    spark: SparkSession,
    path: str,
    infer_types: bool = True,
    schema: StructType | None = None,
) -> DataFrame:
    """Read city files, naming their 81 fields by position and either inferring types or keeping strings.

    Inference never applies to string fields: Spark would read the state code ``01`` as 1, and a GDP of
    ``12,50`` as 1250. Use ``with_declared_types`` to cast the result to the types of the ``cities`` table.
    An explicit ``schema``, e.g. from ``quality.file_schema``, sets the names and types and skips inference.
    """
    if schema:
        raw_df = read_delimited(spark, path, CITY_DIALECT, to_string_ddl(schema.names))
        dtypes = {field.name: field.dataType.simpleString() for field in schema}
        return raw_df.withColumns(
            {
                name: _cast_to_declared_type(name, "string", dtype)
                for name, dtype in dtypes.items()
            }
        )
    if not infer_types:
        return read_delimited(spark, path, CITY_DIALECT, to_string_ddl(CITY_FIELDS))
    inferred_dtypes = read_delimited(spark, path, CITY_DIALECT, infer_types=True).dtypes
    fields = dict.fromkeys(CITY_FIELDS, "string")
    for (name, declared_type), (_, inferred_type) in zip(
        CITY_FIELDS.items(), inferred_dtypes
    ):
        if declared_type in _NUMERIC_TYPES and inferred_type in _NUMERIC_TYPES:
            fields[name] = inferred_type
    return read_delimited(spark, path, CITY_DIALECT, to_ddl(fields))


def with_declared_types(cities: DataFrame) -> DataFrame:
    """Cast any city fields present to their declared types. Values that cannot be cast become null."""
    cast_exprs = {
        name: _cast_to_declared_type(name, actual_type, CITY_FIELDS[name])
        for name, actual_type in cities.dtypes
        if CITY_FIELDS.get(name, actual_type) != actual_type
    }
    return cities.withColumns(cast_exprs) if cast_exprs else cities


def _cast_to_declared_type(name: str, actual_type: str, declared_type: str) -> Column:
    if declared_type == "double":
        return (
            parse_number(F.col(name))
            if actual_type == "string"
            else finite(F.col(name).cast(declared_type))
        )
    if actual_type == "double" and declared_type != "string":
        return F.expr(
            f"CASE WHEN `{name}` % 1 = 0 THEN try_cast(`{name}` AS {declared_type}) END"
        )
    return F.expr(f"try_cast(`{name}` AS {declared_type})")
