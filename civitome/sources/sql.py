"""DuckDB helpers for the ``sql`` modules, which provide the reference queries that tests compare against.

The statements read views named after the input tables. They favour readability over performance.
"""

from civitome.schemas import CATALOGUE_FIELDS, CITY_FIELDS


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def cast_text(expr: str, dtype: str) -> str:
    """Build SQL that casts a string to the given Spark type, or null if invalid."""
    if dtype == "string":
        return expr
    if dtype == "double":
        return number(expr)
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS {dtype}) END"


def parse_digits(expr: str, max_digits: int = 18) -> str:
    """Build SQL that parses up to ``max_digits`` ASCII digits as a bigint, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,{max_digits}}}') THEN {expr}::BIGINT END"


def score(expr: str) -> str:
    """Build SQL that parses digits with an optional fractional part as a double, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+([.,][0-9]+)?') THEN replace({expr}, ',', '.')::DOUBLE END"


def exact_sum(expr: str) -> str:
    """Build SQL that sums doubles using decimal arithmetic."""
    return f"sum(({expr})::VARCHAR::DECIMAL(38, 12))::VARCHAR::DOUBLE"


def _split_lines_query(archive_table: str, separator: str, null_tokens: str) -> str:
    field_pattern = rf'("(?:[^"\\]|\\.)*"|[^{separator}]*){separator}'
    unquoted = r"""if(raw LIKE '"%"', replace(raw[2:-2], '\"', '"'), raw)"""
    return f"""(
        SELECT *, [if(text IN ({null_tokens}), NULL, text) FOR text IN written] AS fields
        FROM (
            SELECT *, [{unquoted} FOR raw IN regexp_extract_all(line_text || '{separator}', '{field_pattern}', 1)] AS written
            FROM {archive_table}))"""


GDP = number("replace(gdp, ',', '.')")
AREA = number("replace(area, ',', '')")
NUMERIC_CITIES = f"(SELECT * REPLACE ({GDP} AS gdp, {AREA} AS area) FROM cities)"

CITY_LINES = _split_lines_query("city_lines", ";", "'', 'null'")
_CATALOGUE_LINES = _split_lines_query("catalogue_lines", ",", "''")

CITY_HEADER = (
    f"(SELECT written FROM {CITY_LINES} WHERE line_no = 1 ORDER BY file_name LIMIT 1)"
)
CITY_DATA_LINES = f"(FROM {CITY_LINES} WHERE line_no > 1 AND line_text <> '')"

CATALOGUE_DATA_LINES = f"""(
    SELECT file_name, line_no, len(fields) AS field_ct,
        {", ".join(f"fields[{i}] AS {name}" for i, name in enumerate(CATALOGUE_FIELDS, start=1))}
    FROM {_CATALOGUE_LINES} WHERE line_no > 1 AND line_text <> '')"""

_TYPED_FIELDS = [
    f"{cast_text(f'fields[{i}]', dtype)} AS {name}"
    for i, (name, dtype) in enumerate(CITY_FIELDS.items(), 1)
]
TYPED_CITY_FILES = f"SELECT {', '.join(_TYPED_FIELDS)} FROM {CITY_DATA_LINES}"

_METRIC_EXPRS = [
    f"{cast_text(f'fields[{i}]', 'bigint' if dtype == 'int' else dtype)} AS {name}"
    for i, (name, dtype) in enumerate(CITY_FIELDS.items(), 1)
]
CITY_FILE_METRICS = f"SELECT {', '.join(_METRIC_EXPRS)} FROM {CITY_DATA_LINES}"

CATALOGUE_FILES = f"SELECT {', '.join(CATALOGUE_FIELDS)} FROM {CATALOGUE_DATA_LINES}"
