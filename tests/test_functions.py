"""Tests for numeric and text column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from civitome.functions import numbers, text
from civitome.plans.settings import session_settings
from tests.support import make_df


def evaluate(spark, function, dtype: str, inputs) -> list:
    df = make_df(spark, f"x {dtype}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.parse_decimal_comma,
            {"12,50": 12.5, "12.50": 12.5, " 9,037E+04 ": 90370.0, "1.234,56": None},
        ),
        (
            numbers.parse_grouped,
            {"1,045.13": 1045.13, " 2,519.85": 2519.85, "931.71 km2": None, ",": None},
        ),
        (
            numbers.parse_number,
            {
                "-.5": -0.5,
                "5.": 5.0,
                "1e308": 1e308,
                "1e309": None,
                "": None,
                None: None,
            },
        ),
        (
            numbers.parse_number,
            dict.fromkeys(
                ["12d", "3f", "0x1p3", "NaN", "Infinity", "1\n", "1 2", "-", "e5"]
            ),
        ),
        (
            numbers.parse_digits,
            {
                "007": 7,
                "9" * 18: 10**18 - 1,
                "1" * 19: None,
                "+1": None,
                " 1": None,
                "١": None,
            },
        ),
        (
            numbers.parse_score,
            {"4": 4.0, "4,25": 4.25, "4.25": 4.25, "-4": None, "4e1": None},
        ),
        (
            text.parse_iso_date,
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
        ),
        (
            text.snake_case,
            {
                "WAL-MART": "wal_mart",
                "CROP_VALUE_$": "crop_value",
                " GVA_TOTAL ": "gva_total",
            },
        ),
        (
            text.compose_accents,
            {"e\N{COMBINING ACUTE ACCENT}": "\xe9", "\xe9": "\xe9", None: None},
        ),
        (
            text.compose_accents,
            {"\N{ANGSTROM SIGN}": "\xc5", "\N{NUMERO SIGN}": "\N{NUMERO SIGN}"},
        ),
    ],
)
def test_parsers(spark, ansi, function, cases):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, function, "string", cases) == list(cases.values())


def test_finite_preserves_finite_values_and_nulls_others(spark):
    valid = [0.1, -5e-324, 1.7e308]
    assert evaluate(
        spark, numbers.finite, "double", [*valid, math.nan, math.inf, -math.inf]
    ) == [*valid, *[None] * 3]


def test_truncate_rounds_toward_zero_at_any_magnitude(spark):
    assert evaluate(spark, numbers.truncate, "double", [2.7, -2.7, 1e30, None]) == [
        2.0,
        -2.0,
        1e30,
        None,
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_does_not_accumulate_rounding_error(spark, partitions):
    df = spark.range(0, 1000, numPartitions=partitions).selectExpr("0.1D AS x")
    assert df.agg(numbers.exact_sum("x")).first()[0] == 100.0


@pytest.mark.parametrize(
    ("values", "total"), [([1e300, 1.5], 1e300), ([1e-20, None], 1e-20), ([None], None)]
)
def test_exact_sum_handles_values_outside_decimal_range(spark, values, total):
    assert (
        make_df(spark, "x double", [(value,) for value in values])
        .agg(numbers.exact_sum("x"))
        .first()[0]
        == total
    )
