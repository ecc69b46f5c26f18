"""Number parsing and arithmetic that return null on invalid input, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept "12d", "0x1p3" and "NaN".
_PLAIN_NUMBER = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Magnitudes in this range are summed as decimals. The sum type has headroom for a trillion of the largest values.
_DECIMAL_RANGE = (1e-6, 1e14)
_DECIMAL_TYPE = "decimal(28,12)"
DECIMAL_SUM_TYPE = "decimal(38,12)"


def finite(value: Column | str) -> Column:
    """Return the value as a double, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite values and maps infinite ones to NaN. Unlike a
    # conditional, it avoids evaluating the expression twice.
    return F.nanvl(F.try_mod(value, F.lit(math.inf)), F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite double with ``.`` as the decimal separator, allowing an exponent and surrounding spaces."""
    return finite(F.regexp_substr(text, F.lit(_PLAIN_NUMBER)).try_cast("double"))


def parse_decimal_comma(text: Column | str) -> Column:
    """Like ``parse_number``, but with a comma as the decimal separator: ``12,50`` becomes 12.5."""
    return parse_number(F.replace(text, F.lit(","), F.lit(".")))


def parse_grouped(text: Column | str) -> Column:
    """Like ``parse_number``, but with commas as thousands separators: ``2,310.57`` becomes 2310.57."""
    return parse_number(F.replace(text, F.lit(",")))


def parse_digits(text: Column, max_digits: int = 18) -> Column:
    """Parse a bigint from a string containing only ASCII digits."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_score(text: Column) -> Column:
    """Parse a double from ASCII digits with an optional fractional part after a point or comma."""
    is_score = text.rlike(r"\A[0-9]+(?:[.,][0-9]+)?\z")
    return F.when(is_score, F.replace(text, F.lit(","), F.lit(".")).try_cast("double"))


def truncate(value: Column) -> Column:
    """Truncate a double toward zero. The result stays a double, so large values cannot overflow."""
    return value - value % 1


def truncated_rate(
    numerator: Column | str, denominator: Column | str, per: int, decimals: int
) -> Column:
    """Return ``numerator / denominator * per``, truncated (not rounded) to ``decimals`` places.

    The ratio is scaled in one multiplication, because floating-point error from a second could change the result.
    """
    scale = 10**decimals
    return truncate(F.try_divide(numerator, denominator) * float(per * scale)) / scale


def split_decimal_parts(value: Column) -> tuple[Column, Column]:
    """Return ``(decimal, null)`` if the value is within the decimal range, otherwise ``(null, double)``."""
    in_range = F.abs(value).between(*_DECIMAL_RANGE)
    return F.when(in_range, value.try_cast(_DECIMAL_TYPE)), F.when(~in_range, value)


def combine_decimal_parts(decimal_total: Column, double_total: Column) -> Column:
    """Add the totals of both ``split_decimal_parts`` columns as a double. The result is null only if both are."""
    exact_total = decimal_total.cast("double")
    return F.coalesce(exact_total + double_total, exact_total, double_total)


def exact_sum(col_name: str) -> Column:
    """Sum a double column in decimal arithmetic, so the total does not depend on partitioning."""
    decimal_part, double_part = split_decimal_parts(F.col(col_name))
    return combine_decimal_parts(F.sum(decimal_part), F.sum(double_part))
