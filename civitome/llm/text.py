"""Column expressions for word- and line-level text processing."""

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitome.llm.columns import let

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words from ``split_words`` as a bigint."""
    return F.size(split_words(text)).cast("bigint")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return F.split(null_to_empty(text), "\n")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace. ``rtrim`` scans the whole string, so it only runs when needed."""
    has_trailing_whitespace = reduce(or_, map(text.endswith, ASCII_WHITESPACE))
    return F.ltrim(
        F.when(
            has_trailing_whitespace, F.rtrim(text, F.lit(ASCII_WHITESPACE))
        ).otherwise(text),
        F.lit(ASCII_WHITESPACE),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged.

    Uses ``lower`` for ASCII-only text, where it is equivalent to ``translate`` and several times faster.
    """
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based indices. Return the text unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
