"""Tests for whitespace trimming and lowercasing against Python's string methods."""

from itertools import product

from pyspark.sql import functions as F

from civitome.llm.text import ascii_lower, trim_whitespace
from tests.llm.corpus import WHITESPACE, EDGE_CASE_TEXTS, documents, lower_ascii
from tests.support import collect_tuples


def test_trim_and_lowercase_only_affect_ascii_characters(spark):
    # Synthetic test data, including the control characters.
    padding = ["", *WHITESPACE, WHITESPACE, "\x00", "\x1c", "\x85", "\xa0", "\u3000"]
    bodies = [
        "",
        "Plain I  Text",
        "".join(map(chr, range(128))),
        "ÉCOLE İ ΟΔΟΣ \u212a 😀 Z",
    ]
    texts = [*EDGE_CASE_TEXTS, *map("".join, product(padding, bodies, padding))]
    text = F.col("text")
    result_df = (
        documents(spark, list(enumerate(texts)))
        .orderBy("doc_id")
        .select(trim_whitespace(text), ascii_lower(text))
    )
    assert collect_tuples(result_df) == [
        (None, None) if s is None else (s.strip(WHITESPACE), lower_ascii(s))
        for s in texts
    ]
