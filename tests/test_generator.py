"""Tests for the synthetic book record generator."""

import math
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from civitome.books.records import generate_records
from civitome.schemas import RECORD_FIELDS
from civitome.sources import generator
from civitome.sources.generator import generate
from civitome.sources.tables import read_table
from tests.support import collect_tuples


@pytest.fixture
def word_lists(spark, sample_tables):
    return read_table(spark, sample_tables.dir, "word_lists")


def assert_drawn_from(sample: list, population: list) -> None:
    """Assert that each value's sample count is within six binomial standard deviations of its expected count."""
    counts = Counter(sample)
    weights = Counter(population)
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        prob = weight / len(population)
        assert abs(counts[value] - len(sample) * prob) <= 6 * math.sqrt(
            len(sample) * prob * (1 - prob)
        )


@pytest.mark.parametrize("count", [0, 1, 500_001])
def test_exact_count_and_fixed_schema(word_lists, count):
    records = generate(word_lists, count)
    assert records.count() == count
    assert records.dtypes == list(RECORD_FIELDS.items())
    assert not any(field.nullable for field in records.schema)


def test_generated_values_are_uniform_and_independent(spark, tables):
    records = generate_records(spark, tables.dir).collect()
    assert [(len(records),)] == tables.rows("SELECT count(*) FROM book_records")

    populations = dict(
        tables.rows("SELECT list_name, list(word) FROM word_lists GROUP BY 1")
    )
    populations |= {"rating": [3, 4, 5, 6], "year": list(range(1999, 2025))}
    parts = (
        (*row.name.split(" "), *row.title.split(" "), row.lang, row.rating, row.year)
        for row in records
    )
    samples = dict(
        zip([*generator.WORD_LISTS, "rating", "year"], zip(*parts), strict=True)
    )
    for name, values in samples.items():
        assert_drawn_from(values, populations[name])
    for a, b in combinations(samples, 2):
        assert_drawn_from(
            list(zip(samples[a], samples[b])),
            list(product(populations[a], populations[b])),
        )


def test_records_depend_only_on_seed_and_row_index(word_lists, monkeypatch):
    records = collect_tuples(generate(word_lists, 300))
    assert collect_tuples(generate(word_lists, 300, seed=1)) != records
    assert (
        collect_tuples(generate(word_lists.orderBy(F.desc("word")), 200))
        == records[:200]
    )
    monkeypatch.setattr(generator, "_RECORDS_PER_TASK", 9)
    assert collect_tuples(generate(word_lists, 300)) == records


def test_joined_and_inlined_word_lists_produce_same_records(word_lists, monkeypatch):
    inlined = sorted(collect_tuples(generate(word_lists, 300)))
    monkeypatch.setattr(generator, "MAX_INLINE_WORDS", 10)
    assert sorted(collect_tuples(generate(word_lists, 300))) == inlined


def test_rejects_invalid_arguments(word_lists):
    with pytest.raises(ValueError, match="noun is empty"):
        generate(word_lists.filter("list_name <> 'noun'"), 1)
    with pytest.raises(ValueError, match="-1 records"):
        generate(word_lists, -1)
