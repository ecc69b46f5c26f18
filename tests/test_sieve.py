"""Test the Bloom filter join against Spark's plain join."""

import pytest

from civitome.operators.sieve import bloom_filter_join, split_by_bloom_filter
from civitome.operators.skew import profile_key
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_bloom_filter_join_matches_plain_join_with_hot_and_null_keys(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr("civitome.operators.sieve._MAX_PAGES", 1)
    df = spark.range(3000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 6 WHEN 1 THEN NULL ELSE id END AS key", "id % 7 AS a"
    )
    lookup = spark.range(0, 40_000, 3).selectExpr("nullif(id, 0) AS key", "-id AS b")
    joined = bloom_filter_join(df, lookup, profile_key(df, "key"), how)
    expected = df.join(lookup, "key", how)
    assert joined.dtypes == expected.dtypes
    assert_same_rows(collect_tuples(joined), collect_tuples(expected))


@pytest.mark.parametrize("n_keys", [0, 10_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, n_keys):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(100_000), spark.range(n_keys), ["id"]
    )
    assert candidates.filter(f"id < {n_keys}").count() == n_keys
    assert (
        100_000 - candidates.count() == unmatched.count() >= 0.99 * (100_000 - n_keys)
    )
