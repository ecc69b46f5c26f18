"""Test line deduplication against reference SQL, and its Bloom filters against exact counts."""

import pytest
from pyspark.sql import functions as F

from civitome.llm import line_dedup
from civitome.llm.bloom import build_duplicate_filter
from civitome.llm.line_dedup import drop_repeated_lines
from civitome.llm.queries import line_dedup_report
from civitome.llm.sql import DEDUPLICATED_LINES
from civitome.plans.scratch import stage
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import collect_tuples


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_report_matches_sql(spark, corpus):
    corpus.assert_gives(line_dedup_report(spark, corpus.dir), DEDUPLICATED_LINES)


def test_saturated_bloom_filter_does_not_change_results(spark, odd_corpus, monkeypatch):
    monkeypatch.setattr("civitome.llm.bloom._HASHES_PER_BLOCK", 10**6)
    odd_corpus.assert_gives(
        line_dedup_report(spark, odd_corpus.dir), DEDUPLICATED_LINES
    )


def test_bloom_filter_finds_all_duplicates_within_and_across_partitions_with_few_false_positives(
    spark,
):
    value_expr = "CASE WHEN id < 200 THEN id DIV 2 WHEN id >= 39900 THEN id - 39000 ELSE id END AS value"
    df = spark.range(0, 40_000, numPartitions=4).selectExpr(value_expr)
    hash_col = F.xxhash64("value")
    bloom_filter = build_duplicate_filter(df, hash_col, expected=40_000)
    joined_df = df.withColumn("block", bloom_filter.block_of(hash_col)).join(
        bloom_filter.blocks, "block"
    )
    candidates = {
        row.value for row in joined_df.filter(bloom_filter.matches(hash_col)).collect()
    }
    assert {*range(100), *range(900, 1000)} <= candidates
    assert len(candidates) < 200 + 400


def test_keeps_lines_in_first_document_with_null_and_duplicate_rows(spark):
    rows = [
        (None, "shared\nown"),
        (1, "Shared\nshort\n shared\r"),
        (2, "SHARED\nshort\nÉclair"),
        (3, "\tshared"),
        (4, "éclair\ntwice over"),
        (4, "éclair\ntwice over"),
        (5, None),
        (6, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows), "n_lines")
    deduped_df = drop_repeated_lines(docs, min_documents=2, min_chars=6)
    assert_clashing_columns_kept(deduped_df)
    assert collect_tuples(
        deduped_df.orderBy("doc_id").select("text", "n_lines", "n_dropped")
    ) == [
        ("own", 2, 1),
        (rows[1][1], 3, 0),
        ("short\nÉclair", 3, 1),
        ("", 1, 1),
        *[("éclair\ntwice over", 2, 0)] * 2,
        (None, 1, 0),
        ("", 1, 0),
    ]


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="min_documents"):
        drop_repeated_lines(documents(spark, []), min_documents=1)


def test_many_identical_rows_get_the_same_result(spark, as_if_large):
    rows = [(1, "shared"), *[(2, "shared\nown")] * 300, (3, "untouched")]
    docs = with_clashing_columns(
        documents(spark, rows), "fields", "_page", "_bits", "_salts"
    )
    deduped_df = drop_repeated_lines(docs, min_documents=2, min_chars=6)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(collect_tuples(deduped_df.select("doc_id", "text"))) == [
        rows[0],
        *[(2, "own")] * 300,
        rows[-1],
    ]


def test_does_not_stage_text_of_lines_below_min_documents(
    spark, either_size, monkeypatch
):
    staged_dfs = {}
    monkeypatch.setattr(
        line_dedup,
        "stage",
        lambda df, name: staged_dfs.setdefault(name, stage(df, name)),
    )
    rows = [
        (1, "a pair\nthrice"),
        (2, "a pair\n Thrice"),
        (3, "x\nTHRICE\nunique" + "\nchorus" * 3),
    ]
    drop_repeated_lines(documents(spark, rows), min_chars=6)
    assert [row.key for row in staged_dfs["suspected-lines"].collect()] == [
        "thrice"
    ] * 3


@pytest.mark.parametrize("colliding", ["hash", "spelling"])
def test_counts_documents_by_id_and_text_despite_hash_collisions(
    spark, either_size, monkeypatch, colliding
):
    hashed_lines = line_dedup._hashed_lines
    xxhash64 = F.xxhash64
    if colliding == "hash":
        monkeypatch.setattr(
            line_dedup,
            "_hashed_lines",
            lambda *args: hashed_lines(*args).withColumn("hash", F.expr("0L")),
        )
    else:
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda *cols: F.expr("0L") if str(cols[0]) == "line" else xxhash64(*cols),
        )
    rows = [
        (None, "x\nthree ids\ntwo ids"),
        (None, "two ids"),
        *[(1, "Three ids\ntwo ids")] * 2,
        (2, "one id\none id\none id\nTHREE IDS"),
        (3, None),
        (4, ""),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows), min_chars=6, keep="last")
    assert collect_tuples(
        deduped_df.orderBy("doc_id", "text").select("text", "n_lines", "n_dropped")
    ) == [
        ("two ids", 1, 0),
        ("x\ntwo ids", 3, 1),
        *[("two ids", 2, 1)] * 2,
        (rows[4][1], 4, 0),
        (None, 1, 0),
        ("", 1, 0),
    ]
