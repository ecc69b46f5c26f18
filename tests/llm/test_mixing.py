"""Tests for source mixing: targets against iterative redistribution, thresholds against a full sort."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from civitome.llm.mixing import plan_mix
from civitome.llm.queries import mix_report
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    with_clashing_columns,
    split_words,
)
from tests.support import make_df, get_physical_plan, collect_tuples


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= over_cap
    return capped


def test_report_meets_target_size_for_each_source(spark, corpus):
    report = mix_report(spark, corpus.dir)
    assert not any(
        node in get_physical_plan(report)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )
    rows_by_id = {row.doc_id: row for row in report.collect()}
    input_rows = corpus.rows("SELECT doc_id, text, source FROM documents")
    docs = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in input_rows
    ]
    assert len(rows_by_id) == len(docs)
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, size, source in docs:
        sizes[source] += size
        sampled_sizes[source] += rows_by_id[doc_id].taken
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    for doc_id, size, source in docs:
        assert rows_by_id[doc_id][1:4] == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert rows_by_id[doc_id].taken in (0, size, 2 * size, 3 * size)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for _, size, other in docs if other == source) / 2 + 0.5
        )


def test_budgets_select_nested_samples_in_hash_order(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'only' AS source", "1 + id % 9 AS size"
    )
    weights = make_df(spark, "source string, weight double", [("only", 1.0)])
    plan = plan_mix(docs, weights, F.col("size"), budgets=(0.1, 0.5, 1.5))
    previous_copies = [0] * 20_000
    for budget in plan.budgets:
        sizes, copies = zip(
            *collect_tuples(
                plan.annotate(docs, budget).orderBy(plan.draw).select("size", "copies")
            )
        )
        assert (
            list(copies) == sorted(copies, reverse=True) and copies[0] - copies[-1] == 1
        )
        assert (
            abs(
                sum(size * n_copies for size, n_copies in zip(sizes, copies))
                - budget * sum(sizes)
            )
            <= 5
        )
        assert all(
            previous <= current for previous, current in zip(previous_copies, copies)
        )
        previous_copies = copies
    with pytest.raises(ValueError, match="budgets"):
        plan.take(docs, 0.2)


def test_handles_caps_null_sources_unweighted_sources_and_duplicates(spark):
    rows = [
        (1, "tiny", 2),
        (1, "tiny", 2),
        (2, "tiny", None),
        (None, None, 44),
        (4, "unweighted", 52),
        (5, "void", 0),
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, source string, size int", rows),
        "copies",
        "target",
    )
    weights = make_df(
        spark,
        "source string, weight int",
        [("tiny", 9), (None, 1), ("void", 5), ("absent", 7)],
    )
    plan = plan_mix(docs, weights, F.col("size"))
    annotated_df = (
        plan.annotate(docs).orderBy("doc_id").select("source_size", "target", "copies")
    )
    assert collect_tuples(annotated_df) == [
        (44, 88.0, 2),
        *[(4, 12.0, 3)] * 3,
        (52, 0.0, 0),
        (0, 0.0, 0),
    ]
    mixed_df = plan.take(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert_clashing_columns_kept(mixed_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {None: 2, 1: 6, 2: 3}
