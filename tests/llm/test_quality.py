"""Tests for quality rules against reference SQL and hand-computed examples."""

from random import Random

from civitome.llm.quality import SIGNALS, QualityLimits, apply_quality_rules
from civitome.llm.queries import quality_report
from civitome.llm.sql import QUALITY_VERDICTS
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    make_random_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_tuples


def test_report_matches_sql_without_python_udfs(spark, corpus):
    report = quality_report(spark, corpus.dir)
    assert not any(
        node in get_physical_plan(report)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )
    corpus.assert_gives(report, QUALITY_VERDICTS)


def test_signals_match_hand_computed_values(spark):
    texts = [
        None,
        "",
        "é# b\n\né# b\n \n \né#  b",
        "a b c d e x a b c d e",
        "a a a a a a b",
        "a b c d x a b c d",
    ]
    result_df = apply_quality_rules(documents(spark, list(enumerate(texts))))
    assert collect_tuples(
        result_df.orderBy("doc_id").select(*SIGNALS, "base_failed")
    ) == [
        (0, 0, 0, 0, 0, True),
        (0, 0, 0, 0, 0, True),
        (6, 9, 3, 1, 0, True),
        (11, 11, 0, 0, 10, True),
        (7, 7, 0, 0, 6, True),
        (9, 9, 0, 0, 0, True),
    ]


def test_removes_boilerplate_per_host_and_counts_duplicates_once(spark):
    rng = Random(0)
    bodies = [make_random_text(rng, 12) for _ in range(5)]
    rows = [
        (0, f"Page 1 of 20\n{bodies[0]}", None),
        (1, f"{bodies[1]}\n PAGE  7 of 3 ", None),
        (1, f"{bodies[1]}\n PAGE  7 of 3 ", None),
        (None, f"page 2 of 20\n{make_random_text(rng, 8)}", None),
        (3, f"Page 1 of 20\n{bodies[3]}", "other"),
        (4, None, "other"),
        *((doc_id, bodies[4], "other") for doc_id in range(5, 9)),
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept", "n_words")
    result_df = apply_quality_rules(docs, QualityLimits(line_floor=2))
    assert_clashing_columns_kept(result_df)
    actual = collect_tuples(
        result_df.orderBy("doc_id").select(
            "text", "n_boilerplate_lines", "depleted", "kept"
        )
    )
    assert actual[0][1:] == (1, True, False)
    assert actual[1:] == [
        (bodies[0], 1, False, True),
        *[(bodies[1], 1, False, True)] * 2,
        (rows[4][1], 0, False, True),
        (None, 0, False, False),
        *[(bodies[4], 0, False, True)] * 4,
    ]
