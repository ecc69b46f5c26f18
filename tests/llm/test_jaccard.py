"""Test the Jaccard join against reference SQL and a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from civitome.llm import prefix_join
from civitome.llm.jaccard import drop_near_duplicates, jaccard_join
from civitome.llm.queries import similarity_report
from civitome.llm.sql import SIMILARITY_COMPONENTS
from tests import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    apply_random_edits,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


def reference_jaccard_pairs(
    texts: list[str], width: int, threshold_pct: int
) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        for words in tokenized
    ]
    pairs = (
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    )
    return [
        (a, b, intersection / union)
        for a, b, intersection, union in pairs
        if 100 * intersection >= threshold_pct * union
    ]


@pytest.fixture(scope="module")
def tangled_texts():
    """Chains of near-duplicates, plus short texts with a vocabulary so small that many pairs are near the threshold."""
    rng = Random(3)
    texts = [make_random_text(rng, length) for length in (12, 25, 40, 60)]
    while len(texts) < 250:
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randint(1, 3)) + " end"
        )
    return texts + [
        " ".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(250)
    ]


def test_report_matches_sql(spark, corpus):
    corpus.assert_gives(similarity_report(spark, corpus.dir), SIMILARITY_COMPONENTS)


@pytest.mark.parametrize("every_link", [False, True])
def test_components_and_links_match_brute_force(spark, tangled_texts, every_link):
    result = jaccard_join(
        documents(spark, enumerate(tangled_texts)),
        width=2,
        similarity=0.7,
        every_link=every_link,
    )
    links = reference_jaccard_pairs(tangled_texts, 2, 70)
    edges = [link[:2] for link in links] + [
        (doc_id, doc_id) for doc_id in range(len(tangled_texts))
    ]
    expected = [
        (doc_id, min(component))
        for component in brute_force.components(edges)
        for doc_id in component
    ]
    assert_same_rows(
        collect_tuples(result.documents.select("doc_id", "component_id")), expected
    )
    duplicate_ids = {b for _, b, similarity in links if similarity == 1}
    representative_links = [
        link for link in links if duplicate_ids.isdisjoint(link[:2])
    ]
    if every_link:
        assert_same_rows(collect_tuples(result.links), representative_links)
    else:
        assert set(collect_tuples(result.links)) <= set(representative_links)


def test_large_cluster_avoids_all_pairs_comparison_and_keeps_edge_case_rows(
    spark, monkeypatch
):
    original_verify = prefix_join._verify
    candidate_counts = []

    def verify_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(prefix_join, "_verify", verify_spy)
    rng = Random(4)
    base_text = make_random_text(rng, 200)
    near_duplicates = [
        (doc_id, apply_random_edits(rng, base_text, 1 + doc_id % 2))
        for doc_id in range(10, 1500)
    ]
    edge_cases = [
        (None, base_text),
        (1, None),
        (2, None),
        (3, " "),
        (4, "Few words"),
        (4, "Few words"),
        (5, "few  WORDS"),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(
            documents(spark, near_duplicates + edge_cases), "shingles"
        )
    )
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        2,
        3,
        4,
        4,
        10,
    ]
    assert_clashing_columns_kept(deduped_df)
    assert sum(candidate_counts) < 25 * len(near_duplicates)


@pytest.mark.parametrize(
    "settings", [{"width": 0}, {"similarity": 0}, {"similarity": 1.1}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), **settings)


def test_removes_duplicates_and_keeps_edge_case_rows_without_broadcast(
    spark, as_if_large
):
    rows = [
        (None, "a b"),
        (None, "c"),
        (1, None),
        *[(2, "A b")] * 50,
        *((doc_id, "a  B") for doc_id in range(3, 90)),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows), "_page", "_bits")
    )
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        None,
        1,
        *[2] * 50,
    ]
    assert_clashing_columns_kept(deduped_df)
