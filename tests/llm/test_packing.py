"""Tests for sequence packing: pieces match the tokenizer, offsets are contiguous and bounds hold for the optimum."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civitome.llm.bins import best_fit_decreasing, lower_bound
from civitome.llm.packing import split_into_pieces, pack_pieces
from civitome.llm.queries import packing_report
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df


def count_contiguous_sequences(pieces: list, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert all(end <= capacity for end in end_offsets.values())
    return len(end_offsets)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        candidates = (
            (*bins[:i], load + length, *bins[i + 1 :])
            for bins in states
            for i, load in enumerate((*bins, 0))
        )
        states = {
            tuple(sorted(loads)) for loads in candidates if max(loads) <= capacity
        }
    return min(map(len, states))


def test_report_packs_all_pieces_near_optimally(spark, corpus, plain_ids):
    expected = []
    for doc_id, text in corpus.texts().items():
        ids = np.array([*plain_ids(text), 0], "<u4")
        for piece, end in enumerate(
            range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        ):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    report = packing_report(spark, corpus.dir)
    assert report.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    pieces = report.collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert (
        count_contiguous_sequences(pieces, 2048)
        <= 1.01 * sum(piece.length for piece in pieces) / 2048 + 2
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 30).flatmap(
        lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), max_size=7))
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1], np.int64)
    bins, _ = best_fit_decreasing(lengths, capacity)
    assert -(-lengths.sum() // capacity) <= lower_bound(lengths, capacity)
    assert (
        lower_bound(lengths, capacity)
        <= optimal_bin_count(case[1], capacity)
        <= len(set(bins))
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 10, 5), ([51] * 7, 7), ([70] * 4 + [31] * 6, 6)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = Random(2)
    rows = [(doc_id, 0, rng.randint(15, 60)) for doc_id in range(1500)]
    pieces = with_clashing_columns(
        make_df(spark, "doc_id bigint, piece int, length bigint", rows), "offset"
    )
    packing = pack_pieces(pieces, 100, partition_pieces=60)
    assert_clashing_columns_kept(packing.pieces)
    packed = packing.pieces.collect()
    certificates = packing.certificates.collect()
    assert sorted(piece[:3] for piece in packed) == rows
    assert all(row.lower_bound <= row.n_sequences for row in certificates)
    assert count_contiguous_sequences(packed, 100) < sum(
        row.n_sequences for row in certificates if row.exchange == 0
    )


def test_sequences_include_tokens_from_null_and_duplicate_rows(
    spark, vocabulary, plain_ids
):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, None)]
    packing = pack_pieces(
        split_into_pieces(
            with_clashing_columns(documents(spark, rows), "ids"), vocabulary, 4
        ),
        4,
    )
    ids = [*plain_ids("a b c d e f"), 7]
    actual = [
        (np.frombuffer(ids, "<u4").tolist(), *metadata)
        for _, ids, *metadata in packing.sequences().collect()
    ]
    assert_same_rows(
        actual,
        [(ids[3:], [1], [0])] * 2
        + [(ids[:3], [1], [0]), ([*ids[:3], 7], [1, None], [0, 3])],
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark,
                "doc_id bigint, piece int, length bigint",
                [(1, 0, 5), (2, 0, None), (3, 0, 4)],
            ),
            4,
        )


def test_skewed_doc_id_is_packed_across_tasks(spark, as_if_large):
    pieces = spark.range(2000).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "5L AS length"
    )
    packing = pack_pieces(pieces, 10, partition_pieces=200)
    assert max(row.n_sequences for row in packing.certificates.collect()) < 150
    assert 1000 <= count_contiguous_sequences(packing.pieces.collect(), 10) <= 1005
