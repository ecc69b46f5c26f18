"""Tests for jump consistent hashing against a reference implementation, slot assignment and shard files."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from civitome.llm.queries import shard_report
from civitome.llm.sharding import assign_shards, jump_hash, with_shard, write_shards
from civitome.operators.skew import HOT_KEY_ROWS_SETTING
from civitome.plans.settings import session_settings
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_is_uniform_and_only_moves_keys_to_new_shards():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    for n_shards in (1, 7, 2**31 - 1):
        assert jump_hash(keys[:200], n_shards).tolist() == [
            reference_jump_hash(key, n_shards) for key in keys[:200].tolist()
        ]
    before = jump_hash(keys, 40)
    after = jump_hash(keys, 50)
    assert np.abs(np.bincount(before) / 2500 - 1).max() < 0.08
    assert (
        after[before != after].min() == 40
        and abs((before != after).mean() - 0.2) < 0.01
    )


def test_report_assigns_every_document_to_a_shard(spark, corpus):
    rows = sorted(shard_report(spark, corpus.dir).collect())
    contents = {doc_id: text.encode() for doc_id, text in corpus.texts().items()}
    assert [row[:4] for row in rows] == [
        (n, len(text) + 16, zlib.crc32(text), "key") for n, text in contents.items()
    ]
    assert all(
        row.shard in range(40) and row.grown_shard in (row.shard, 40) for row in rows
    )
    assert_contiguous_slots(rows)


def test_shards_null_and_duplicate_keys_and_writes_in_slot_order(
    spark, tmp_path, as_if_large
):
    rows = [
        (None, "a"),
        (None, "b"),
        *[(5, None)] * 4,
        *((doc_id, "") for doc_id in range(100)),
    ]
    sharded_df = assign_shards(
        with_clashing_columns(
            documents(spark, rows), "slot", "shard", "_slice", "_hash"
        ),
        3,
    )
    assert_clashing_columns_kept(sharded_df)
    sharded_rows = sharded_df.collect()
    assert len(sharded_rows) == len(rows)
    assert_contiguous_slots(sharded_rows)
    int_ids_df = documents(spark, rows).selectExpr("int(doc_id) AS doc_id")
    assert {(row.doc_id, row.shard) for row in sharded_rows} == set(
        collect_tuples(with_shard(int_ids_df, 3))
    )

    write_shards(sharded_df, tmp_path / "shards")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(sum(row.shard == shard for row in sharded_rows)))


def test_hot_key_is_split_across_tasks_without_changing_slots(spark):
    skewed_df = spark.range(0, 6400, numPartitions=32).selectExpr(
        "if(id % 4 = 0, id, NULL) AS doc_id"
    )
    expected = collect_tuples(assign_shards(skewed_df, 3))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf | {HOT_KEY_ROWS_SETTING: "1000"}):
        actual = collect_tuples(
            assign_shards(skewed_df, 3).selectExpr("*", "spark_partition_id()")
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 3
