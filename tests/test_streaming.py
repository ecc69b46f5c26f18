"""Tests that streaming results are unaffected by crashes, batch size and arrival order."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from civitome.operators.skew import get_shuffle_partitions
from civitome.sources.line_archive import get_header_line, write_files
from civitome.sources.tables import read_table
from civitome.streaming import sql
from civitome.streaming.backfill import backfill_rows
from civitome.streaming.books import BooksWithMainAuthor, DailyRatings, RatingCounts
from civitome.streaming.cities import (
    LatestCityFigures,
    StateRollup,
    stream_latest_city_metrics,
)
from tests.awkward import CATALOGUE_HEADER
from tests.support import make_df


@pytest.mark.parametrize(
    ("kind", "source", "statement"),
    [
        (RatingCounts, "book_records", sql.RATING_COUNTS),
        (DailyRatings, "rating_feed", sql.DAILY_RATINGS),
        (BooksWithMainAuthor, "catalogue_lines", sql.MAIN_AUTHORS),
        (StateRollup, "city_lines", sql.ROLLUP_FROM_FILES),
        (LatestCityFigures, "city_updates", sql.LATEST_CITY_METRICS),
    ],
    ids=["counts", "daily", "authors", "rollup", "figures"],
)
def test_batch_replay_is_idempotent(
    spark, awkward_tables, tmp_path, kind, source, statement
):
    source_df = read_table(spark, awkward_tables.dir, source)
    landing_dir = str(tmp_path / "landing")
    output_dir = tmp_path / "output"
    original_conf = dict(spark.conf.getAll)

    def write_batch(batch_df):
        if source.endswith("_lines"):
            write_files(batch_df, landing_dir, get_header_line(source_df))
        else:
            batch_df.write.mode("append").parquet(landing_dir)

    # Split by source file so that duplicate rows arrive in different batches.
    in_first_batch = source_df["_metadata.file_name"] == "1.parquet"
    write_batch(source_df.filter(in_first_batch))
    kind(spark, landing_dir, output_dir).catch_up()
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()

    write_batch(source_df.filter(~in_first_batch))
    kind(spark, landing_dir, output_dir, files_per_batch=1).catch_up()
    result_df = kind(spark, landing_dir, output_dir).read()
    awkward_tables.assert_gives(
        result_df.select(*awkward_tables.db.sql(statement).columns), statement
    )
    assert (output_dir / "progress" / "commits" / "2").exists()
    assert dict(spark.conf.getAll) == original_conf


def test_tombstone_survives_compaction_and_stale_updates(spark, monkeypatch):
    def apply_update(update_id: int, day: int, is_removal: bool) -> list[int]:
        update = {
            "update_id": update_id,
            "changed_at": datetime(2024, 1, day),
            "is_removal": is_removal,
        }
        result_df = backfill_rows(
            stream,
            [make_df(spark, "city_updates", [{"state": "A", "city": "B", **update}])],
        )
        return [row.update_id for row in result_df.collect()]

    monkeypatch.setattr(LatestCityFigures, "merge_every", 1)
    stream = LatestCityFigures(spark)
    assert apply_update(1, day=1, is_removal=False) == [1]
    assert apply_update(2, day=5, is_removal=True) == []
    assert apply_update(3, day=4, is_removal=False) == []
    assert apply_update(4, day=5, is_removal=False) == [4]


def test_small_backfill_uses_session_shuffle_partitions_for_state_store(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "civitome.streaming.folder_stream.new_folder",
        lambda _, purpose: tmp_path / purpose,
    )
    stream_latest_city_metrics(spark, awkward_tables.dir)
    assert len(
        list(tmp_path.glob("stream/progress/state/0/[0-9]*"))
    ) == get_shuffle_partitions(spark)


def test_running_stream_processes_files_regardless_of_age(spark, tmp_path):
    def ingest_file(name: str, mtime: float | None) -> None:
        hidden_path = Path(stream.landing_dir) / f".{name}"
        hidden_path.write_text(f"{CATALOGUE_HEADER}\n1,Title,{name}-Other\n")
        if mtime:
            os.utime(hidden_path, (mtime, mtime))
        hidden_path.rename(hidden_path.with_name(name))
        query.processAllAvailable()

    stream = BooksWithMainAuthor(spark, tmp_path)
    query = stream.start("100 milliseconds")
    try:
        ingest_file("New", None)
        ingest_file("Old", datetime(2001, 1, 1).timestamp())
    finally:
        query.stop()
    assert sorted(row.main_author for row in stream.read().collect()) == ["New", "Old"]
