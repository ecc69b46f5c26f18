"""Tests for CLI commands, run in the shared test SparkSession."""

import pytest

from civitome.books.sql import RECORD_COUNT
from civitome.cli import main
from civitome.sources.line_archive import restore_files
from civitome.sources.tables import table_path
from civitome.streaming.books import RatingCounts


def test_city_commands(spark, awkward_tables, tmp_path, capsys):
    input_dir = restore_files(spark, awkward_tables.dir, "city_lines")
    main(["regional", input_dir, "--mode", "checkpoint_lazy", "--declared-types"])
    assert "post_office_100k_km2" in capsys.readouterr().out
    main(["ingest", "cities", input_dir, str(tmp_path / "load")])
    assert "bad_number" in capsys.readouterr().out
    for expected in ("population, area", "nothing new"):
        main(["publish", input_dir, str(tmp_path / "reports")])
        assert expected in capsys.readouterr().out


def test_book_commands(spark, awkward_tables, tmp_path, capsys):
    records_dir, counts_dir, books_dir = (
        str(tmp_path / name) for name in ("records", "counts", "books")
    )
    main(
        [
            "generate",
            table_path(awkward_tables.dir, "word_lists"),
            records_dir,
            "--count",
            "900",
            "--base-year",
            "1900",
        ]
    )
    main(["ratings", records_dir])
    assert "|1900|" in capsys.readouterr().out.rpartition("year\n")[2]
    main(["watch", "rating-counts", records_dir, counts_dir])
    n_rated_five = spark.read.parquet(records_dir).filter("rating = 5").count()
    assert (
        sum(
            row.record_ct
            for row in RatingCounts(spark, records_dir, counts_dir).read().collect()
        )
        == 2 * n_rated_five
    )
    main(
        [
            "authors",
            restore_files(spark, awkward_tables.dir, "catalogue_lines"),
            books_dir,
        ]
    )
    assert spark.read.parquet(books_dir).columns[-1] == "main_author"


def test_runs_query_by_name(spark, awkward_tables, tmp_path):
    main(
        [
            "query",
            "books.records.record_count",
            awkward_tables.dir,
            "--output",
            str(tmp_path / "count"),
        ]
    )
    awkward_tables.assert_gives(
        spark.read.parquet(str(tmp_path / "count")), RECORD_COUNT
    )


@pytest.mark.parametrize(
    "argv",
    [
        ["ratings", "anywhere", "--mode", "sometimes"],
        ["query", "books.none", "anywhere"],
    ],
)
def test_rejects_unknown_mode_or_query(argv):
    with pytest.raises(SystemExit):
        main(argv)
