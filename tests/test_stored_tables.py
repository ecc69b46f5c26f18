"""Tests for the stored output of loads, exports and maintained tables, including reruns and interrupted writes."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from civitome.analysis import sql as analysis_sql
from civitome.analysis.extracts import sort_cities
from civitome.maintenance import sql
from civitome.maintenance.catalogue_table import CatalogueTable, upsert_catalogue
from civitome.maintenance.city_table import CityTable
from civitome.maintenance.corrections import get_figures_as_of, build_validity_periods
from civitome.maintenance.live_rollup import IncrementalRollup
from civitome.quality import ingest
from civitome.quality.feed import validate_rating_feed
from civitome.regional.cleaning import CLEANED_FIELDS
from civitome.schemas import TABLES
from civitome.sources.bucketed import BucketedTable
from civitome.sources.deliveries import split_evenly
from civitome.sources.sql import CATALOGUE_DATA_LINES
from civitome.sources.tables import read_table
from tests.awkward import CITY_HEADER, city_line
from tests.support import make_df, collect_tuples


@pytest.fixture
def table(spark, awkward_tables):
    return lambda name: read_table(spark, awkward_tables.dir, name)


@pytest.mark.parametrize(
    ("run", "open_load", "archive"),
    [
        (ingest.ingest_cities, ingest.city_load, "city_lines"),
        (ingest.ingest_catalogue, ingest.catalogue_load, "catalogue_lines"),
    ],
)
def test_each_line_is_accepted_or_quarantined_once_after_rerun(
    spark, awkward_tables, tmp_path, run, open_load, archive
):
    for _ in range(2):
        run(spark, awkward_tables.dir, str(tmp_path))
    load = open_load(spark, str(tmp_path))
    lines = awkward_tables.rows(f"FROM {archive} WHERE line_no > 1 AND line_text <> ''")
    accepted = collect_tuples(load.accepted().select("file_name", "line_no"))
    rejected = collect_tuples(load.quarantine())
    assert accepted and rejected
    assert sorted(accepted + [row[:2] for row in rejected]) == sorted(
        row[:2] for row in lines
    )
    assert all(row[:3] in lines and row[3] != "ok" for row in rejected)


def test_accepted_cities_are_cleaned_and_partitioned_by_state(spark, tmp_path):
    cities = [
        {"city": "A", "state": state, "gdp": "12,5", "area": "1,000.5"}
        for state in ("xa ", "XB", "../x")
    ]
    lines = [
        ("a.csv", *line)
        for line in enumerate([CITY_HEADER, *map(city_line, cities)], start=1)
    ]
    load = ingest.city_load(spark, str(tmp_path))
    load.write(ingest.check_city_lines(make_df(spark, "city_lines", lines)))
    assert CLEANED_FIELDS.items() <= dict(load.accepted().dtypes).items()
    assert set(
        collect_tuples(load.accepted().select("state", "gdp", "area", "mac", "cars"))
    ) == {(city["state"], 12.5, 1000.5, 0, None) for city in cities}
    partition_dirs = {path.name for path in tmp_path.glob("*/zone=accepted/*")}
    assert partition_dirs == {"state_code=XA", "state_code=XB", "state_code=other"}


def test_exported_files_preserve_sort_order_by_name(
    spark, awkward_tables, as_if_large, tmp_path
):
    sort_cities(spark, awkward_tables.dir, str(tmp_path / "sorted"))
    files = [pq.read_table(path) for path in sorted(tmp_path.glob("sorted/*.parquet"))]
    assert len(files) > 1 and files[0].column_names == list(TABLES["cities"])
    expected = awkward_tables.rows(
        f"SELECT row_id FROM ({analysis_sql.CITY_POSITIONS}) ORDER BY position"
    )
    assert [
        (row_id,) for file in files for row_id in file["row_id"].to_pylist()
    ] == expected


def test_city_merge_is_idempotent_and_order_independent(
    spark, awkward_tables, table, tmp_path
):
    batches = split_evenly(table("city_updates"), 3)
    for batch_df in [*batches, batches[0]]:
        city_table = CityTable(spark, str(tmp_path))
        city_table.create_if_missing(table("cities"))
        city_table.merge(batch_df)
    awkward_tables.assert_gives(
        city_table.figures().drop("changed_at"), sql.MERGED_CITIES
    )

    assert set(TABLES["cities"]) <= set(city_table.read().columns)
    details_sql = "(SELECT row_id, area, hotels FROM cities)"
    expected_sql = f"SELECT row_id, city, area, hotels FROM ({sql.MERGED_CITIES}) LEFT JOIN {details_sql} USING (row_id)"
    awkward_tables.assert_gives(
        city_table.read().select("row_id", "city", "area", "hotels"), expected_sql
    )


def buckets_per_version(table_dir) -> list[int]:
    return [
        len(list(version_dir.glob("bucket=*")))
        for version_dir in sorted(table_dir.glob("v*"))
    ]


def test_single_row_merge_rewrites_one_bucket_and_uncommitted_version_is_ignored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BucketedTable, "rewrite_every", 3)
    seed_rows = [
        {"row_id": i, "state": "A", "city": str(i), "cars": 0} for i in range(100)
    ]
    CityTable(spark, str(tmp_path)).create_if_missing(
        make_df(spark, "cities", seed_rows), n_buckets=5
    )

    def merge_and_get_cars(city: str) -> dict[str, int]:
        update = {
            "update_id": 1,
            "is_removal": False,
            "changed_at": datetime(2024, 1, 1),
            "cars": 9,
        }
        city_table = CityTable(spark, str(tmp_path))
        city_table.merge(
            make_df(spark, "city_updates", [update | {"state": "A", "city": city}])
        )
        return dict(collect_tuples(city_table.figures().select("city", "cars")))

    initial_cars = {city["city"]: 0 for city in seed_rows}
    assert merge_and_get_cars("1") == initial_cars | {"1": 9}
    max(tmp_path.glob("figures/v*/_SUCCESS")).unlink()
    assert merge_and_get_cars("2") == initial_cars | {"2": 9}
    assert merge_and_get_cars("new") == initial_cars | {"2": 9, "new": 9}
    assert merge_and_get_cars("3") == initial_cars | {"2": 9, "new": 9, "3": 9}
    assert buckets_per_version(tmp_path / "figures") == [5, 1, 1, 1, 5]


def test_single_line_upsert_rewrites_one_bucket_and_resets_previous_outcomes(
    spark, tmp_path
):
    table_dir = tmp_path / "run[1]"
    books = CatalogueTable(spark, str(table_dir))
    books.create_if_missing(
        make_df(spark, "book_catalogue", [{"book_id": str(i)} for i in range(100)]), 5
    )
    for book_id, outcome in [("1", "updated"), ("2", "updated"), ("100", "inserted")]:
        books.upsert(
            make_df(spark, "catalogue_lines", [("a.csv", 2, f"{book_id},Title,,,,,,")])
        )
        assert collect_tuples(
            books.read().filter("outcome <> 'kept'").select("book_id", "outcome")
        ) == [(book_id, outcome)]
    books.upsert(make_df(spark, "catalogue_lines", []))
    assert collect_tuples(
        books.read().selectExpr("count_if(outcome = 'kept')", "count(title)")
    ) == [(101, 3)]
    assert buckets_per_version(table_dir / "books") == [5, 1, 1, 1, 0]


def test_empty_bucketed_table_preserves_schema(spark, tmp_path):
    BucketedTable(spark, tmp_path, ["a"]).create(
        make_df(spark, "a int, b string", []), 3
    )
    reopened = BucketedTable(spark, tmp_path, ["a"])
    row_df = make_df(spark, "a int, b string", [(None, "x")])
    assert reopened.read().dtypes == row_df.dtypes and reopened.read().isEmpty()
    reopened.update(row_df, row_df.unionByName)
    assert collect_tuples(reopened.read()) == [(None, "x")]
    with pytest.raises(FileExistsError):
        reopened.create(row_df, 4)


def test_totals_are_exact_after_correcting_extreme_gdp_values(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(IncrementalRollup, "merge_every", 2)
    rows = [
        ("A", "x", "1.1e30"),
        ("A", "y", "3.3e22"),
        ("A", "z", "7"),
        *[("B", "x", "1e308")] * 2,
        ("B", "z", "10"),
    ]
    rows += [("C", "z", "1e20"), ("D", "x", "1e20"), ("D", "x", "1")]
    cities = [{"state": state, "city": city, "gdp": gdp} for state, city, gdp in rows]
    correction = {
        "gdp": "5",
        "update_id": 1,
        "is_removal": False,
        "changed_at": datetime(2024, 1, 1),
    }
    rollup = IncrementalRollup(spark, str(tmp_path))
    rollup.create_if_missing(make_df(spark, "cities", cities))
    # The second batch replays the first and triggers journal compaction.
    for _ in range(2):
        rollup.apply(
            make_df(
                spark,
                "city_updates",
                [city | correction for city in cities if city["city"] != "z"],
            )
        )
        assert dict(collect_tuples(rollup.read().select("state", "gdp_2016"))) == {
            "A": 17,
            "B": 20,
            "C": 1e20,
            "D": 10,
        }


def test_catalogue_upsert_is_idempotent(spark, awkward_tables, tmp_path):
    for _ in range(2):
        books_df = upsert_catalogue(spark, awkward_tables.dir, str(tmp_path))
    awkward_tables.assert_gives(
        books_df.drop("outcome"),
        f"SELECT * EXCLUDE outcome FROM ({sql.UPSERTED_CATALOGUE})",
    )
    rejected_sql = f"""
        FROM catalogue_lines
        SEMI JOIN (FROM {CATALOGUE_DATA_LINES} WHERE field_ct <> 8 OR book_id IS NULL) USING (file_name, line_no)"""
    awkward_tables.assert_gives(
        CatalogueTable(spark, str(tmp_path)).quarantine().drop("verdict"), rejected_sql
    )


@pytest.mark.parametrize(
    ("day", "held"), [(1, []), (2, [2]), (3, [2]), (4, []), (9, [4])]
)
def test_get_figures_as_of_returns_version_valid_at_timestamp(spark, day, held):
    changes = [(1, 2, False), (2, 2, False), (3, 4, True), (4, 6, False)]
    updates = [
        {
            "update_id": update_id,
            "state": "A",
            "city": "B",
            "is_removal": is_removal,
            "changed_at": datetime(2024, 1, change_day),
        }
        for update_id, change_day, is_removal in changes
    ]
    periods_df = build_validity_periods(make_df(spark, "city_updates", updates))
    assert [
        row.update_id
        for row in get_figures_as_of(periods_df, datetime(2024, 1, day)).collect()
    ] == held
