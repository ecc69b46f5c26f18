"""Test delimited files, schema inference, line archives, batch splitting and appends."""

from datetime import datetime

import pytest

from civitome.books.catalogue import run_catalogue_job
from civitome.books.records import append
from civitome.plans.settings import session_settings
from civitome.quality.file_schema import (
    describe_fields,
    infer_city_schema,
    build_schema,
    load_stored_schema,
)
from civitome.regional.by_header import HeaderWarning, parse_fields_by_header
from civitome.schemas import CITY_FIELDS, TABLES
from civitome.sources.delimited import (
    CITY_DIALECT,
    read_city_files,
    read_delimited,
    with_declared_types,
)
from civitome.sources.deliveries import split_by_arrival, split_evenly
from civitome.sources.line_archive import (
    archive_files,
    read_city_files_inferred,
    restore_files,
    write_files,
)
from civitome.sources.sql import TYPED_CITY_FILES
from tests.awkward import CITY_HEADER, city_line
from tests.support import Tables, make_df, collect_tuples


def test_type_inference_is_lossless(spark, tables):
    cities = read_city_files_inferred(spark, tables.dir)
    assert cities.columns == list(CITY_FIELDS)
    assert {"pop_gdp": "int", "pr_assets": "bigint", "gdp": "string"}.items() <= dict(
        cities.dtypes
    ).items()
    tables.assert_gives(with_declared_types(cities), TYPED_CITY_FILES)


def test_type_inference_preserves_leading_zeros_and_decimal_commas(spark, tmp_path):
    cities = [
        {"state": "01", "gdp": "12,50", "cars": "2.5"},
        {"state": "02", "gdp": "7,25", "cars": 4},
    ]
    (tmp_path / "cities.csv").write_text(
        "\n".join([CITY_HEADER, *map(city_line, cities)])
    )
    typed_df = with_declared_types(
        read_city_files(spark, str(tmp_path)).select("state", "gdp", "cars")
    )
    assert collect_tuples(typed_df) == [("01", "12,50", None), ("02", "7,25", 4)]


def test_schema_built_from_field_metadata_reads_source_files(spark, tmp_path):
    header = "Small;Wide +;Huge;Comma;;small;Blank\n"
    (tmp_path / "a 100%.csv").write_text(header + "2147483647;1;1;1;1e3;-1;null\n")
    (tmp_path / "b.csv").write_text(
        header + "null;2147483648;9223372036854775808;1,5;2;2\n"
    )
    field_metadata = describe_fields(spark, str(tmp_path))
    assert sorted(collect_tuples(field_metadata)) == [
        (1, "Small", "small", "int", 1),
        (2, "Wide +", "wide", "bigint", 0),
        (3, "Huge", "huge", "double", 0),
        (4, "Comma", "comma", "string", 0),
        (5, "", "", "double", 0),
        (6, "small", "small", "int", 0),
        (7, "Blank", "blank", "string", 2),
    ]
    df = read_delimited(
        spark, str(tmp_path), CITY_DIALECT, build_schema(field_metadata)
    )
    assert df.columns == [
        "small",
        "wide",
        "huge",
        "comma",
        "field_5",
        "small_6",
        "blank",
    ]
    assert set(collect_tuples(df)) == {
        (2**31 - 1, 1, 1.0, "1", 1000.0, -1, None),
        (None, 2**31, 2.0**63, "1,5", 2.0, 2, None),
    }


def test_stored_schema_reads_padded_and_large_integers(spark, tmp_path):
    lines = [
        ("a.csv", *line)
        for line in enumerate(["Padded;Large", "1;3000000000", " 2 ;1"], start=1)
    ]
    tables = Tables.write(tmp_path, dict.fromkeys(TABLES, ()) | {"city_lines": lines})
    infer_city_schema(spark, tables.dir, str(tmp_path / "schema"))
    schema = load_stored_schema(spark, str(tmp_path / "schema"))
    df = read_city_files(
        spark, restore_files(spark, tables.dir, "city_lines"), schema=schema
    )
    assert df.dtypes == [("padded", "int"), ("large", "bigint")]
    assert sorted(collect_tuples(df)) == [(1, 3_000_000_000), (2, 1)]


def test_write_files_adds_header_and_preserves_lines_verbatim(spark, tmp_path):
    special_char_lines = ['"a, \\"b\\"",c', "#1, x ", "back\\slash,'", '"', "\x00,é"]
    raw_lines = [
        "\t",
        "  ",
        "\x01",
        *special_char_lines,
        *(f"{n},A-B" for n in range(92)),
    ]
    lines_df = make_df(
        spark,
        "catalogue_lines",
        [("a.csv", *line) for line in enumerate(raw_lines, start=2)],
    )
    write_files(lines_df, str(tmp_path), '"id.`x`",authors')
    files = [path.read_text().split("\n") for path in tmp_path.glob("part-*")]
    assert {file[0] for file in files} == {'"id.`x`",authors'}
    assert set(special_char_lines) <= {line for file in files for line in file}
    assert len(run_catalogue_job(spark, str(tmp_path), preview=False).collect()) == 100


def test_fields_are_parsed_using_per_file_headers(spark):
    lines = [
        ("a", 1, "STATE;Extra;CITY; Pop-GDP ;pop_gdp"),
        ("a", 2, 'XA;"x;y";Town;3000000000;7'),
    ]
    lines += [("b", 2, "Town;XB")]
    lines += [
        ("c", 1, "city;area"),
        ("c", 2, "Other;1,000.5;surplus"),
        ("c", 3, ""),
        ("c", 4, "Short"),
    ]
    with pytest.warns(HeaderWarning) as header_warnings:
        parsed_df = parse_fields_by_header(make_df(spark, "city_lines", lines))
    assert sorted(
        collect_tuples(
            parsed_df.select("file_name", "line_no", "state", "city", "pop_gdp", "area")
        )
    ) == [
        ("a", 2, "XA", "Town", 3_000_000_000, None),
        ("b", 2, None, None, None, None),
        ("c", 2, None, "Other", None, "1,000.5"),
        ("c", 4, None, "Short", None, None),
    ]
    messages = " ".join(str(warning.message) for warning in header_warnings)
    expected = [
        "is absent in 1",
        "lacks columns in 2",
        "repeats columns in 1",
        "adds columns in 1",
        "reorders columns",
    ]
    assert all(substring in messages for substring in expected)


def test_catalogue_job_preserves_input_columns(spark, tmp_path):
    (tmp_path / "books.csv").write_text(
        'isbn,authors\n01,Anne-Marie X\n02,-A\n03,\n04,"A, B"\n'
    )
    books = run_catalogue_job(spark, str(tmp_path), preview=False)
    assert books.columns == ["isbn", "authors", "main_author"]
    assert collect_tuples(books.drop("authors")) == [
        ("01", "Anne"),
        ("02", ""),
        ("03", None),
        ("04", "A, B"),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, as_if_large):
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(1, 500)],
        "short.csv": ["x", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        archived = collect_tuples(archive_files(spark, str(tmp_path)))
    assert sorted(archived) == [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def test_batches_contain_each_row_exactly_once(spark):
    df = make_df(
        spark,
        "day int, sent_at timestamp_ntz",
        [(day, datetime(2024, 1, day)) for day in range(1, 10)],
    )
    days_by_batch = [
        sorted(row.day for row in batch.collect()) for batch in split_by_arrival(df, 3)
    ]
    assert days_by_batch == [[1, 2, 3], [4, 5, 6], [7, 8, 9]]
    assert sorted(
        row.day for batch in split_evenly(df, 3) for row in batch.collect()
    ) == list(range(1, 10))


def test_append_keeps_duplicates_and_rejects_schema_mismatch(spark):
    records = make_df(spark, "book_records", [("Ann", "Title", 5, 2020, "en")])
    assert (
        collect_tuples(append(records, records.select(*reversed(records.columns))))
        == collect_tuples(records) * 2
    )
    with pytest.raises(ValueError, match="lang should be string but is missing"):
        append(records, records.drop("lang"))
    with pytest.raises(ValueError, match="rating should be int but is bigint"):
        append(records, records.withColumn("rating", records.rating.cast("bigint")))
