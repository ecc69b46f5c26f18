"""Column names and types of the input tables."""

from collections.abc import Iterable, Mapping

# Economic sectors; the city files have one company count column per sector.
SECTORS = "abcdefghijklmnopqrstu"
SECTOR_COLUMNS = [f"comp_{sector}" for sector in SECTORS]

# Urban residents by age band.
AGE_COLUMNS = ["ibge_1", "ibge_1_4", "ibge_5_9", "ibge_10_14", "ibge_15_59", "ibge_60"]

# The 81 fields of a city file, in file order. Area and GDP are strings because their values contain commas.
CITY_FIELDS = {
    "city": "string",
    "state": "string",
    "capital": "int",
    **dict.fromkeys(["ibge_res_pop", "ibge_res_pop_bras", "ibge_res_pop_estr"], "int"),
    **dict.fromkeys(["ibge_du", "ibge_du_urban", "ibge_du_rural"], "int"),
    **dict.fromkeys(["ibge_pop", *AGE_COLUMNS], "int"),
    **dict.fromkeys(["ibge_planted_area", "ibge_crop_production"], "int"),
    "idhm_ranking_2010": "int",
    **dict.fromkeys(
        ["idhm", "idhm_renda", "idhm_longevidade", "idhm_educacao"], "double"
    ),
    **dict.fromkeys(["long", "lat", "alt"], "double"),
    **dict.fromkeys(["pay_tv", "fixed_phones"], "int"),
    "area": "string",
    **dict.fromkeys(["regiao_tur", "categoria_tur"], "string"),
    "estimated_pop": "int",
    "rural_urban": "string",
    **dict.fromkeys(
        ["gva_agropec", "gva_industry", "gva_services", "gva_public", "gva_total"],
        "double",
    ),
    "taxes": "double",
    "gdp": "string",
    "pop_gdp": "int",
    "gdp_capita": "double",
    "gva_main": "string",
    "mun_expendit": "bigint",
    **dict.fromkeys(["comp_tot", *SECTOR_COLUMNS], "int"),
    **dict.fromkeys(["hotels", "beds"], "int"),
    **dict.fromkeys(["pr_agencies", "pu_agencies", "pr_bank", "pu_bank"], "int"),
    **dict.fromkeys(["pr_assets", "pu_assets"], "bigint"),
    **dict.fromkeys(["cars", "motorcycles", "wheeled_tractor"], "int"),
    **dict.fromkeys(["uber", "mac", "wal_mart", "post_offices"], "int"),
}

# A correction identifies a city by its key and overwrites these five metrics.
CITY_KEY = ["state", "city"]
CORRECTED_METRICS = ["pop_gdp", "gdp", "post_offices", "cars", "motorcycles"]

# Schema and allowed values of a book record, which is one reader's rating of one book.
RECORD_FIELDS = {
    "name": "string",
    "title": "string",
    "rating": "int",
    "year": "int",
    "lang": "string",
}
LOWEST_RATING, HIGHEST_RATING = 3, 6
MAX_BOOK_AGE = 25
LANGUAGES = ["fr", "en", "es", "de", "it", "pt"]

# The fields of a catalogue file, in file order. All are stored as strings.
CATALOGUE_FIELDS = dict.fromkeys(
    [
        "book_id",
        "title",
        "authors",
        "avg_rating",
        "lang",
        "page_ct",
        "ratings_ct",
        "published",
    ],
    "string",
)

_LINE_ARCHIVE_FIELDS = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

TABLES = {
    "cities": {"row_id": "bigint", **CITY_FIELDS},
    "city_lines": _LINE_ARCHIVE_FIELDS,
    "city_updates": {
        "update_id": "bigint",
        "state": "string",
        "city": "string",
        "is_removal": "boolean",
        **{name: CITY_FIELDS[name] for name in CORRECTED_METRICS},
        "changed_at": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
    },
    "book_records": RECORD_FIELDS,
    "rating_feed": {
        "event_id": "bigint",
        **RECORD_FIELDS,
        "rated_at": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
    },
    "book_catalogue": CATALOGUE_FIELDS,
    "catalogue_lines": _LINE_ARCHIVE_FIELDS,
    "word_lists": {"list_name": "string", "word_no": "bigint", "word": "string"},
    "field_dictionary": {
        "entry_no": "bigint",
        **dict.fromkeys(
            ["field_name", "meaning", "ref_period", "unit", "origin"], "string"
        ),
    },
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def to_string_ddl(column_names: Iterable[str]) -> str:
    """Build a DDL schema string in which every column has type ``string``."""
    return to_ddl(dict.fromkeys(column_names, "string"))
