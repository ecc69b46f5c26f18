"""DuckDB SQL equivalents of the data quality checks."""

from civitome.regional.sql import STATE_ROLLUP
from civitome.schemas import AGE_COLUMNS, CITY_FIELDS, SECTOR_COLUMNS
from civitome.sources.sql import (
    CATALOGUE_DATA_LINES,
    CITY_DATA_LINES,
    CITY_FILE_METRICS,
    CITY_HEADER,
    GDP,
    NUMERIC_CITIES,
    parse_digits,
    exact_sum,
    number,
    score,
    cast_text,
)

_COMMA_REPLACEMENTS = {"gdp": ".", "area": ""}
_NUMERIC_FIELDS = [
    name
    for name, dtype in CITY_FIELDS.items()
    if dtype != "string" or name in _COMMA_REPLACEMENTS
]


def _is_unparseable(name: str) -> str:
    raw_sql = f"fields[{list(CITY_FIELDS).index(name) + 1}]"
    if name in _COMMA_REPLACEMENTS:
        parsed_sql = number(f"replace({raw_sql}, ',', '{_COMMA_REPLACEMENTS[name]}')")
    else:
        parsed_sql = cast_text(raw_sql, CITY_FIELDS[name])
    return f"({raw_sql} IS NOT NULL AND {parsed_sql} IS NULL)"


CITY_LINE_VALIDATION = f"""
    SELECT file_name, line_no, fields[1] AS city, fields[2] AS state,
        CASE WHEN len(fields) <> 81 THEN 'field_count'
            WHEN city IS NULL OR state IS NULL THEN 'missing_key'
            WHEN {" OR ".join(map(_is_unparseable, _NUMERIC_FIELDS))} THEN 'bad_number'
            ELSE 'ok' END AS verdict
    FROM {CITY_DATA_LINES}"""

TYPED_CATALOGUE_LINES = f"""
    WITH checked AS (
        SELECT *, CASE WHEN field_ct <> 8 THEN 'field_count'
            WHEN {parse_digits("book_id")} IS NULL THEN 'bad_id' ELSE 'ok' END AS verdict
        FROM {CATALOGUE_DATA_LINES})
    FROM (SELECT file_name, line_no, verdict FROM checked)
    LEFT JOIN (
        SELECT file_name, line_no, {parse_digits("book_id")} AS book_id, title, authors,
            {score("avg_rating")} AS avg_rating, lang,
            {parse_digits("page_ct")} AS page_ct, {parse_digits("ratings_ct")} AS ratings_ct,
            if(try_cast(published AS DATE)::VARCHAR = published, try_cast(published AS DATE), NULL) AS published
        FROM checked WHERE verdict = 'ok')
    USING (file_name, line_no)"""

FEED_FAILURES = """
    SELECT event_id, failed = '' AS is_valid, failed
    FROM (
        SELECT DISTINCT ON (event_id) event_id, concat_ws(',',
            CASE WHEN name IS NULL OR trim(name, ' ') = '' THEN 'name' END,
            CASE WHEN title IS NULL OR trim(title, ' ') = '' THEN 'title' END,
            CASE WHEN rating IS NULL OR rating < 3 OR rating > 6 THEN 'rating' END,
            CASE WHEN year IS NULL OR year > year(rated_at) OR year(rated_at) - year > 25 THEN 'year' END,
            CASE WHEN lang IS NULL OR lang NOT IN ('fr', 'en', 'es', 'de', 'it', 'pt') THEN 'lang' END) AS failed
        FROM rating_feed)"""

_HEADER_FIELDS = f"(SELECT generate_subscripts(written, 1) AS position, unnest(written) AS header FROM {CITY_HEADER})"
_FIELD_VALUES = f"""(
    FROM (SELECT generate_subscripts(fields, 1) AS position, unnest(fields) AS text FROM {CITY_DATA_LINES})
    WHERE text IS NOT NULL)"""
_IS_INTEGER = "regexp_full_match(text, ' *[+-]?[0-9]+ *')"

CITY_FILE_FIELDS = f"""
    SELECT position::INT AS position, header,
        trim(regexp_replace(lower(header), '[^a-z0-9]+', '_', 'g'), '_') AS column_name,
        CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and({_IS_INTEGER} AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and({_IS_INTEGER} AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and({number("text")} IS NOT NULL) THEN 'double'
            ELSE 'string' END AS inferred_type,
        (SELECT count(*) FROM {CITY_DATA_LINES}) - count(text) AS null_ct
    FROM {_HEADER_FIELDS} LEFT JOIN {_FIELD_VALUES} USING (position)
    GROUP BY position, header"""

DICTIONARY_STATUS = f"""
    WITH in_files AS (
        SELECT DISTINCT ON (field_name) lower(trim(header, ' ')) AS field_name, count(text) AS filled_ct
        FROM {_HEADER_FIELDS} LEFT JOIN {_FIELD_VALUES} USING (position)
        GROUP BY position, header ORDER BY position),
    documented AS (
        SELECT lower(trim(field_name, ' ')) AS field_name, count(*) AS entries, first(unit ORDER BY entry_no) AS unit
        FROM field_dictionary GROUP BY 1)
    SELECT field_name,
        CASE WHEN documented.field_name IS NULL THEN 'undocumented'
            WHEN in_files.field_name IS NULL THEN 'not_in_data' ELSE 'documented' END AS status,
        coalesce(entries, 0) AS entry_ct, unit, filled_ct
    FROM in_files FULL JOIN documented USING (field_name)
    WHERE field_name <> ''"""


def _column_profile(name: str) -> str:
    value_sql, numeric_sql = (
        (f"if(isfinite({name}), {name}, NULL)", "value")
        if name in _NUMERIC_FIELDS
        else (name, "NULL")
    )
    return f"""
        SELECT '{name}' AS column_name, count(*) - count(value) AS null_ct, count(DISTINCT value) AS distinct_ct,
            min({numeric_sql}::DOUBLE) AS min_value, max({numeric_sql}::DOUBLE) AS max_value, avg({numeric_sql}::DOUBLE) AS mean_value
        FROM (SELECT {value_sql} AS value FROM parsed)"""


CITY_COLUMN_PROFILES = f"""
    WITH parsed AS MATERIALIZED {NUMERIC_CITIES} {" UNION ALL ".join(map(_column_profile, CITY_FIELDS))}"""

TOTAL_MISMATCHES = " UNION ALL ".join(
    f"""SELECT row_id, '{rule}' AS rule_name, {total}::BIGINT AS stated, list_sum([{components}])::BIGINT AS summed
        FROM cities WHERE stated <> summed"""
    for rule, total, components in [
        ("residents", "ibge_res_pop", "ibge_res_pop_bras, ibge_res_pop_estr"),
        ("homes", "ibge_du", "ibge_du_urban, ibge_du_rural"),
        ("ages", "ibge_pop", ", ".join(AGE_COLUMNS)),
        ("companies", "comp_tot", ", ".join(SECTOR_COLUMNS)),
    ]
)

REPAIRED_GDP = f"""
    SELECT row_id, state, {GDP} AS gdp_stated,
        if(isfinite(gdp_capita), pop_gdp * gdp_capita / 1000, NULL) AS gdp_implied,
        coalesce(gdp_stated > 0 AND gdp_stated < 0.01 * gdp_implied, false) AS repaired,
        if(repaired, gdp_stated * 1000, gdp_stated) AS gdp_repaired
    FROM cities"""

DUPLICATE_CITIES = """
    SELECT row_id, state, city, min(row_id) OVER copies AS keep_row_id, count(*) OVER copies AS copy_ct
    FROM cities WHERE state IS NOT NULL AND city IS NOT NULL
    WINDOW copies AS (PARTITION BY lower(trim(nfc_normalize(state), ' ')), lower(trim(nfc_normalize(city), ' ')))
    QUALIFY copy_ct > 1"""

GDP_OUTLIERS = f"""
    WITH RECURSIVE
    usable AS MATERIALIZED (
        SELECT row_id, state, gdp / pop_gdp * 1000 AS gdp_per_head FROM {NUMERIC_CITIES} WHERE gdp > 0 AND pop_gdp > 0),
    clipped AS (
        SELECT row_id, state, ln(gdp_per_head) AS x, 0 AS step, false AS is_out, true AS goes_on FROM usable
        UNION ALL
        SELECT *, bool_or(is_out) OVER (PARTITION BY state)
        FROM (
            SELECT row_id, state, x, step + 1,
                min(x) OVER own < max(x) OVER own AND abs(x - avg(x) OVER own) > 2.5 * stddev_pop(x) OVER own AS is_out
            FROM clipped WHERE goes_on AND NOT clipped.is_out
            WINDOW own AS (PARTITION BY state)))
    FROM usable LEFT JOIN (SELECT row_id, step AS removed_in_round FROM clipped WHERE is_out) USING (row_id)"""

REPAIR_EFFECTS = f"""
    SELECT state, count(*) FILTER (NOT kept) AS dropped_ct, count(*) FILTER (kept AND repaired) AS rescaled_ct,
        sum(pop_gdp)::BIGINT AS pop_reported, (sum(pop_gdp) FILTER (kept))::BIGINT AS pop_repaired,
        {exact_sum("gdp_stated")} / nullif(pop_reported, 0) * 1000 AS gdp_capita_reported,
        {exact_sum("if(kept, gdp_repaired, NULL)")} / nullif(pop_repaired, 0) * 1000 AS gdp_capita_repaired
    FROM (
        SELECT *, row_id NOT IN (SELECT row_id FROM ({DUPLICATE_CITIES}) WHERE row_id <> keep_row_id) AS kept
        FROM ({REPAIRED_GDP}) JOIN (SELECT row_id, pop_gdp FROM cities) USING (row_id))
    GROUP BY state"""

_STATE_METRICS = f"""
    FROM (SELECT state, COLUMNS(* EXCLUDE (state, capital))::DOUBLE FROM ({STATE_ROLLUP}))
    UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(* EXCLUDE state)))"""

EDITION_DIFFERENCES = f"""
    SELECT coalesce(old.state, new.state) AS state, coalesce(old.figure, new.figure) AS figure,
        old.value AS old_value, new.value AS new_value,
        (new_value - old_value) / nullif(abs(old_value), 0) * 100 AS change_pct
    FROM ({_STATE_METRICS}) old
    FULL JOIN (WITH cities AS ({CITY_FILE_METRICS}) {_STATE_METRICS}) new
    ON old.figure = new.figure AND old.state IS NOT DISTINCT FROM new.state"""
