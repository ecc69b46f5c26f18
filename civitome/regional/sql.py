"""DuckDB equivalents of the regional queries."""

from civitome.regional.cleaning import ROLLUP_FIELDS
from civitome.sources.sql import (
    AREA,
    CITY_FILE_METRICS,
    CITY_LINES,
    GDP,
    NUMERIC_CITIES,
    exact_sum,
    cast_text,
)

CLEAN_CITIES = f"""
    SELECT row_id, city, state, capital, ibge_res_pop_bras, ibge_res_pop_estr, pop_gdp, gdp, area,
        ibge_planted_area, ibge_crop_production, post_offices, coalesce(wal_mart, 0) AS wal_mart,
        coalesce(mac, 0) AS mac, cars, motorcycles, hotels, beds
    FROM {NUMERIC_CITIES}"""

PARSED_NUMBERS = f"SELECT row_id, gdp AS gdp_text, {GDP} AS gdp, area AS area_text, {AREA} AS area FROM cities"

_CAPITAL = "first(city ORDER BY capital DESC NULLS LAST, city NULLS LAST)"

STATE_CAPITALS = f"""
    SELECT state, {_CAPITAL} AS capital, count(*) FILTER (capital = 1) AS flagged_ct, count(*) AS city_ct
    FROM cities GROUP BY state"""

STATE_ROLLUP = f"""
    SELECT *, gdp_2016 / nullif(pop_2016, 0) * 1000 AS gdp_capita
    FROM (
        SELECT state, {_CAPITAL} AS capital,
            sum(ibge_res_pop_bras)::BIGINT AS pop_brazil,
            sum(ibge_res_pop_estr)::BIGINT AS pop_foreign,
            sum(pop_gdp)::BIGINT AS pop_2016,
            {exact_sum("gdp")} AS gdp_2016,
            sum(post_offices)::BIGINT AS post_offices_ct,
            coalesce(sum(wal_mart), 0)::BIGINT AS wal_mart_ct,
            coalesce(sum(mac), 0)::BIGINT AS mc_donalds_ct,
            sum(cars)::BIGINT AS cars_ct,
            sum(motorcycles)::BIGINT AS moto_ct,
            {exact_sum("area")} AS area,
            sum(ibge_planted_area) / 100 AS agr_area,
            sum(ibge_crop_production)::BIGINT AS agr_prod,
            sum(hotels)::BIGINT AS hotels_ct,
            sum(beds)::BIGINT AS beds_ct
        FROM {NUMERIC_CITIES} GROUP BY state)
    ORDER BY state NULLS FIRST"""

ROLLUP_PREVIEW = f"{STATE_ROLLUP} LIMIT 5"

_POST_PER_PERSON = (
    "trunc(post_offices_ct / nullif(pop_2016, 0) * 1e8) / 100 AS post_office_1m_inh"
)
_POST_PER_AREA = (
    "trunc(post_offices_ct / nullif(area, 0) * 1e7) / 100 AS post_office_100k_km2"
)

POSTAL_INDICATORS = f"""
    SELECT state, capital, pop_2016, post_offices_ct, area, {_POST_PER_PERSON}, {_POST_PER_AREA}
    FROM ({STATE_ROLLUP}) ORDER BY post_office_1m_inh DESC NULLS LAST, state NULLS FIRST"""


def _ranking_query(columns: str, limit: int = 5) -> str:
    metric = columns.split()[-1]
    return f"""
        FROM (SELECT state, capital, {columns} FROM ({STATE_ROLLUP}))
        ORDER BY {metric} DESC NULLS LAST, state NULLS FIRST LIMIT {limit}"""


BY_POPULATION = _ranking_query("pop_2016", 30)
BY_AREA = _ranking_query("round(area::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS area", 30)
BY_RESTAURANTS = _ranking_query(
    "pop_2016, mc_donalds_ct, trunc(mc_donalds_ct / nullif(pop_2016, 0) * 1e8) / 100 AS mcd_1m_inh"
)
BY_SUPERMARKETS = _ranking_query(
    "pop_2016, wal_mart_ct, trunc(wal_mart_ct / nullif(pop_2016, 0) * 1e8) / 100 AS walmart_1m_inh"
)
BY_GDP_PER_CAPITA = _ranking_query(
    "pop_2016, gdp_2016, trunc(gdp_capita)::BIGINT AS gdp_capita"
)
BY_POST_PER_PERSON = _ranking_query(f"pop_2016, post_offices_ct, {_POST_PER_PERSON}")
BY_POST_PER_AREA = _ranking_query(f"post_offices_ct, area, {_POST_PER_AREA}")
BY_VEHICLES = _ranking_query(
    "pop_2016, cars_ct, moto_ct, trunc((cars_ct + moto_ct) / nullif(pop_2016, 0) * 1e5) / 100 AS veh_1k_inh"
)
BY_PLANTED_SHARE = _ranking_query(
    "trunc(area)::BIGINT AS area, agr_area, trunc(agr_area / nullif(area, 0) * 1000) / 10 AS agr_area_pct"
)


def _combined_report_query(reports: dict[str, tuple[str, str]]) -> str:
    return " UNION ALL ".join(f"""SELECT '{name}' AS report,
                (row_number() OVER (ORDER BY {metric} DESC NULLS LAST, state NULLS FIRST))::INT AS position,
                state, capital, {metric}::DOUBLE AS value
            FROM ({ranking_sql})""" for name, (ranking_sql, metric) in reports.items())


_POSTAL_REPORTS = {
    "post_by_population": (BY_POST_PER_PERSON, "post_office_1m_inh"),
    "post_by_area": (BY_POST_PER_AREA, "post_office_100k_km2"),
}

COMBINED_POSTAL_REPORT = _combined_report_query(_POSTAL_REPORTS)

COMBINED_REPORT = _combined_report_query(
    {
        "population": (BY_POPULATION, "pop_2016"),
        "area": (BY_AREA, "area"),
        "mcdonalds": (BY_RESTAURANTS, "mcd_1m_inh"),
        "walmart": (BY_SUPERMARKETS, "walmart_1m_inh"),
        "gdp_per_capita": (BY_GDP_PER_CAPITA, "gdp_capita"),
        "vehicles": (BY_VEHICLES, "veh_1k_inh"),
        "agriculture": (BY_PLANTED_SHARE, "agr_area_pct"),
        **_POSTAL_REPORTS,
    }
)

COMBINED_REPORT_FROM_FILES = (
    f"WITH cities AS MATERIALIZED ({CITY_FILE_METRICS}) {COMBINED_REPORT}"
)

COMBINED_REPORT_PER_MODE = f"""
    SELECT unnest(['none', 'cache', 'checkpoint', 'checkpoint_lazy']) AS mode, * FROM ({COMBINED_REPORT})"""

_CLEANED_FIELD_EXPRS = {name: cast_text(name, "bigint") for name in ROLLUP_FIELDS}
_CLEANED_FIELD_EXPRS |= {
    name: f"coalesce({_CLEANED_FIELD_EXPRS[name]}, 0)" for name in ("wal_mart", "mac")
}
_CLEANED_FIELD_EXPRS |= {"city": "city", "state": "state", "gdp": GDP, "area": AREA}

FIELDS_BY_HEADER = f"""
    WITH headers AS (
        SELECT file_name, [trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_') FOR name IN written] AS names
        FROM {CITY_LINES} WHERE line_no = 1),
    picked AS MATERIALIZED (
        SELECT file_name, line_no, {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in _CLEANED_FIELD_EXPRS)}
        FROM {CITY_LINES} LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND line_text <> '')
    SELECT file_name, line_no, {", ".join(f"{expr} AS {name}" for name, expr in _CLEANED_FIELD_EXPRS.items())} FROM picked"""
