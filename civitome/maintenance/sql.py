"""DuckDB reference queries for the final contents of the maintained tables."""

from civitome.books.sql import MAIN_AUTHOR
from civitome.schemas import CITY_FIELDS, CORRECTED_METRICS
from civitome.sources.sql import (
    CATALOGUE_DATA_LINES,
    CITY_DATA_LINES,
    GDP,
    exact_sum,
    cast_text,
)

LATEST_CHANGES = """
    FROM city_updates WHERE state IS NOT NULL AND city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY changed_at DESC, update_id DESC) = 1"""

MERGED_CITIES = f"""
    WITH latest AS ({LATEST_CHANGES})
    SELECT row_id, state, city, capital, pop_gdp, gdp, post_offices, cars, motorcycles,
        NULL::BIGINT AS update_id, 'kept' AS outcome
    FROM cities ANTI JOIN latest USING (state, city)
    UNION ALL
    SELECT row_id, state, city, capital, latest.pop_gdp, latest.gdp, latest.post_offices, latest.cars,
        latest.motorcycles, update_id, if(row_id IS NULL, 'inserted', 'updated')
    FROM latest LEFT JOIN cities USING (state, city) WHERE NOT is_removal"""

CORRECTED_ROLLUP = f"""
    SELECT state, count(*) AS city_ct, sum(pop_gdp)::BIGINT AS pop_2016, {exact_sum(GDP)} AS gdp_2016,
        sum(post_offices)::BIGINT AS post_offices_ct, sum(cars)::BIGINT AS cars_ct,
        sum(motorcycles)::BIGINT AS moto_ct, gdp_2016 / nullif(pop_2016, 0) * 1000 AS gdp_capita
    FROM ({MERGED_CITIES}) GROUP BY state"""

VALIDITY_PERIODS = """
    SELECT update_id, state, city, pop_gdp, gdp, post_offices, cars, motorcycles, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY state, city ORDER BY changed_at, update_id) AS valid_to
    FROM (SELECT DISTINCT ON (update_id) * FROM city_updates)
    WHERE state IS NOT NULL AND city IS NOT NULL
    QUALIFY NOT is_removal"""

UPSERTED_CATALOGUE = f"""
    WITH winners AS (
        SELECT * EXCLUDE (file_name, line_no, field_ct) FROM {CATALOGUE_DATA_LINES}
        WHERE field_ct = 8 AND book_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY file_name DESC, line_no DESC) = 1)
    SELECT *, {MAIN_AUTHOR} AS main_author, 'kept' AS outcome FROM book_catalogue ANTI JOIN winners USING (book_id)
    UNION ALL
    SELECT *, {MAIN_AUTHOR}, if(book_id IN (SELECT book_id FROM book_catalogue), 'updated', 'inserted') FROM winners"""

MONTH_END_TOTALS = """
    WITH changes AS (
        SELECT *, date_trunc('month', changed_at)::DATE AS since FROM city_updates
        WHERE state IS NOT NULL AND city IS NOT NULL),
    months AS (SELECT DISTINCT state, since AS month FROM changes),
    latest AS (
        FROM changes JOIN months USING (state) WHERE since <= month
        QUALIFY row_number() OVER (PARTITION BY month, state, city ORDER BY changed_at DESC, update_id DESC) = 1),
    listed AS (SELECT state, city, pop_gdp, month FROM cities JOIN months USING (state)),
    totals AS (
        SELECT state, month, count(*) FILTER (is_removal IS NOT TRUE) AS city_ct,
            sum(if(update_id IS NULL, listed.pop_gdp, latest.pop_gdp)) FILTER (is_removal IS NOT TRUE) AS people,
            count(DISTINCT city) FILTER (since = month) AS changed_ct
        FROM listed FULL JOIN latest USING (state, city, month) GROUP BY state, month
        UNION ALL
        SELECT state, NULL, count(*), sum(pop_gdp), 0 FROM cities GROUP BY state)
    SELECT state, month, city_ct, coalesce(people, 0)::BIGINT AS population, changed_ct,
        lead(month) OVER (PARTITION BY state ORDER BY month NULLS FIRST) AS next_month
    FROM totals"""

_FIELD_EXPRESSIONS = {
    name: f"fields[{position}]" for position, name in enumerate(CITY_FIELDS, start=1)
}
_LINE_FIGURES = ", ".join(
    f"{cast_text(_FIELD_EXPRESSIONS[name], CITY_FIELDS[name])} AS {name}"
    for name in CORRECTED_METRICS
)

EDITION_CORRECTIONS = f"""
    WITH lines AS (
        SELECT file_name, line_no, len(fields) AS field_ct, fields[1] AS city, fields[2] AS state, {_LINE_FIGURES}
        FROM {CITY_DATA_LINES} WHERE city IS NOT NULL AND state IS NOT NULL),
    delivered AS (
        SELECT state, city, pop_gdp, {GDP} AS gdp, post_offices, cars, motorcycles FROM lines WHERE field_ct = 81
        QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY file_name DESC, line_no DESC) = 1),
    listed AS (
        SELECT state, city, pop_gdp, {GDP} AS gdp, post_offices, cars, motorcycles FROM cities
        WHERE city IS NOT NULL AND state IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY row_id) = 1)
    SELECT state, city, if(is_listed, 'changed', 'added') AS change_kind, {", ".join(CORRECTED_METRICS)}
    FROM (FROM delivered EXCEPT FROM listed)
    LEFT JOIN (SELECT state, city, true AS is_listed FROM listed) USING (state, city)
    UNION ALL BY NAME
    SELECT state, city, 'removed' AS change_kind FROM listed ANTI JOIN lines USING (state, city)"""
