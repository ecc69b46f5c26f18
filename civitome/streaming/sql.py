"""DuckDB reference queries for each stream's expected output once all input has been processed."""

from civitome.books.sql import BOOKS_WITH_MAIN_AUTHOR, RATING_BREAKDOWN
from civitome.maintenance.sql import LATEST_CHANGES
from civitome.regional.sql import STATE_ROLLUP
from civitome.sources.sql import CITY_FILE_METRICS

RATING_COUNTS = RATING_BREAKDOWN

MAIN_AUTHORS = (
    f"SELECT book_id, title, authors, main_author FROM ({BOOKS_WITH_MAIN_AUTHOR})"
)

DAILY_RATINGS = """
    SELECT rated_at::DATE AS rated_on, lang, count(*) AS event_ct, count(*) FILTER (rating = 5) AS five_ct,
        count(*) FILTER (sent_at::DATE > rated_at::DATE) AS late_ct
    FROM (SELECT DISTINCT ON (event_id) * FROM rating_feed) GROUP BY ALL"""

ROLLUP_FROM_FILES = f"""
    WITH cities AS ({CITY_FILE_METRICS})
    SELECT state, capital, pop_2016, gdp_2016, area, post_offices_ct, wal_mart_ct, mc_donalds_ct, cars_ct, moto_ct,
        agr_area
    FROM ({STATE_ROLLUP})"""

LATEST_CITY_METRICS = f"""
    SELECT state, city, update_id, pop_gdp, gdp, post_offices, cars, motorcycles
    FROM ({LATEST_CHANGES}) WHERE NOT is_removal"""
