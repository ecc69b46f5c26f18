"""DuckDB SQL equivalents of the book queries."""

from civitome.sources.sql import CATALOGUE_FILES, parse_digits, score

FIVE_STAR_FROM_CLAUSE = "FROM book_records WHERE rating = 5"
FIVE_STAR_COUNTS_BY_LANG = f"SELECT lang, count(*) AS record_ct {FIVE_STAR_FROM_CLAUSE} GROUP BY lang ORDER BY lang"
FIVE_STAR_COUNTS_BY_YEAR = f"SELECT year, count(*) AS record_ct {FIVE_STAR_FROM_CLAUSE} GROUP BY year ORDER BY year DESC"

RATING_COUNTS = f"""
    SELECT 'lang' AS dimension, lang AS label, (row_number() OVER (ORDER BY lang))::INT AS position, record_ct
    FROM ({FIVE_STAR_COUNTS_BY_LANG})
    UNION ALL
    SELECT 'year', year::VARCHAR, (row_number() OVER (ORDER BY year DESC))::INT, record_ct
    FROM ({FIVE_STAR_COUNTS_BY_YEAR})"""

RATING_BREAKDOWN = f"SELECT dimension, label, record_ct FROM ({RATING_COUNTS})"

RATING_COUNTS_PER_MODE = f"""
    SELECT unnest(['none', 'cache', 'checkpoint', 'checkpoint_lazy']) AS mode, * FROM ({RATING_COUNTS})"""

RECORD_COUNT = "SELECT count(*) AS record_ct FROM book_records"

APPENDED_RECORDS = """
    FROM book_records
    UNION ALL
    SELECT name, title, rating, year, lang FROM (SELECT DISTINCT ON (event_id) * FROM rating_feed)
    WHERE COLUMNS(['name', 'title', 'rating', 'year', 'lang']) IS NOT NULL"""

MAIN_AUTHOR = "string_split(authors, '-')[1]"

BOOKS_WITH_MAIN_AUTHOR = (
    f"SELECT *, {MAIN_AUTHOR} AS main_author FROM ({CATALOGUE_FILES})"
)

AUTHORSHIP = """
    SELECT book_id, author, (min(place) - 1)::INT AS entry_index, min(place) = 1 AS is_main
    FROM (
        SELECT book_id, trim(unnest(entries), ' ') AS author, generate_subscripts(entries, 1) AS place
        FROM (SELECT book_id, string_split(authors, '-') AS entries FROM book_catalogue))
    WHERE book_id IS NOT NULL AND author <> ''
    GROUP BY book_id, author"""

MAIN_AUTHOR_STATS = f"""
    SELECT main_author, count(DISTINCT book_id) AS book_ct, count(DISTINCT title) AS title_ct,
        coalesce(sum(votes) FILTER (score IS NOT NULL), 0)::BIGINT AS ratings_total,
        sum(votes * score) / nullif(ratings_total, 0) AS mean_rating
    FROM (
        SELECT DISTINCT *, {MAIN_AUTHOR} AS main_author,
            {parse_digits("ratings_ct", 12)} AS votes, {score("avg_rating")} AS score
        FROM book_catalogue)
    GROUP BY main_author"""

RATING_CUBE = """
    SELECT lang, year, count(*) AS record_ct, count(*) FILTER (rating = 5) AS five_ct,
        five_ct / record_ct AS five_share, avg(rating) AS mean_rating
    FROM book_records GROUP BY CUBE (lang, year) HAVING count(*) > 0"""

FAVOURITE_TITLES = f"""
    SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, title))::INT AS position,
        title, count(*) AS five_ct, count(DISTINCT name) AS reader_ct
    {FIVE_STAR_FROM_CLAUSE} GROUP BY lang, title QUALIFY position <= 5"""

FIVE_STAR_COUNTS_BY_MAIN_AUTHOR = f"""
    SELECT main_author, lang, count(*) AS five_ct, count(DISTINCT name) AS reader_ct
    FROM ({FIVE_STAR_FROM_CLAUSE})
    LEFT JOIN (SELECT DISTINCT title, {MAIN_AUTHOR} AS main_author FROM book_catalogue WHERE authors IS NOT NULL)
    USING (title)
    GROUP BY main_author, lang"""

FREQUENT_TITLES = """
    SELECT title, count(*) AS record_est, (SELECT count(*) FROM book_records) AS total_ct
    FROM book_records GROUP BY title HAVING 1000 * count(*) >= (SELECT count(*) FROM book_records)"""

# The exact distinct counts that the sketches estimate.
DISTINCT_READERS = f"""
    SELECT lang, year, count(*) AS record_ct, count(DISTINCT name) AS readers, count(DISTINCT title) AS titles
    {FIVE_STAR_FROM_CLAUSE} GROUP BY CUBE (lang, year) HAVING count(*) > 0"""

COAUTHOR_PAIRS = f"""
    WITH credits AS (SELECT book_id, author, count(*) OVER (PARTITION BY author) AS books FROM ({AUTHORSHIP}))
    SELECT a.author AS author_a, b.author AS author_b, count(*) AS book_ct,
        count(*) / (a.books + b.books - count(*)) AS overlap
    FROM credits a JOIN credits b ON a.book_id = b.book_id AND a.author < b.author
    GROUP BY a.author, b.author, a.books, b.books"""

COAUTHOR_GROUPS = f"""
    WITH RECURSIVE
    credits AS MATERIALIZED ({AUTHORSHIP}),
    links AS MATERIALIZED (SELECT DISTINCT a.author, b.author AS other FROM credits a JOIN credits b USING (book_id)),
    smallest(author, group_name) USING KEY (author) AS (
        SELECT DISTINCT author, author FROM credits
        UNION ALL
        SELECT links.other, min(offer.group_name)
        FROM smallest offer
        JOIN links ON links.author = offer.author
        JOIN recurring.smallest known ON known.author = links.other
        WHERE offer.group_name < known.group_name
        GROUP BY links.other)
    SELECT author, group_name, count(*) OVER (PARTITION BY group_name) AS group_size FROM smallest"""
