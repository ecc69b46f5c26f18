"""Catalogue author parsing and statistics. Author lists are delimited by ASCII hyphens, main author first."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitome.functions.numbers import parse_digits, parse_score
from civitome.sources.delimited import read_catalogue_files
from civitome.sources.line_archive import restore_files
from civitome.sources.tables import read_table

AUTHOR_SEPARATOR = "-"


def with_main_author(
    catalogue: DataFrame, separator: str = AUTHOR_SEPARATOR
) -> DataFrame:
    """Add a ``main_author`` column containing ``authors`` up to the first separator, untrimmed.

    The format cannot distinguish a separator from a hyphen within a name, so hyphenated names are truncated.
    """
    return catalogue.withColumn(
        "main_author", F.substring_index("authors", separator, 1)
    )


def run_catalogue_job(
    spark: SparkSession, input_dir: str, preview: bool = True
) -> DataFrame:
    """Read a folder of catalogue files into string columns named by the header, and add the main author."""
    books = with_main_author(read_catalogue_files(spark, input_dir))
    if preview:
        books.show(5)
    return books


def explode_authors(
    catalogue: DataFrame, separator: str = AUTHOR_SEPARATOR
) -> DataFrame:
    """Return one row per book and author, with the author's lowest index in any of the book's author lists.

    Names are trimmed. Empty entries are dropped but still count towards the index.
    """
    entries = F.posexplode(F.split("authors", re.escape(separator))).alias(
        "place", "entry"
    )
    return (
        catalogue.filter("book_id IS NOT NULL")
        .select("book_id", entries)
        .withColumn("author", F.trim("entry"))
        .filter("author <> ''")
        .groupBy("book_id", "author")
        .agg(F.min("place").alias("entry_index"))
        .withColumn("is_main", F.expr("entry_index = 0"))
    )


def summarise_main_authors(catalogue: DataFrame) -> DataFrame:
    """Compute book, title and rating counts and the weighted mean rating for each main author.

    Duplicate rows count once. Spark partitions the distinct counts by book and title, so a prolific
    author does not cause task skew.
    """
    score = parse_score(F.col("avg_rating"))
    votes = F.when(score.isNotNull(), parse_digits(F.col("ratings_ct"), max_digits=12))
    books = with_main_author(catalogue.distinct()).withColumns(
        {"score": score, "votes": votes}
    )
    return books.groupBy("main_author").agg(
        F.expr("count(DISTINCT book_id) AS book_ct"),
        F.expr("count(DISTINCT title) AS title_ct"),
        F.expr("coalesce(sum(votes), 0) AS ratings_total"),
        F.expr("try_divide(sum(score * votes), sum(votes)) AS mean_rating"),
    )


def main_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the catalogue job on the files archived in ``catalogue_lines``."""
    return run_catalogue_job(spark, restore_files(spark, tables_dir, "catalogue_lines"))


def book_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the book-to-author bridge table from ``book_catalogue``."""
    return explode_authors(read_table(spark, tables_dir, "book_catalogue"))


def main_author_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise ``book_catalogue`` by main author."""
    return summarise_main_authors(read_table(spark, tables_dir, "book_catalogue"))
