"""Streams of book records, rating events and catalogue files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civitome.books.catalogue import with_main_author
from civitome.books.ratings import IS_FIVE, breakdown
from civitome.operators.dedupe import deduplicate_by_key
from civitome.schemas import CATALOGUE_FIELDS, to_string_ddl
from civitome.sources.delimited import CATALOGUE_DIALECT
from civitome.sources.deliveries import split_by_arrival, split_evenly
from civitome.sources.tables import read_table
from civitome.streaming.backfill import NUM_DELIVERIES, backfill_lines, backfill_rows
from civitome.streaming.folder_stream import (
    LARGE_STATE_CONF,
    FolderStream,
    SummaryStream,
)


class RatingCounts(SummaryStream):
    """Counts of records rated 5, by language and by year, from Parquet files of book records."""

    def _summary(self) -> DataFrame:
        return breakdown(self._parquet_source("book_records"))


class DailyRatings(SummaryStream):
    """Counts of all ratings, ratings of 5 and late ratings per day and language, from Parquet event files.

    There is no watermark, so events count towards their rating date and are deduplicated no matter how
    late they arrive. The trade-off is unbounded state: one event ID is retained for every event.
    """

    settings = LARGE_STATE_CONF

    def _summary(self) -> DataFrame:
        events = self._parquet_source("rating_feed").selectExpr(
            "event_id",
            "date(rated_at) AS rated_on",
            "lang",
            f"{IS_FIVE} AS is_five",
            "date(sent_at) > date(rated_at) AS is_late",
        )
        grouped_events = deduplicate_by_key(events, "event_id").groupBy(
            "rated_on", "lang"
        )
        count_exprs = [
            "count(*) AS event_ct",
            "count_if(is_five) AS five_ct",
            "count_if(is_late) AS late_ct",
        ]
        return grouped_events.agg(*map(F.expr, count_exprs))


class BooksWithMainAuthor(FolderStream):
    """Catalogue records enriched with their main author, appended exactly once by Spark's file sink."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            to_string_ddl([*CATALOGUE_FIELDS, "main_author"])
        ).parquet(self._table_dir)

    def _writer(self) -> DataStreamWriter:
        books = with_main_author(
            self._delimited_source(CATALOGUE_DIALECT, CATALOGUE_FIELDS)
        )
        return books.writeStream.format("parquet").option("path", self._table_dir)


def stream_rated_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill ``RatingCounts`` from ``book_records``."""
    records = read_table(spark, tables_dir, "book_records")
    return backfill_rows(RatingCounts(spark), split_evenly(records, NUM_DELIVERIES))


def stream_daily_ratings(
    spark: SparkSession, tables_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Backfill ``DailyRatings`` from ``rating_feed``, in order of arrival."""
    feed = read_table(spark, tables_dir, "rating_feed")
    stream = DailyRatings(spark, state_partitions=state_partitions)
    return backfill_rows(stream, split_by_arrival(feed, NUM_DELIVERIES))


def stream_main_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill ``BooksWithMainAuthor`` from ``catalogue_lines`` and return each stored book with its authors."""
    books = backfill_lines(
        BooksWithMainAuthor(spark), read_table(spark, tables_dir, "catalogue_lines")
    )
    return books.select("book_id", "title", "authors", "main_author")
