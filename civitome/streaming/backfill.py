"""Backfill a stream by replaying historical data through it, e.g. to bootstrap a new stream.

The stream stops after each input batch and resumes from its checkpoint for the next.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from civitome.sources.deliveries import split_evenly
from civitome.sources.line_archive import get_header_line, write_files
from civitome.streaming.folder_stream import FolderStream

NUM_DELIVERIES = 3


def backfill_rows(stream: FolderStream, batches: Iterable[DataFrame]) -> DataFrame:
    """Feed each batch to the stream as Parquet files and return the final output table."""
    for batch_df in batches:
        batch_df.write.mode("append").parquet(stream.landing_dir)
        stream.catch_up()
    return stream.read()


def backfill_lines(
    stream: FolderStream, lines: DataFrame, n_batches: int = NUM_DELIVERIES
) -> DataFrame:
    """Feed a line archive to the stream as batches of delimited files and return the final output table."""
    header = get_header_line(lines)
    for batch_df in split_evenly(lines, n_batches):
        write_files(batch_df, stream.landing_dir, header)
        stream.catch_up()
    return stream.read()
