"""Write and read a tokenized corpus as seekable Zstandard files sorted by document ID.

A corpus directory contains ``tokens/*.zst`` (see ``seekable``) and ``manifest``, a Parquet table with one
row per file. Each task attempt writes uniquely named files. Spark commits the manifest last, and it lists
only files from committed attempts, so orphaned files from a lost executor are never read.
"""

import io
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civitome.llm.arrays import split_bytes, lengths_to_offsets, find_run_starts
from civitome.llm.seekable import SeekableReader, SeekableWriter
from civitome.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, tokenize
from civitome.operators.skew import get_shuffle_partitions
from civitome.plans.shipping import ship_package
from civitome.sources.storage import Storage

_FILE_STATS_COLUMNS = (
    "partition",
    "file_no",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
)
_FILES_SCHEMA = pa.schema(
    [("file", pa.string()), *((name, pa.int64()) for name in _FILE_STATS_COLUMNS)]
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKENS_PER_BATCH = 1 << 20
_BUFFER_BYTES = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    corpus_dir: str,
    vocabulary: Vocabulary,
    *,
    file_tokens: int = 1 << 27,
    file_documents: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize all rows into a new corpus directory on shared storage and return its manifest.

    The writer rolls over to a new file after ``file_tokens`` tokens or ``file_documents`` documents, without
    splitting a document. The manifest records each file's ID range, counts and global token offset (``start``).

    Null or empty text is stored as just the end-of-document token. Null IDs sort first. Rows with duplicate
    IDs are all stored, ordered by text hash. Other columns are ignored, and empty input produces an empty
    manifest. The write fails if the directory already contains a manifest.
    """
    spark = docs_df.sparkSession
    uri = Storage(spark, corpus_dir).uri()
    texts_df = docs_df.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")
    )
    # Tiebreakers let range partitioning split a hot ID across partitions, even if its rows are identical.
    tiebreakers = {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    sorted_df = (
        texts_df.withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", "content")
    )
    write_partition = partial(
        _write_files,
        uri=uri,
        id_bytes=2 if vocabulary.largest_id() < 1 << 16 else 4,
        file_tokens=file_tokens,
        file_documents=file_documents,
    )
    files_df = tokenize(
        sorted_df,
        vocabulary,
        then=write_partition,
        schema=from_arrow_schema(_FILES_SCHEMA).toDDL(),
    )
    # This unpartitioned window only has one row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("partition", "file_no"))
    manifest_df = files_df.withColumn(
        "start", cumulative_tokens - F.col("n_tokens")
    ).drop("partition", "file_no")
    manifest_df.write.parquet(_manifest_path(corpus_dir))
    return spark.read.schema(manifest_df.schema).parquet(_manifest_path(corpus_dir))


def read_token_files(
    spark: SparkSession, corpus_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, files are pruned by ID range and only matching frames are decompressed.
    Unknown IDs return no rows. A corrupt frame or file raises ``CorruptTokenFileError``.
    """
    ship_package(spark)
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
    manifest_df = spark.read.parquet(_manifest_path(corpus_dir)).repartition(
        get_shuffle_partitions(spark)
    )
    read_partition = partial(
        _read_files, uri=Storage(spark, corpus_dir).uri(), wanted=requested_ids
    )
    return manifest_df.mapInArrow(read_partition, from_arrow_schema(_DOCUMENTS_SCHEMA))


def _manifest_path(corpus_dir: str) -> str:
    return f"{str(corpus_dir).rstrip('/')}/manifest"


def _write_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    id_bytes: int,
    file_tokens: int,
    file_documents: int,
) -> Iterator[pa.RecordBatch]:
    fs, corpus_dir = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    documents = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()) for batch in batches
    )
    for file_no, first_doc in enumerate(documents):
        relative_path = (
            f"tokens/{partition_id:06d}-{file_no:04d}-{uuid.uuid4().hex[:12]}.zst"
        )
        fs.create_dir(f"{corpus_dir}/tokens")
        with fs.open_output_stream(
            f"{corpus_dir}/{relative_path}", compression=None, buffer_size=_BUFFER_BYTES
        ) as sink:
            writer = SeekableWriter(sink, id_bytes)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.append(doc_id, np.frombuffer(token_ids, TOKEN_ID_DTYPE))
                if (
                    writer.n_tokens >= file_tokens
                    or writer.n_documents >= file_documents
                ):
                    break
            writer.finish()
        id_range = (
            (writer.doc_ids[0], writer.doc_ids[-1]) if writer.doc_ids else (None, None)
        )
        row = (
            relative_path,
            partition_id,
            file_no,
            *id_range,
            writer.n_documents,
            writer.n_tokens,
        )
        yield pa.record_batch([[value] for value in row], schema=_FILES_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    fs, corpus_dir = FileSystem.from_uri(uri)
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is not None and not _may_contain_ids(manifest_entry, wanted):
            continue
        with fs.open_input_file(f"{corpus_dir}/{manifest_entry['file']}") as source:
            if wanted is None:
                reader = SeekableReader(io.BufferedReader(source, _BUFFER_BYTES))
                yield from _read_frames(
                    reader, np.arange(len(reader)), manifest_entry["start"]
                )
            else:
                reader = SeekableReader(source)
                yield from _read_frames(
                    reader, reader.frames_of(wanted), manifest_entry["start"]
                )


def _may_contain_ids(manifest_entry: dict, wanted: np.ndarray) -> bool:
    min_id = manifest_entry["first_doc_id"]
    max_id = manifest_entry["last_doc_id"]
    return min_id is not None and wanted.searchsorted(min_id) < wanted.searchsorted(
        max_id, "right"
    )


def _read_frames(
    reader: SeekableReader, frames: np.ndarray, file_token_offset: int
) -> Iterator[pa.RecordBatch]:
    global_offsets = file_token_offset + reader.token_offsets
    n_tokens = np.diff(reader.token_offsets)
    for batch_frames in np.split(
        frames, find_run_starts(np.cumsum(n_tokens[frames]) // _TOKENS_PER_BATCH)
    )[1:]:
        token_ids = split_bytes(
            np.concatenate([reader.read(frame) for frame in batch_frames.tolist()]),
            lengths_to_offsets(n_tokens[batch_frames]),
        )
        doc_ids = [reader.doc_id(frame) for frame in batch_frames.tolist()]
        yield pa.record_batch(
            [doc_ids, global_offsets[batch_frames], n_tokens[batch_frames], token_ids],
            schema=_DOCUMENTS_SCHEMA,
        )
