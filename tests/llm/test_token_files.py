"""Tests for token files: round trips, selective reads, Zstandard compatibility and corruption handling."""

import io
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException

from civitome.llm.queries import token_file_report
from civitome.llm.seekable import CorruptTokenFileError, SeekableReader, SeekableWriter
from civitome.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import collect_tuples


def make_seekable_file(tokens_by_doc: dict, id_bytes: int = 4) -> bytearray:
    sink = io.BytesIO()
    writer = SeekableWriter(sink, id_bytes)
    for doc_id, ids in tokens_by_doc.items():
        writer.append(doc_id, np.array(ids))
    writer.finish()
    return bytearray(sink.getvalue())


def test_report_round_trips_tokens_in_doc_id_order(spark, corpus, plain_ids):
    expected, start = [], 0
    for doc_id, text in corpus.texts().items():
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(collect_tuples(token_file_report(spark, corpus.dir))) == expected


def test_handles_small_files_null_ids_duplicates_and_orphan_files(
    spark, tmp_path, vocabulary, plain_ids
):
    rows = [
        (None, "no id"),
        (-4, None),
        (2, "twice"),
        (2, "twice"),
        *((n, f"text {n}") for n in range(10, 20)),
    ]
    output_dir = tmp_path / "my corpus é"
    docs = with_clashing_columns(documents(spark, rows[::-1]), "ids", "start")
    files = (
        write_token_files(docs, str(output_dir), vocabulary, file_documents=3)
        .orderBy("start")
        .collect()
    )
    assert len(files) >= 5 and sum(file.n_documents for file in files) == len(rows)

    def read_tokens(doc_ids=None) -> list[tuple]:
        token_rows = sorted(
            read_token_files(spark, str(output_dir), doc_ids).collect(),
            key=lambda row: row.start,
        )
        return [
            (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
        ]

    # Simulate a partial file left by a failed task attempt.
    (output_dir / "tokens" / "000000-0000-unfinished.zst").write_bytes(b"half a frame")
    expected = [(doc_id, [*plain_ids(text), 7]) for doc_id, text in rows]
    assert read_tokens() == expected
    # Files with no requested documents are never opened, so truncating one has no effect.
    (output_dir / files[-1].file).write_bytes(b"")
    assert read_tokens([2, 11, 5, 1000]) == [
        row for row in expected if row[0] in (2, 11)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(output_dir), vocabulary)


@pytest.mark.parametrize("text", ["'same'", "string(id)"])
def test_skewed_doc_id_is_written_across_tasks(
    spark, tmp_path, vocabulary, as_if_large, text
):
    docs = spark.range(0, 800, numPartitions=16).selectExpr(
        "5 AS doc_id", f"{text} AS text"
    )
    files = write_token_files(docs, str(tmp_path), vocabulary).collect()
    assert max(file.n_documents for file in files) <= 200
    assert (
        read_token_files(spark, str(tmp_path), [5]).select("start").distinct().count()
        == 800
    )


def test_standard_zstd_decompressor_returns_raw_token_ids():
    content = make_seekable_file({None: [1, 2], 5: [65535], 6: [3] * 1000}, id_bytes=2)
    stream = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u2").tolist() == [1, 2, 65535, *[3] * 1000]
    assert content[-9:] == bytes.fromhex("04000000 80 b1ea928f")


def test_corruption_is_detected_and_isolated_to_its_frame():
    content = make_seekable_file({1: [70_000, 9], 2: [5, 6, 7]})
    # Deliberately flip one bit to corrupt the first frame.
    content[content.index((70_000).to_bytes(4, "little"))] ^= 1
    reader = SeekableReader(io.BytesIO(content))
    assert [reader.read(frame).tolist() for frame in reader.frames_of([2])] == [
        [5, 6, 7]
    ]
    with pytest.raises(CorruptTokenFileError, match="checksum"):
        reader.read(0)
    for truncated in (content[:-1], content[:4], content[-12:]):
        with pytest.raises(CorruptTokenFileError):
            SeekableReader(io.BytesIO(truncated))
