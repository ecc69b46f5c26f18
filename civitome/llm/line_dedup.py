"""Deduplicate lines shared by many documents, keeping each line in only one of them.

Line hashes are staged once and passed through a pair of Bloom filters (seen once, seen twice). Candidates
flagged by the second filter are counted, and only lines with a frequent hash are shuffled. These are verified
against their text, so false positives never affect the result. Likewise, only documents that may lose a line
are shuffled for rewriting.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.llm.bloom import build_duplicate_filter
from civitome.llm.columns import row_key, with_sparse_annotations
from civitome.llm.text import ascii_lower, split_lines, trim_whitespace, remove_lines
from civitome.operators.sieve import bloom_filter_join
from civitome.operators.skew import (
    KeyProfile,
    fits_broadcast,
    lookup_join,
    profile_key,
    salted_join,
)
from civitome.plans.scratch import stage

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    min_chars: int = 20,
    keep: Literal["first", "last"] = "first",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row of ``docs`` with cross-document duplicate lines removed from its text.

    The deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key has
    at least ``min_chars`` characters and occurs under at least ``min_documents`` ids, its lines are removed
    from all documents except the one with the smallest id, or the largest if ``keep`` is ``last``.
    Adds ``n_lines`` (the count before removal) and ``n_dropped``, replacing columns of the same name.

    Null or empty text counts as one empty line and is left unchanged; text that loses every line becomes empty.
    Rows that share an id count as one document, so duplicate rows get the same result. Null ids also count as
    one document, which is never chosen to retain a duplicate line. Empty input returns no rows.
    """
    if min_documents < 2 or min_chars < 1 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            "min_documents must be 2 or more, min_chars 1 or more, and keep 'first' or 'last'"
        )
    doc_key = row_key(id_col, text_col)
    split_docs = docs.select(doc_key.alias("row"), split_lines(text_col).alias("lines"))
    hashes = stage(_hashed_lines(split_docs, min_chars), "line-hashes")
    row_profile = profile_key(hashes.filter("line_no = 0"), "row")
    frequent_lines = _find_frequent_lines(
        hashes.filter("hash IS NOT NULL"), min_documents
    )
    line_key = ascii_lower(trim_whitespace(F.col("line"))).alias("key")
    candidates = _fetch_line_texts(split_docs, frequent_lines, row_profile).select(
        line_key, "row", "line_no"
    )
    candidates = stage(candidates, "suspected-lines").filter(
        F.length("key") >= min_chars
    )

    canonical_id = _KEEP_AGGREGATES[keep]("id").alias("keeper")
    duplicate_keys = stage(
        _filter_by_document_frequency(candidates, "key", min_documents, canonical_id),
        "repeated-lines",
    )
    lines_to_drop = (
        salted_join(candidates, duplicate_keys, profile_key(candidates, "key"))
        .filter("NOT row.id <=> keeper")
        .groupBy("row")
        .agg(F.collect_set("line_no").alias("line_numbers"))
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        return {
            text_col: remove_lines(F.col(text_col), annotation["line_numbers"]),
            "n_lines": F.size(split_lines(text_col)).cast("bigint"),
            "n_dropped": F.coalesce(
                F.array_size(annotation["line_numbers"]), F.lit(0)
            ).cast("bigint"),
        }

    return with_sparse_annotations(
        docs, doc_key, lines_to_drop, build_output_columns, profile=row_profile
    )


def _explode_lines(split_docs: DataFrame) -> DataFrame:
    return split_docs.select(
        "row", F.posexplode_outer("lines").alias("line_no", "line")
    )


def _hashed_lines(split_docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each line's normalised text as ``hash`` and its exact text as ``spelling``.

    Lines with equal keys share a ``hash``. Full lowercasing is coarser than the key's ASCII-only lowercasing,
    but much faster. Short lines are omitted, except that a short first line is kept with a null ``hash`` so
    that every row of ``split_docs`` is represented by its line 0.
    """
    meets_min_length = F.octet_length("line") >= min_chars
    line_hash = F.when(
        meets_min_length, F.xxhash64(F.lower(trim_whitespace(F.col("line"))))
    )
    lines = _explode_lines(split_docs).filter(
        meets_min_length | (F.col("line_no") == 0)
    )
    return lines.select(
        "row", "line_no", line_hash.alias("hash"), F.xxhash64("line").alias("spelling")
    )


def _find_frequent_lines(hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return the rows whose hash occurs in at least ``min_documents`` documents.

    There are no false negatives: every line whose key meets the threshold is included.
    """
    line_hash = F.col("hash")
    bloom_filter = build_duplicate_filter(hashes, line_hash, hashes.count())
    probes = lookup_join(
        hashes.withColumn("block", bloom_filter.block_of(line_hash)),
        bloom_filter.blocks,
        ["block"],
    )
    candidates = stage(
        probes.filter(bloom_filter.matches(line_hash)).select(*hashes.columns),
        "suspected-hashes",
    )
    frequent_hashes = stage(
        _filter_by_document_frequency(candidates, "hash", min_documents),
        "frequent-hashes",
    )
    return lookup_join(candidates, frequent_hashes, ["hash"], "left_semi")


def _filter_by_document_frequency(
    candidates: DataFrame, column: str, min_documents: int, *id_aggs: Column
) -> DataFrame:
    """Return the values of ``column`` with at least ``min_documents`` distinct ids, plus any aggregates of ``id``."""
    value_id_pairs = candidates.select(column, "row.id").distinct()
    doc_counts = value_id_pairs.groupBy(column).agg(
        F.count("*").alias("n_documents"), *id_aggs
    )
    return doc_counts.filter(F.col("n_documents") >= min_documents).drop("n_documents")


def _fetch_line_texts(
    split_docs: DataFrame, wanted: DataFrame, row_profile: KeyProfile
) -> DataFrame:
    """Return ``row``, ``line_no`` and ``line`` for the ``wanted`` lines. Hash collisions may add extra lines.

    If the exact-text hashes fit in a broadcast, a semi join selects the lines without shuffling the documents.
    Otherwise the documents are joined to the requested line numbers.
    """
    exact_hashes = stage(wanted.select("spelling").distinct(), "spellings")
    if fits_broadcast(exact_hashes):
        return _explode_lines(split_docs).join(
            F.broadcast(exact_hashes),
            F.xxhash64("line") == F.col("spelling"),
            "left_semi",
        )

    line_numbers = stage(
        wanted.groupBy("row").agg(F.collect_set("line_no").alias("line_numbers")),
        "suspected-numbers",
    )
    matched_docs = bloom_filter_join(
        split_docs, line_numbers, row_profile, spread_by="row"
    )
    selected_lines = F.transform(
        "line_numbers",
        lambda idx: F.struct(idx.alias("line_no"), F.get("lines", idx).alias("line")),
    )
    return matched_docs.select("row", F.inline(selected_lines))
