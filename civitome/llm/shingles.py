"""Compute the set of word n-grams (shingles) of a text as sorted 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from civitome.llm.arrays import lengths_to_offsets, iter_batch_slices, concat_ranges
from civitome.llm.text import null_to_empty
from civitome.llm.workers import release_memory_after

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the distinct ``width``-word shingle hashes of the ASCII-lowercased text. Call ``ship_package`` first.

    A text with fewer words yields a single shingle of all its words. Null or blank text yields none.
    The probability of a hash collision between two texts of n shingles each is about n^2 / 2^64.
    """

    @F.arrow_udf("array<bigint>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(
            _build_shingle_sets(texts[row_slice], width)
            for texts in batches
            for row_slice in iter_batch_slices(texts)
        )

    return shingles(null_to_empty(text))


def _build_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    word_hashes, n_words = _hash_words(texts)
    # Zero-pad each text so that windows never cross text boundaries and short texts still fill one window.
    text_starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(text_starts[-1], np.uint64)
    padded[concat_ranges(text_starts[:-1], n_words)] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes += padded[shift : shift + len(window_hashes)]
        window_hashes *= _ODD_MULTIPLIER
        window_hashes ^= window_hashes >> 32

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    hashes = window_hashes[concat_ranges(text_starts[:-1], n_windows)].view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return pa.ListArray.from_arrays(
        unique_indices.searchsorted(offsets).astype(np.int32), hashes[unique_indices]
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded_words = words.flatten().cast(pa.large_binary()).dictionary_encode()
    unique_words = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[encoded_words.indices.to_numpy()], words.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)
