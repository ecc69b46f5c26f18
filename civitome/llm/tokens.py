"""Encode text as token IDs using a vocabulary file from the ``tokenizers`` library.

In Spark, token IDs are packed into binary values as little-endian unsigned 32-bit integers.
Decode them with ``numpy.frombuffer(value, TOKEN_ID_DTYPE)``.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from civitome.llm.arrays import (
    split_bytes,
    concat_bytes,
    lengths_to_offsets,
    iter_batch_slices,
)
from civitome.llm.workers import release_memory_after
from civitome.plans.shipping import ship_package

TOKEN_ID_DTYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAX_MEMO_BYTES = 32 << 20
_CHUNKS_PER_TEXT = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token ID. The file is only needed on the driver."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, tokenizer_dir: str | None = None
    ) -> "Vocabulary":
        """Create a vocabulary from a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name),
            end_id,
        )

    def definition(self) -> str:
        """Return the contents of the tokenizer file."""
        with open(self.path, encoding="utf-8") as file:
            return file.read()

    def largest_id(self) -> int:
        """Return the largest token ID that can appear in a document."""
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())


def tokenize(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    schema: str = "doc_id bigint, ids binary",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row into ``doc_id`` (bigint) and ``ids``, preserving row order and partitioning.

    The full text is encoded without adding special tokens, then the end-of-document token is appended.
    Null text is treated as empty and produces only that token. ``then`` can map each partition's batches
    to a different ``schema`` in the same Python worker, avoiding a round trip through the JVM.
    """
    ship_package(docs_df.sparkSession)
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        vocabulary.definition()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                token_ids, offsets = _get_worker_encoder(
                    tokenizer_broadcast.value
                ).encode(batch["text"][row_slice])
                terminated_ids = split_bytes(
                    np.insert(token_ids, offsets[1:], vocabulary.end_id),
                    offsets + np.arange(len(offsets)),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": terminated_ids}
                )

    texts_df = docs_df.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    return texts_df.mapInArrow(
        lambda batches: release_memory_after(then(encode_batches(batches))), schema
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token IDs per distinct word without changing the output.

    A byte-level tokenizer splits text on a fixed pattern and encodes each piece independently. This class
    chunks text at boundaries where that pattern always splits and stores each chunk's token IDs in a
    size-bounded cache. Other tokenizer types bypass the cache and encode the full text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encodes_words_apart = _encodes_words_apart(json.loads(tokenizer_json))
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, byte_offsets = concat_bytes(texts)
        if self._encodes_words_apart:
            is_boundary = _find_word_ends(data)
            is_boundary[byte_offsets] = True
            chunk_offsets = np.flatnonzero(is_boundary)
            chunks = split_bytes(data, chunk_offsets).dictionary_encode()
            token_ids = self._recall(chunks.dictionary).take(chunks.indices)
            token_offsets = token_ids.offsets.to_numpy()[
                np.searchsorted(chunk_offsets, byte_offsets)
            ]
        else:
            token_ids = self._ask_tokenizer(split_bytes(data, byte_offsets))
            token_offsets = token_ids.offsets.to_numpy()
        return token_ids.values.to_numpy().astype(
            TOKEN_ID_DTYPE, copy=False
        ), token_offsets.astype(np.int64)

    def _recall(self, chunks: pa.Array) -> pa.Array:
        # Frequent words tend to be cached early, so evict the newer half of the cache.
        while self._chunks.nbytes + self._ids.nbytes > _MAX_MEMO_BYTES:
            self._chunks, self._ids = (
                cached[: len(cached) // 2] for cached in (self._chunks, self._ids)
            )
        matches = pc.index_in(self._chunks, value_set=chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._chunks) + np.arange(len(miss_indices))
        new_chunks = chunks.take(miss_indices)
        self._ids = pa.concat_arrays([self._ids, self._encode_chunks(new_chunks)])
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return self._ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, concatenating them at guaranteed split points since long texts tokenize twice as fast."""
        data, byte_offsets = concat_bytes(chunks)
        is_text_start = ~_find_word_ends(data)[byte_offsets]
        is_text_start[::_CHUNKS_PER_TEXT] = True
        token_ids = self._ask_tokenizer(
            split_bytes(data, byte_offsets[is_text_start])
        ).values
        token_offsets = lengths_to_offsets(
            self._token_bytes[token_ids.to_numpy()]
        ).searchsorted(byte_offsets)
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)

    def _ask_tokenizer(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [encode([text.decode()])[0].ids for text in texts.to_pylist()],
            _ID_LIST_TYPE,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token's text, indexed by ID. Byte-level vocabularies use one character per byte."""
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())
        return np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str) -> CachingEncoder:
    """Return this Python worker's encoder, so its cache is reused across tasks.

    Tokenizer parallelism is disabled by default because Spark already uses all cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(tokenizer_json)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a word or punctuation mark is guaranteed to end.

    An offset is marked before a space or line feed that follows non-whitespace, and before a period or
    comma that follows an ASCII letter. The mask also has an entry for the end offset.
    """
    second_prev_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    may_be_space = (
        (second_prev_byte == 0xC2)
        | (second_prev_byte == 0x80)
        | (second_prev_byte == 0x81)
        | (second_prev_byte == 0x9A)
    )
    is_non_whitespace = (prev_byte > 0x20) & ((prev_byte < 0x80) | ~may_be_space)
    is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    before_whitespace = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    before_punctuation = (next_byte == ord(".")) | (next_byte == ord(","))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[2:-1] = (is_non_whitespace & before_whitespace) | (
        is_letter & before_punctuation
    )
    return is_word_end


def _encodes_words_apart(tokenizer_config: dict) -> bool:
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    model = tokenizer_config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in tokenizer_config.get("added_tokens", ())
        )
    )
