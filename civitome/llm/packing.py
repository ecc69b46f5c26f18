"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces are hash-partitioned into partitions of bounded size and bin-packed with best-fit decreasing. A
partition whose sequence count meets its lower bound is certified optimal and final. The others reshuffle
their partially filled sequences and repack the pieces. Packing uses only lengths; the token ids stay in a
staged table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitome.llm.arrays import (
    split_bytes,
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from civitome.llm.bins import best_fit_decreasing, lower_bound
from civitome.llm.columns import unused_column_name, with_annotations
from civitome.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, tokenize
from civitome.llm.workers import stage_in_small_batches
from civitome.operators.skew import profile_key
from civitome.plans.scratch import stage
from civitome.plans.shipping import ship_package

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "row bigint, draw bigint, length bigint, sequence_id bigint, offset bigint, "
    "is_open boolean, partition bigint, n_sequences bigint, lower_bound bigint"
)
# A sequence id encodes the pass, partition and bin, from the high bits to the low bits.
_PASS_SHIFT, _PARTITION_SHIFT = 56, 26


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces`` with their ``sequence_id`` and ``offset``, and per-partition optimality ``certificates``.

    A certificate has ``exchange`` (0 for the first pass), ``partition``, ``n_sequences`` and ``lower_bound``.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Assemble the pieces into one row per ``sequence_id`` with the concatenated token ``ids``.

        The ``doc_ids`` and ``offsets`` of the pieces are included for building attention masks.
        """
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        )
        return self.pieces.groupBy("sequence_id").agg(
            F.aggregate(
                sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row and split it into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than that.
    Null or empty text yields one piece containing the end token id. Every row is processed, including
    duplicates and rows with a null id; other columns are ignored.
    """
    split_fn = partial(_split_batches, capacity=capacity)
    return tokenize(
        docs,
        vocabulary,
        then=split_fn,
        schema=_PIECES_SCHEMA,
        id_col=id_col,
        text_col=text_col,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    partition_pieces: int = 30_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Assign every row of ``pieces``, which must have ``doc_id``, ``piece`` and ``length``, to a sequence.

    Pieces in a sequence are contiguous from offset 0. ``sequence_id`` and ``offset`` replace columns of the
    same name, and all other columns are kept. Duplicate rows are each placed, and ties in length are broken
    by a hash of id and piece, so the result is deterministic. Empty input returns no rows. A length that is
    null or outside 1 to ``capacity`` raises ``ValueError``; ``split_into_pieces`` never produces one.

    Rows with a hot id, including null, are partitioned by row id so that no partition is too large for a task.
    An exchange (a round of reshuffling and repacking) never increases the sequence count. Exchanges stop when
    one fails to reduce the count or has only one partition.
    """
    ship_package(pieces.sparkSession)
    row_col = unused_column_name(pieces, "row")
    pieces = stage_in_small_batches(
        pieces.withColumn(row_col, F.monotonically_increasing_id()), "pieces"
    )
    n_pending, n_valid = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pending:
        raise ValueError(
            f"{n_pending - n_valid} pieces have no length from 1 to {capacity}"
        )

    pending = pieces.select(
        F.col(row_col).alias("row"),
        F.xxhash64("doc_id", "piece").alias("draw"),
        "length",
    )
    partition_key = _initial_partition_key(pending)
    prev_n_sequences = None
    completed, certificates = [], []
    for exchange in range(max_exchanges + 1):
        n_partitions = n_pending // partition_pieces + 1
        placed = stage(
            _pack_partitions(
                pending, F.pmod(partition_key, n_partitions), capacity, exchange
            ),
            "placements",
        )
        certificates.append(
            placed.select(
                F.lit(exchange).alias("exchange"),
                "partition",
                "n_sequences",
                "lower_bound",
            )
        )
        n_sequences, n_open_sequences, n_pending = placed.selectExpr(
            "count_if(offset = 0)",
            "count_if(offset = 0 AND is_open)",
            "count_if(is_open)",
        ).first()
        completed.append(placed.filter("NOT is_open"))
        pending = placed.filter("is_open")
        if not n_pending or n_partitions == 1 or n_sequences == prev_n_sequences:
            break
        partition_key = F.xxhash64(F.lit(exchange), "sequence_id")
        prev_n_sequences = n_open_sequences

    placements = reduce(DataFrame.unionByName, completed, pending).select(
        "row", "sequence_id", "offset"
    )
    packed = with_annotations(
        pieces,
        F.col(row_col),
        placements,
        lambda p: {name: p[name] for name in ("sequence_id", "offset")},
    )
    return PackingResult(
        packed.drop(row_col), reduce(DataFrame.unionByName, certificates).distinct()
    )


def _split_batches(
    documents: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in documents:
        token_bytes, byte_offsets = concat_bytes(batch["ids"])
        n_tokens = np.diff(byte_offsets) // TOKEN_ID_DTYPE.itemsize
        n_pieces = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        ids = split_bytes(
            token_bytes.view(TOKEN_ID_DTYPE), lengths_to_offsets(end - start)
        )
        columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx.astype(np.int32),
            start,
            end - start,
            ids,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "piece", "start", "length", "ids"]
        )


def _initial_partition_key(pieces: DataFrame) -> Column:
    hash_profile = profile_key(pieces, "draw")
    may_be_hot = hash_profile.is_hot if hash_profile.lists_all_hot else F.lit(True)
    return F.when(may_be_hot, F.xxhash64("row")).otherwise(F.col("draw"))


def _pack_partitions(
    pieces: DataFrame, partition_id: Column, capacity: int, exchange: int
) -> DataFrame:
    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _pack_partition(table, key[0].as_py(), capacity, exchange)

    return (
        pieces.withColumn("partition", partition_id)
        .groupBy("partition")
        .applyInArrow(pack, _PLACEMENT_SCHEMA)
    )


def _pack_partition(
    table: pa.Table, partition_id: int, capacity: int, exchange: int
) -> pa.Table:
    """Bin-pack one partition, keeping any existing assignments unless repacking needs fewer sequences."""
    table = table.sort_by([("draw", "ascending"), ("row", "ascending")])
    lengths = table["length"].to_numpy().astype(np.int64)
    bins, offsets = best_fit_decreasing(lengths, capacity)
    if exchange:
        _, prev_bins = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
        if prev_bins.max() <= bins.max():
            bins = prev_bins
            offsets = table["offset"].to_numpy()
    bin_loads = np.bincount(bins, lengths)
    min_bins = lower_bound(lengths, capacity)
    return pa.table(
        {
            "row": table["row"],
            "draw": table["draw"],
            "length": lengths,
            "sequence_id": exchange << _PASS_SHIFT
            | partition_id << _PARTITION_SHIFT
            | bins,
            "offset": offsets,
            "is_open": (bin_loads[bins] < capacity) & (len(bin_loads) > min_bins),
            "partition": np.full(len(table), partition_id),
            "n_sequences": np.full(len(table), len(bin_loads)),
            "lower_bound": np.full(len(table), min_bins),
        }
    )
