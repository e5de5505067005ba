"""Pack tokenized documents into fixed-capacity training sequences using bounded-space best-fit bin packing.

`tokenize_and_split` tokenizes documents and splits only those that exceed the capacity. `pack_pieces` assigns each
piece a sequence and an offset, and `assemble_sequences` concatenates the token ids into one row per sequence.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from wearline.llm.bpe import Vocabulary, encode, token_count
from wearline.llm.frames import text_or_empty, unused_column_name, with_struct_fields
from wearline.llm.merging import ID_BYTES, RoundMerger, pack_ids

DEFAULT_CAPACITY = 2048

# At this ratio of pieces to open bins, a bin is rarely closed while a later piece could still fill it.
_SHARD_PIECES_PER_BIN = 2


class BestFitPacker:
    """Online best-fit bin packer with at most `open_bins` open bins. At the limit, opening a bin closes the fullest.

    A bitset tracks free space: bit `n` is set if an open bin has exactly `n` tokens free. The best fit for a piece is
    the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._open_bins = open_bins
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self._free_sizes = 0
        self._open = 0
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin, and return the bin id and the piece's offset within it."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        if candidate_bits := self._free_sizes >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            if self._open == self._open_bins:
                self._take(_lowest_set_bit(self._free_sizes))
            self._bins_with[free_space - length].append(bin_id)
            self._free_sizes |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_with[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = DEFAULT_CAPACITY,
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns the id, `piece` (zero-based index), `start` (token offset in the document), `length` and the packed `ids`.
    Only the first piece can be shorter than `capacity`. Null or empty text yields the single token `end_id`. Each
    row is treated as a document, even if its id is null or duplicated. Other columns are ignored. Empty input
    returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    ids = encode(
        text_or_empty(text_column), vocabulary, packed=True, merger=RoundMerger
    )
    encoded_df = docs.select(
        col(id_column).alias("id"), concat(ids, lit(pack_ids([end_id]))).alias("ids")
    )
    num_tokens = token_count(col("ids"))

    def build_piece(end: Column, index: Column) -> Column:
        start = greatest(end - capacity, lit(0))
        piece_ids = substr(col("ids"), start * ID_BYTES + 1, (end - start) * ID_BYTES)
        return struct(
            index.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            piece_ids.alias("ids"),
        )

    end_offsets = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    return encoded_df.select(
        col("id").alias(id_column), inline(transform(end_offsets, build_piece))
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    *,
    open_bins: int = 4096,
    documents: int | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (id, piece, length), so that each sequence is filled without gaps.

    Pieces are hash-partitioned into shards, and each shard streams through its own `BestFitPacker`, longest piece
    first. There is one shard per few thousand documents; pass the document count as `documents` to avoid
    recomputing the pieces just to count them. The result does not depend on input partitioning.

    Pieces of equal length are ordered by id, nulls first. Duplicate rows are packed separately. A null length is
    treated as zero, and a length above `capacity` raises an error. Other columns pass through unless an output
    column has the same name. Empty input returns no rows.
    """
    if open_bins < 1:
        raise ValueError("open_bins must be positive")
    row_count = pieces.count() if documents is None else documents
    num_shards = max(1, math.ceil(row_count / (_SHARD_PIECES_PER_BIN * open_bins)))

    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_shard_id, packer = None, None
        for shard_ids, lengths in batches:
            assignments = np.empty((len(lengths), 2), np.int64)
            for row, (shard_id, length) in enumerate(
                zip(shard_ids.to_pylist(), lengths.to_pylist())
            ):
                if shard_id != current_shard_id:
                    current_shard_id = shard_id
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length or 0)
                assignments[row] = bin_id * num_shards + shard_id, offset
            yield pa.StructArray.from_arrays(
                [assignments[:, 0], assignments[:, 1]], ["sequence_id", "offset"]
            )

    shard_column = unused_column_name(pieces)
    sorted_df = (
        pieces.withColumn(
            shard_column,
            pmod(xxhash64(id_column, "piece", "length"), lit(num_shards)).cast("int"),
        )
        .repartitionById(num_shards, shard_column)
        .sortWithinPartitions(shard_column, desc("length"), id_column, "piece")
    )
    assign_udf = arrow_udf(
        assign_sequences, "sequence_id long, offset long"
    ).asNondeterministic()
    return with_struct_fields(sorted_df, assign_udf(shard_column, "length")).drop(
        shard_column
    )


def assemble_sequences(packed: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with `sequence_id`, the packed `ids`, and its `segments` (offset, length, id)."""
    parts = sort_array(collect_list(struct("offset", "length", id_column, "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts", lit(b""), lambda acc, part: concat(acc, part["ids"])
            ).alias("ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
