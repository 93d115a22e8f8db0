"""Pack documents into fixed-length training sequences with little padding.

A document is chunked only if it exceeds the sequence length. Documents are hash-partitioned into
groups of bounded size, and each group is packed independently with first-fit decreasing. A group is
a representative sample of lengths, so it packs about as efficiently as the whole corpus would.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import from_binary, segment_ids, concat_ranges, to_binary
from holdfast.llm.columns import estimate_partition_count, iter_text_blocks
from holdfast.llm.tokenization import ID_TYPE, encoder_for, read_tokenizer
from holdfast.session import get_shuffle_partitions
from holdfast.shipping import ship_package

SEQUENCE_LENGTH = 2048
GROUP_TEXT_BYTES = 8 * 2**20
MAX_PADDING = 0.005

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class DocumentChunk(NamedTuple):
    """A span of ``length`` tokens at ``start`` in ``document``, an index within the group."""

    document: int
    start: int
    length: int


class TournamentTree:
    """A max tournament tree whose leaves hold the remaining capacity of each bin."""

    def __init__(self, n_bins: int, capacity: int):
        self.first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.first_leaf)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough capacity and return that bin's index."""
        remaining, node = self.room, 1
        while node < self.first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        remaining[node] -= size
        leaf = node
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return leaf - self.first_leaf


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
    group_text_bytes: int = GROUP_TEXT_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per chunk.

    A chunk covers ``length`` tokens from ``start``, out of the ``doc_tokens`` tokens of ``doc_id``.
    Each document ends with ``end_id``. The chunk is placed at ``offset`` in ``sequence_id``, and
    ``ids`` holds its token ids as little-endian unsigned 32-bit integers. Sequence ids are unique
    but not consecutive.

    If a group's padding fraction exceeds ``max_padding``, its shortest sequences are split to fill
    the gaps in the others. Set ``max_padding`` to 1 to disable this.

    Null text is treated as empty and produces only ``end_id``. Rows with null or duplicate ids are
    packed like any other, and other columns are ignored. Equal-length chunks are ordered by id and
    then by text, so the result does not depend on partitioning. Empty input gives an empty result.
    """
    ship_package()
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        (batch,) = sorted_group.combine_chunks().to_batches()
        encoder = encoder_for(tokenizer_definition)
        texts = batch["text"]
        encoded = [
            to_binary(*encoder.ids(texts[block], end_id))
            for block in iter_text_blocks(texts)
        ]
        ids, offsets = from_binary(pa.concat_arrays(encoded), ID_TYPE)
        sequences = first_fit_decreasing(
            split_into_chunks(np.diff(offsets), capacity), capacity
        )
        placements = _iter_placements(
            compact_sequences(sequences, capacity, max_padding)
        )
        sequence_idx, offset, doc_idx, start, length = np.array(list(placements)).T
        chunk_starts = offsets[doc_idx] + start
        return pa.table(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": np.diff(offsets)[doc_idx],
                "sequence_id": key[0].as_py() << 32 | sequence_idx,
                "offset": offset,
                "ids": [
                    ids[begin:end].tobytes()
                    for begin, end in zip(chunk_starts, chunk_starts + length)
                ],
            }
        )

    df = documents.select(F.col("doc_id").cast("bigint"), "text")
    n_groups = estimate_partition_count(df, group_text_bytes)
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    with_group = df.withColumn("group", F.pmod(row_hash, n_groups).cast("int"))
    # Assign groups round-robin. Hash partitioning would give some tasks several times their share.
    partitioned = with_group.repartitionById(
        min(n_groups, get_shuffle_partitions(df.sparkSession)), "group"
    )
    return partitioned.groupBy("group").applyInArrow(pack_group, _CHUNK_SCHEMA)


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, chunk offsets and token ``ids``.

    A sequence is padded to ``capacity``, unless its length is already a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()), pad_length)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    starts = F.col("pieces.offset").alias("piece_starts")
    return sequences.select(
        "sequence_id", n_tokens, starts, F.concat(ids, padding).alias("ids")
    )


def split_into_chunks(doc_tokens: np.ndarray, capacity: int) -> list[DocumentChunk]:
    """Split each document into chunks of ``capacity`` tokens, plus any remainder."""
    counts = -(-doc_tokens // capacity)
    doc_idx = segment_ids(counts)
    start = capacity * concat_ranges(0, counts)
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    return list(map(DocumentChunk, doc_idx.tolist(), start.tolist(), length.tolist()))


def first_fit_decreasing(
    chunks: Sequence[DocumentChunk], capacity: int
) -> list[list[DocumentChunk]]:
    """Assign each chunk, longest first, to the first sequence with enough remaining capacity."""
    bins = TournamentTree(len(chunks), capacity)
    sequences = {}
    for chunk in sorted(chunks, key=lambda chunk: -chunk.length):
        sequences.setdefault(bins.place(chunk.length), []).append(chunk)
    return list(sequences.values())


def compact_sequences(
    sequences: list[list[DocumentChunk]], capacity: int, max_padding: float
) -> list[list[DocumentChunk]]:
    """Split the shortest sequences across the largest gaps to meet ``max_padding`` if possible."""
    total_tokens = sum(map(_sequence_length, sequences))
    max_sequences = (
        total_tokens / (capacity * (1 - max_padding))
        if max_padding < 1
        else len(sequences)
    )
    target_count = max(math.ceil(total_tokens / capacity), int(max_sequences))
    longest_first = sorted(sequences, key=_sequence_length, reverse=True)
    compacted = [list(sequence) for sequence in longest_first[:target_count]]
    unassigned = [
        chunk for sequence in longest_first[target_count:] for chunk in sequence
    ]
    for sequence in reversed(compacted):
        remaining = capacity - _sequence_length(sequence)
        while remaining and unassigned:
            doc_idx, start, length = unassigned.pop()
            if length > remaining:
                unassigned.append(
                    DocumentChunk(doc_idx, start + remaining, length - remaining)
                )
            sequence.append(DocumentChunk(doc_idx, start, min(length, remaining)))
            remaining -= sequence[-1].length
    return compacted


def _sequence_length(sequence: Sequence[DocumentChunk]) -> int:
    return sum(chunk.length for chunk in sequence)


def _iter_placements(
    sequences: Sequence[Sequence[DocumentChunk]],
) -> Iterator[tuple[int, ...]]:
    for sequence_idx, sequence in enumerate(sequences):
        offset = 0
        for chunk in sequence:
            yield sequence_idx, offset, *chunk
            offset += chunk.length
