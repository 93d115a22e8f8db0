"""Build per-document word shingle sets, ordered by corpus frequency for prefix filtering.

Two sets can only meet a Jaccard threshold if their prefixes, the few rarest shingles of each,
overlap (Chaudhuri et al., 2006). Most documents have enough unique shingles to be pruned outright,
and passages shared by many documents never appear in a prefix.

To count shingle frequencies cheaply, documents are hash-partitioned into blocks. A block sends each
distinct shingle once, as four bytes in a packed array, to the bucket that aggregates it, and
receives a one-byte frequency level. Even a shingle found in a third of all documents is therefore
shuffled only once per block.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
    find_runs,
    sort_with_indices,
    to_binary,
)
from holdfast.llm.columns import estimate_partition_count
from holdfast.llm.texts import Texts, byte_class, ngram_hashes
from holdfast.session import get_shuffle_partitions
from holdfast.shipping import ship_package

BLOCK_TEXT_BYTES = 4 * 2**20

_NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0d]")


def shingle_sets(
    strings: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct 64-bit hashes of each text's ``size``-word shingles, with offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``size`` words
    yields a single shingle, and a text with no words yields none.
    """
    texts = Texts.of(strings).lower()
    words = texts.words(texts.matching(_NON_WHITESPACE))
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    starts = words.offsets + (size - 1) * np.arange(len(texts) + 1)
    padded = np.zeros(starts[-1], dtype=np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
    hashes = ngram_hashes(padded, size)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, dtype=bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    distinct_idx = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def shingle_profiles(documents: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and similarity join columns for ``threshold``.

    ``shared`` holds the shingles that may also occur in another row, and ``prefix`` the subset of
    those in the row's prefix. ``set_id`` is a digest of the full set. All three are empty for a row
    that cannot be similar to any other.
    """
    ship_package()
    text_df = documents.select(F.col("doc_id").cast("bigint"), "text")
    n_partitions = get_shuffle_partitions(text_df.sparkSession)
    n_blocks = max(estimate_partition_count(text_df, BLOCK_TEXT_BYTES), n_partitions)
    n_buckets = max(n_blocks // 2, n_partitions)

    def group_round_robin(df: DataFrame, key_col: str) -> GroupedData:
        """Group by ``key_col``, partitioning groups round-robin to avoid hash partitioning skew."""
        keyed_df = df.withColumn(key_col, F.col(key_col).cast("int"))
        return keyed_df.repartitionById(n_partitions, key_col).groupBy(key_col)

    def build_block_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(_frequency_keys(shingle_sets(block["text"], size)[0], n_buckets))
        return _build_frequency_requests(block["block"][0].as_py(), keys)

    def profile_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = shingle_sets(block["text"], size)
        keys, order = sort_with_indices(_frequency_keys(hashes, n_buckets))
        levels = np.empty(len(hashes), dtype=np.uint8)
        levels[order] = _resolve_frequency_levels(keys, responses)
        return _build_profiles(block["doc_id"], hashes, offsets, levels, threshold)

    block_id = F.pmod(F.xxhash64("doc_id", "text"), n_blocks)
    by_block = group_round_robin(text_df.withColumn("block", block_id), "block")
    requests_df = by_block.applyInArrow(
        build_block_requests, "asker bigint, bucket bigint, keys binary, counts binary"
    )
    responses_df = group_round_robin(requests_df, "bucket").applyInArrow(
        _build_frequency_responses, "asker bigint, bucket int, levels binary"
    )
    schema = "doc_id bigint, n_shingles bigint, set_id binary, prefix array<bigint>, shared binary"
    return by_block.cogroup(group_round_robin(responses_df, "asker")).applyInArrow(
        profile_block, schema
    )


def _frequency_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack a bucket id and the low 32 bits of each hash into one key.

    Colliding shingles are counted together. This overestimates their frequency consistently across
    blocks, which can add a comparison but never causes a missed match.
    """
    return (((hashes >> 32) * n_buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)).view(
        np.int64
    )


def _build_frequency_requests(block_id: int, sorted_keys: np.ndarray) -> pa.Table:
    starts, counts = find_runs(sorted_keys)
    keys = sorted_keys[starts]
    bucket_starts, bucket_sizes = find_runs(keys >> 32)
    return pa.table(
        {
            "asker": np.full(len(bucket_starts), block_id),
            "bucket": keys[bucket_starts] >> 32,
            "keys": to_binary(keys.astype(np.uint32), lengths_to_offsets(bucket_sizes)),
            "counts": to_binary(
                np.minimum(counts, 255).astype(np.uint8),
                lengths_to_offsets(bucket_sizes),
            ),
        }
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    """Return a log-scale frequency level per requested key, 0 if it occurs in only one row.

    Responses in which every level is 0 are omitted.
    """
    keys, offsets = from_binary(requests["keys"], np.uint32)
    counts, _ = from_binary(requests["counts"], np.uint8)
    sorted_keys, order = sort_with_indices(keys.astype(np.int64))
    starts, run_lengths = find_runs(sorted_keys)
    totals = np.diff(lengths_to_offsets(counts[order])[np.append(starts, len(keys))])
    levels = np.empty(len(keys), dtype=np.uint8)
    levels[order] = np.repeat(
        (4 * np.log2(totals, dtype=np.float32)).astype(np.uint8), run_lengths
    )
    request_ids = requests.select(["asker", "bucket"])
    responses = request_ids.append_column("levels", to_binary(levels, offsets))
    return responses.filter(reduce_segments(np.maximum, levels, offsets) > 0)


def _resolve_frequency_levels(
    sorted_keys: np.ndarray, responses: pa.Table
) -> np.ndarray:
    starts, counts = find_runs(sorted_keys)
    response_levels, offsets = from_binary(responses["levels"], np.uint8)
    buckets = responses["bucket"].to_numpy().astype(np.int64)
    bucket_starts = np.searchsorted(sorted_keys[starts], buckets << 32)
    levels = np.zeros(len(starts), dtype=np.uint8)
    levels[concat_ranges(bucket_starts, np.diff(offsets))] = response_levels
    return np.repeat(levels, counts)


def _build_profiles(
    doc_ids: pa.ChunkedArray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.diff(offsets)
    row_idx = segment_ids(sizes)
    n_shared = np.bincount(row_idx[levels > 0], minlength=len(sizes))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (
        (sizes > 0) & (n_shared >= min_overlap) & doc_ids.is_valid().to_numpy()
    )
    n_shared, n_prefix = (
        n_shared * is_candidate,
        (n_shared - min_overlap + 1) * is_candidate,
    )

    shared_idx = np.flatnonzero((levels > 0) & is_candidate[row_idx])
    shared = hashes[
        shared_idx[sort_with_indices(row_idx[shared_idx] << 8 | levels[shared_idx])[1]]
    ].view(np.int64)
    prefix = shared[concat_ranges(lengths_to_offsets(n_shared)[:-1], n_prefix)]
    digests = [
        (
            hashlib.blake2b(hashes[start:end], digest_size=16).digest()
            if needs_digest
            else b""
        )
        for (start, end), needs_digest in zip(pairwise(offsets.tolist()), is_candidate)
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "set_id": pa.array(digests, pa.binary()),
            "prefix": pa.ListArray.from_arrays(lengths_to_offsets(n_prefix), prefix),
            "shared": to_binary(shared, lengths_to_offsets(n_shared)),
        }
    )
