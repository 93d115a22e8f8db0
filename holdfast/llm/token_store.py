"""Store a corpus as one stream of token ids in grammar-compressed shards with random access.

A store is a directory. ``shards`` is a Parquet dataset with one row per shard, holding its document
metadata, Re-Pair rules, rule expansion lengths and compressed sequence. The four grammar arrays
hold 32-bit integers, split into byte planes so that the high bytes compress well. Shard offsets are
relative to their ``part``, the range partition written by one task. ``manifest.json`` is written
last and records each partition's start offset in the stream.
"""

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import lengths_to_offsets, to_binary
from holdfast.llm.columns import iter_text_blocks
from holdfast.llm.grammar import Grammar, compress
from holdfast.llm.tokenization import ID_TYPE, encoder_for, read_tokenizer
from holdfast.shipping import ship_package
from holdfast.sources import files

FORMAT = "re-pair-1"
SHARD_TEXT_BYTES = 2 * 2**20

_GRAMMAR_ARRAY_COLUMNS = ("lefts", "rights", "lengths", "sequence")
_SHARD_SCHEMA = (
    "start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "first_rule bigint, lefts binary, rights binary, lengths binary, sequence binary"
)
# Rows are large, so check sizes after every row and keep row groups small for readers.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Encode all documents into a new store, by ascending ``doc_id``, each followed by ``end_id``.

    Null text is treated as empty and produces only ``end_id``. Null ids sort first, and rows with
    duplicate ids are all kept, ordered by text. A document is never split across shards. Other
    columns are ignored, and empty input produces an empty store. Fails if ``path`` already
    contains shards.
    """
    ship_package()
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_path)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = encoder_for(definition), 0
        for batch in batches:
            for block in iter_text_blocks(batch["text"], shard_text_bytes):
                ids, offsets = encoder.ids(batch["text"][block], end_id)
                yield _build_shard_row(
                    start, batch["doc_id"][block], np.diff(offsets), compress(ids)
                )
                start += len(ids)

    (
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_shards, _SHARD_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.options(**_WRITE_OPTIONS)
        .parquet(f"{path}/shards")
    )
    totals = dict(_read_shards(spark, path).groupBy("part").sum("n_tokens").collect())
    *part_starts, n_tokens = lengths_to_offsets(
        [totals.get(part, 0) for part in range(max(totals, default=0) + 1)]
    )
    manifest = {
        "format": FORMAT,
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        "end_id": end_id,
        "n_tokens": int(n_tokens),
        "part_starts": [int(start) for start in part_starts],
    }
    files.write_json(spark, f"{path}/manifest.json", manifest)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the end id.
    """
    ship_package()

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offsets = lengths_to_offsets(shard["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(
                        _grammar_from_shard(shard).expand().astype(ID_TYPE, copy=False),
                        offsets,
                    ),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_shards_with_global_offsets(spark, path).mapInArrow(
        decode_documents, schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard.

    Only shards that overlap the range are decoded, and only their overlapping symbols are expanded.
    """
    ship_package()

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            slice_start = max(start, shard["start"])
            ids = _grammar_from_shard(shard).expand(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [slice_start], "ids": [ids.astype(ID_TYPE).tobytes()]}
            )

    overlapping_shards = _read_shards_with_global_offsets(spark, path).filter(
        F.greatest("start", F.lit(start))
        < F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    )
    return overlapping_shards.mapInArrow(decode_range, "start bigint, ids binary")


def _build_shard_row(
    start: int, doc_ids: pa.Array, doc_tokens: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    def to_byte_planes(values: np.ndarray) -> bytes:
        return (
            values.astype(ID_TYPE, copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()
        )

    return pa.record_batch(
        {
            "start": [start],
            "n_tokens": [int(doc_tokens.sum())],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "doc_tokens": [doc_tokens],
            "first_rule": [grammar.first_rule],
            **{
                name: [to_byte_planes(getattr(grammar, name))]
                for name in _GRAMMAR_ARRAY_COLUMNS
            },
        }
    )


def _grammar_from_shard(shard: dict) -> Grammar:
    def from_byte_planes(planes: bytes) -> np.ndarray:
        return (
            np.column_stack(np.frombuffer(planes, np.uint8).reshape(4, -1))
            .view(ID_TYPE)
            .ravel()
        )

    return Grammar(
        shard["first_rule"],
        *(from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAY_COLUMNS),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _read_shards_with_global_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards, converting ``start`` from a partition offset to a global stream offset."""
    manifest = files.read_json(spark, f"{path}/manifest.json")
    if not manifest or manifest["format"] != FORMAT:
        raise ValueError(f"{path} holds no finished token store")
    part_starts = F.from_json(
        F.lit(json.dumps(manifest["part_starts"])), "array<bigint>"
    )
    global_start = part_starts[F.col("part")] + F.col("start")
    return _read_shards(spark, path).withColumn("start", global_start)
