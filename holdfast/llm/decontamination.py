"""Detect and remove benchmark contamination in training documents.

Each task builds a word-level FM-index over one shard of documents at a time, searches it for every
benchmark n-gram, locates the matches and merges them into spans. The corpus is never shuffled.
Words are compared as strings, so hash collisions cannot cause false positives.

A word is a run of ASCII digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    distinct,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
    find_runs,
)
from holdfast.llm.columns import apply_text_step, make_block_udf, with_struct_fields
from holdfast.llm.fm_index import FMIndex
from holdfast.llm.texts import Texts, Words, byte_class
from holdfast.sources.scratch import checkpoint

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_WORD_BYTE_CLASS = byte_class(rb"[0-9a-z\x80-\xff]")
# Marks boundaries that no match can cross: the end of a text, or out-of-vocabulary words.
_SEPARATOR_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2
_SPANS_TYPE = (
    "array<struct<first_word bigint, end_word bigint, start bigint, end bigint>>"
)
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}, remainder string"


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items whose words are dictionary-encoded against ``vocabulary``."""

    ids: list[str | None]
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]]) -> Self:
        words = _tokenize(pa.array([text for _, text in rows], pa.string()))
        encoded = pc.dictionary_encode(words.spellings())
        symbols = encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL
        return cls(
            [item_id for item_id, _ in rows], encoded.dictionary, symbols, words.offsets
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, start offset in ``symbols`` and length of every n-gram."""
        n_words = np.diff(self.offsets)
        counts = np.maximum(n_words - size + 1, n_words > 0)
        item_idx = segment_ids(counts)
        return (
            item_idx,
            concat_ranges(self.offsets[:-1], counts),
            np.minimum(n_words, size)[item_idx],
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark n-gram.

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    the columns ``n_words``, ``n_hit``, ``item_ids`` (sorted ids of the matched items), ``spans``
    (merged matches, as word and code point offsets) and ``remainder`` (the text with each span
    replaced by a newline, or null if nothing matched).

    Rows are processed independently, and a null text has no words. Items without words match
    nothing. Item ids are deduplicated, and an item with a null id still matches but is not listed.
    Empty input yields an empty result. Existing columns with the same names are overwritten.

    Tasks receive at most ``block_bytes`` of the benchmark at a time; larger ones need more passes.
    """
    annotated_df = documents.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        annotate_udf = make_block_udf(
            partial(_annotate_shard, items, window), _RESULT_SCHEMA, shard_bytes
        )
        annotated_df = checkpoint(annotated_df) if block_idx else annotated_df
        annotated_df = with_struct_fields(
            annotated_df, annotate_udf("text", "spans", "item_ids")
        )
    return annotated_df


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_contamination``, preserving the input columns.

    Fully contaminated documents are dropped, and clean documents are left unchanged. If
    ``length_column`` is present, it is updated for every modified text.

    Only the original text is searched. If removing a span creates a new match, as when one passage
    is nested inside another, a further call is needed to remove it.
    """

    def decontaminate(df: DataFrame) -> DataFrame:
        annotated_df = find_contamination(df, benchmark, window).filter(
            "n_hit = 0 or n_hit < n_words"
        )
        other_columns = F.col("rest")
        if length_column in documents.columns:
            length = F.length("remainder").cast(
                documents.schema[length_column].dataType
            )
            other_columns = other_columns.withField(
                length_column, F.coalesce(length, other_columns[length_column])
            )
        return annotated_df.withColumns(
            {"text": F.coalesce("remainder", "text"), "rest": other_columns}
        )

    return apply_text_step(documents, decontaminate)


def _tokenize(strings: pa.Array) -> Words:
    texts = Texts.of(strings).lower()
    return texts.words(texts.matching(_WORD_BYTE_CLASS))


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield benchmark blocks of at most ``max_bytes``. An oversized item gets its own block."""
    rows, total_bytes = [], 0
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text != ''"
    )
    for item_id, text in items_df.toLocalIterator():
        item_bytes = len(f"{item_id}{text}".encode())
        if rows and total_bytes + item_bytes > max_bytes:
            yield _BenchmarkBlock.of(rows)
            rows, total_bytes = [], 0
        rows.append((item_id, text))
        total_bytes += item_bytes
    yield _BenchmarkBlock.of(rows)


def _encode_shard(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode a shard with the benchmark vocabulary, returning symbols and their word indices."""
    codes = (
        pc.index_in(words.spellings(), vocabulary)
        .fill_null(_SEPARATOR_SYMBOL - _FIRST_WORD_SYMBOL)
        .to_numpy()
    )
    symbols = np.insert(
        codes + _FIRST_WORD_SYMBOL, words.offsets[1:], _SEPARATOR_SYMBOL
    )
    word_idx = np.insert(np.arange(len(words)), words.offsets[1:], 0)
    keep_idx = np.flatnonzero(
        (symbols != _SEPARATOR_SYMBOL) | (np.roll(symbols, 1) != _SEPARATOR_SYMBOL)
    )
    return symbols[keep_idx], word_idx[keep_idx]


def _search_shard(
    words: Words, items: _BenchmarkBlock, window: int
) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, int]]]:
    """Return the start and end word of every match, and the distinct (text, item) index pairs."""
    symbols, word_idx = _encode_shard(words, items.vocabulary)
    index = FMIndex(symbols, _FIRST_WORD_SYMBOL + len(items.vocabulary))
    item_idx, starts, lengths = items.windows(window)
    rows, counts = index.search(items.symbols, starts, lengths)

    # Identical n-grams map to the same index rows, so deduplicate them and locate each only once.
    matched = np.flatnonzero(counts)
    matched = matched[np.lexsort((lengths[matched], rows[matched]))]
    run_starts, run_lengths = find_runs(rows[matched] * (window + 1) + lengths[matched])
    unique_ngrams = matched[run_starts]
    ngram_idx = segment_ids(counts[unique_ngrams])
    first_word = word_idx[
        index.locate(concat_ranges(rows[unique_ngrams], counts[unique_ngrams]))
    ]

    n_texts = len(words.texts)
    run_idx, text_idx = np.divmod(
        distinct(ngram_idx * n_texts + words.owner[first_word]), n_texts
    )
    matched_items = item_idx[
        matched[concat_ranges(run_starts[run_idx], run_lengths[run_idx])]
    ]
    matched_items, text_idx = np.divmod(
        distinct(matched_items * n_texts + np.repeat(text_idx, run_lengths[run_idx])),
        n_texts,
    )
    return (
        first_word,
        first_word + lengths[unique_ngrams][ngram_idx],
        zip(text_idx.tolist(), matched_items.tolist()),
    )


def _merge_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), dtype=bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (np.diff(words.owner[starts]) > 0)
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _annotate_shard(
    items: _BenchmarkBlock,
    window: int,
    strings: pa.Array,
    earlier_spans: pa.Array,
    earlier_ids: pa.Array,
) -> dict:
    """Match one benchmark block against a shard and merge in the results of earlier blocks."""
    words = _tokenize(strings)
    first_word, end_word, text_item_pairs = _search_shard(words, items, window)
    item_ids = [set(ids) for ids in earlier_ids.to_pylist()]
    for text_idx, item_idx in text_item_pairs:
        item_ids[text_idx].add(items.ids[item_idx])

    word_offset = words.offsets[pc.list_parent_indices(earlier_spans).to_numpy()]
    flat_spans = earlier_spans.flatten()
    first_word = np.append(
        first_word, word_offset + flat_spans.field("first_word").to_numpy()
    )
    end_word = np.append(
        end_word, word_offset + flat_spans.field("end_word").to_numpy()
    )
    first_word, end_word = _merge_spans(words, first_word, end_word)

    text_idx = words.owner[first_word]
    byte_bounds = np.stack([words.starts[first_word], words.ends[end_word - 1]])
    start_char, end_char = words.texts.characters_before(byte_bounds, text_idx)
    word_offset = words.offsets[text_idx]
    spans = to_struct_array(
        first_word=first_word - word_offset,
        end_word=end_word - word_offset,
        start=start_char,
        end=end_char,
    )
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(text_idx, end_word - first_word, len(strings)).astype(
            np.int64
        ),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "spans": to_list_array(spans, text_idx, len(strings)),
        "remainder": _remove_spans(strings, text_idx, start_char, end_char),
    }


def _remove_spans(
    strings: pa.Array, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[str | None]:
    remainders = [None] * len(strings)
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(strings)))
    for i in distinct(text_idx):
        text, span_slice = strings[i].as_py(), slice(offsets[i], offsets[i + 1])
        clean_ranges = zip([0, *ends[span_slice]], [*starts[span_slice], len(text)])
        remainders[i] = "\n".join(text[start:stop] for start, stop in clean_ranges)
    return remainders
