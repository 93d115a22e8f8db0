"""Count tokens per section or field of a document.

Encoding sections separately would miscount, because tokens can span section boundaries. Each
document is therefore encoded once in full, and the tokens' character spans are joined to the
sections they overlap. A token that overlaps several is assigned to one by an attribution rule:

* 'first': the section containing its first character;
* 'last': the section containing its last character;
* 'most': the section with the largest overlap, with ties going to the earlier one.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
    reduce_segments,
)
from holdfast.llm.columns import make_block_udf, with_struct_fields
from holdfast.llm.tokenization import Encoder, encoder_for, read_tokenizer

ATTRIBUTION_RULES = ("first", "last", "most")

_OUTPUT_SCHEMA = (
    "n_tokens bigint, n_outside bigint, "
    "sections array<struct<start bigint, end bigint, n_tokens bigint, n_crossing bigint>>"
)


def sentence_lengths(text: Column) -> Column:
    """Return the length of each sentence or line, including its trailing space or newline."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?] |\n)(?!\z)"), F.length
    )


def count_section_tokens(
    documents: DataFrame, lengths: Column, tokenizer_path: str, rule: str = "most"
) -> DataFrame:
    """Add ``n_tokens``, ``sections`` and ``n_outside`` (the token count after the last section).

    ``lengths`` is an array that divides ``text`` into consecutive sections, in code points. Each
    section has ``start``, ``end`` and ``n_tokens``, of which ``n_crossing`` also overlap another
    section. The section token counts and ``n_outside`` sum to the document's ``n_tokens``.

    Null text is treated as empty, a null array as no sections, and a null or negative length as 0.
    Sections are clipped to the end of the text. Each row is counted independently and in full, so
    duplicate rows get identical counts. Empty input produces an empty result, and the added columns
    replace any existing columns with the same names.
    """
    return with_struct_fields(
        documents, _make_attribution_udf(tokenizer_path, rule)("text", lengths)
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "most",
) -> DataFrame:
    """Concatenate ``fields`` and count tokens as in ``count_section_tokens``, one section each.

    Each separator counts toward the preceding field, and null fields are treated as empty.
    """
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    lengths = F.array(*[F.length(value) + len(separator) for value in values])
    text = F.concat_ws(separator, *values)
    return with_struct_fields(
        df, _make_attribution_udf(tokenizer_path, rule)(text, lengths)
    )


def assign_tokens_to_sections(
    spans: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to sorted, disjoint sections and count total and crossing tokens in each."""
    nonempty_idx = np.flatnonzero(ends > starts)
    first_match = np.searchsorted(ends[nonempty_idx], spans[:, 0], "right")
    n_matches = np.searchsorted(starts[nonempty_idx], spans[:, 1]) - first_match
    crossing_idx = np.flatnonzero(n_matches > 1)
    token_idx = np.repeat(crossing_idx, n_matches[crossing_idx])
    section_idx = nonempty_idx[
        concat_ranges(first_match[crossing_idx], n_matches[crossing_idx])
    ]
    overlap = np.minimum(spans[token_idx, 1], ends[section_idx]) - np.maximum(
        spans[token_idx, 0], starts[section_idx]
    )
    sort_key = {"first": section_idx, "last": -section_idx, "most": -overlap}[rule]
    assigned_idx = section_idx[
        np.lexsort((sort_key, token_idx))[
            lengths_to_offsets(n_matches[crossing_idx])[:-1]
        ]
    ]
    n_crossing = np.bincount(assigned_idx, minlength=len(starts))
    return (
        np.bincount(nonempty_idx[first_match[n_matches == 1]], minlength=len(starts))
        + n_crossing,
        n_crossing,
    )


def _make_attribution_udf(tokenizer_path: str, rule: str):
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    definition = read_tokenizer(tokenizer_path)
    return make_block_udf(
        lambda *block: _attribute_tokens(encoder_for(definition), *block, rule),
        _OUTPUT_SCHEMA,
    )


def _attribute_tokens(
    encoder: Encoder, texts: pa.Array, lengths: pa.Array, rule: str
) -> dict:
    spans, token_offsets = encoder.spans(texts)
    n_chars = pc.utf8_length(texts).fill_null(0).to_numpy()
    n_sections = pc.list_value_length(lengths).fill_null(0).to_numpy()
    text_idx = segment_ids(n_sections)
    section_offsets = lengths_to_offsets(n_sections)
    char_offsets = lengths_to_offsets(
        lengths.flatten().cast(pa.int64()).fill_null(0).to_numpy().clip(0)
    )
    bounds = (
        np.stack([char_offsets[:-1], char_offsets[1:]])
        - char_offsets[section_offsets[text_idx]]
    )
    starts, ends = np.minimum(bounds, n_chars[text_idx])
    text_starts = lengths_to_offsets(n_chars)[text_idx]
    counts, n_crossing = assign_tokens_to_sections(
        spans, text_starts + starts, text_starts + ends, rule
    )
    sections = to_struct_array(
        start=starts, end=ends, n_tokens=counts, n_crossing=n_crossing
    )
    return {
        "n_tokens": np.diff(token_offsets),
        "n_outside": np.diff(token_offsets)
        - reduce_segments(np.add, counts, section_offsets),
        "sections": to_list_array(sections, text_idx, len(texts)),
    }
