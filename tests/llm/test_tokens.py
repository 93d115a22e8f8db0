"""Test encoding, the token store, token counts and packing against full-text tokenization."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from holdfast.llm import queries, tokenization
from holdfast.llm.grammar import compress
from holdfast.llm.packing import (
    split_into_chunks,
    compact_sequences,
    first_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from holdfast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from holdfast.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from holdfast.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from holdfast.llm.tokenization import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

UNUSUAL_WHITESPACE_AND_MARKS = map(chr, (0x1F, 0x85, 0xA0, 0x301, 0x2028, 0x3000))
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,!*-'sAİ×ßΣé1日🙂",
    *UNUSUAL_WHITESPACE_AND_MARKS,
    "the",
    "<|endoftext|>",
]


@cache
def library(name):
    return Tokenizer.from_str(read_tokenizer(name))


@cache
def encoder(name):
    return Encoder(read_tokenizer(name))


@cache
def whole(name, text):
    return library(name).encode(text or "", add_special_tokens=False)


@cache
def id_bytes(name, text):
    return np.array([*whole(name, text).ids, 1], "<u4").tobytes()


def collect_documents(spark, data_dir):
    return (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_split_text_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).cuts_texts
    ids, offsets = encoder(name).ids(pa.array(texts))
    spans, _ = encoder(name).spans(pa.array(texts))
    char_offsets = [0, *accumulate(map(len, texts))]
    for text, char_offset, (start, end) in zip(texts, char_offsets, pairwise(offsets)):
        assert ids[start:end].tolist() == whole(name, text).ids
        assert (
            list(map(tuple, spans[start:end] - char_offset))
            == whole(name, text).offsets
        )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 40)
    small_cache_encoder = Encoder(read_tokenizer(BYTE_TOKENIZER))
    for text in (generate_text(seed % 4, 50) for seed in range(12)):
        assert (
            small_cache_encoder.ids(pa.array([text]))[0].tolist()
            == whole(BYTE_TOKENIZER, text).ids
        )


def test_encoder_falls_back_to_full_text_when_splitting_is_unsafe():
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str()).ids(pa.array(["So, it ends."]))
    assert ids.tolist() == tokenizer.encode("So, it ends.").ids


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 20), st.data())
def test_grammar_round_trips_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats, dtype=np.uint32)
    grammar = compress(ids)
    assert grammar.expand().tolist() == ids.tolist()
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_stores_repeated_passage_once():
    passage = np.random.default_rng(0).integers(50_000, size=1_000)
    grammar = compress(np.tile(passage, 64))
    assert len(grammar.lefts) < 1_100 and len(grammar.sequence) < 100
    assert len(compress(np.zeros(100_000, dtype=np.uint32)).sequence) < 40


def test_token_store_round_trips_edge_cases_and_supports_range_reads(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(100 - n, generate_text(n, 30)) for n in range(50)]
    path = str(tmp_path)
    docs_df = with_conflicting_columns(table(spark, rows), "part", "start")
    write_token_store(docs_df, path, WORD_TOKENIZER, 1, shard_text_bytes=700)
    encoded = [
        (doc_id, id_bytes(WORD_TOKENIZER, text)) for doc_id, text in sort_by_id(rows)
    ]
    offsets = [0, *accumulate(len(ids) // 4 for _, ids in encoded)]
    expected = [
        (doc_id, offset, len(ids) // 4, ids)
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert_rows(read_token_store(spark, path), expected)

    stream = b"".join(ids for _, ids in encoded)
    for start, stop in [(3, 9), (offsets[-1] - 4_000, offsets[-1] + 5), (7, 7)]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * stop]
    with pytest.raises(AnalysisException):
        write_token_store(docs_df, path, WORD_TOKENIZER, 1)


def test_read_rejects_incomplete_store_and_accepts_empty_store(spark, tmp_path):
    with pytest.raises(ValueError, match="no finished token store"):
        read_token_store(spark, str(tmp_path))
    write_token_store(table(spark, []), str(tmp_path), WORD_TOKENIZER, 1)
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_stored_token_ids_query_matches_tokenizer(spark, tiny_dir):
    expected, start = [], 0
    for doc_id, text in sorted(collect_documents(spark, tiny_dir)):
        ids = id_bytes(WORD_TOKENIZER, text)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows(queries.stored_token_ids(spark, tiny_dir), expected)


def attribute_tokens_to_sections(text, lengths, rule):
    ends = [
        min(end, len(text or "")) for end in accumulate(max(n or 0, 0) for n in lengths)
    ]
    sections = list(pairwise([0, *ends]))
    counts = Counter()
    crossing_counts = Counter()
    for token_start, token_end in whole(BYTE_TOKENIZER, text).offsets:
        overlaps = [
            min(token_end, end) - max(token_start, start) for start, end in sections
        ]
        if matches := [i for i, overlap in enumerate(overlaps) if overlap > 0]:
            section_by_rule = {
                "first": matches[0],
                "last": matches[-1],
                "most": overlaps.index(max(overlaps)),
            }
            counts[section_by_rule[rule]] += 1
            crossing_counts[section_by_rule[rule]] += len(matches) > 1
    return [(*span, counts[i], crossing_counts[i]) for i, span in enumerate(sections)]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_token_counts_follow_attribution_rule(spark, rule):
    lengths = [2, 0, 1, None, 5, -3, 1, 1, 30]
    docs_df = with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS), "sections", "n_tokens"
    )
    rows = count_section_tokens(docs_df, F.lit(lengths), BYTE_TOKENIZER, rule).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.sections == attribute_tokens_to_sections(row.text, lengths, rule)
        n_inside = sum(section.n_tokens for section in row.sections)
        assert (
            n_inside + row.n_outside
            == row.n_tokens
            == len(whole(BYTE_TOKENIZER, row.text))
        )


def test_token_spanning_fields_follows_attribution_rule(spark):
    df = table(
        spark, [("Hello", None, "world")], "title string, note string, body string"
    )
    for rule, expected in [("first", [2, 0]), ("most", [1, 1])]:
        counts_df = count_field_tokens(df, ["title", "body"], BYTE_TOKENIZER, " ", rule)
        assert [section.n_tokens for section in counts_df.first().sections] == expected
    assert count_field_tokens(df, ["note"], BYTE_TOKENIZER).first().sections == [
        (0, 0, 0, 0)
    ]
    assert count_field_tokens(df.limit(0), ["note"], BYTE_TOKENIZER).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_field_tokens(df, ["title"], BYTE_TOKENIZER, rule="nearest")


def test_sentence_token_counts_sum_to_document_totals(spark, tiny_dir):
    sentences_by_doc = queries.sentence_token_counts(spark, tiny_dir).groupBy("doc_id")
    rows = collect_documents(spark, tiny_dir)
    expected = [
        (doc_id, len(whole(BYTE_TOKENIZER, text)), len(text)) for doc_id, text in rows
    ]
    assert_rows(sentences_by_doc.agg(F.sum("n_tokens"), F.max("end")), expected)


def test_first_fit_decreasing_matches_linear_scan():
    chunks = split_into_chunks(
        np.array(random.Random(0).choices(range(1, 250), k=400)), 100
    )
    bins = [[] for _ in chunks]
    for chunk in sorted(chunks, key=lambda chunk: -chunk.length):
        next(b for b in bins if sum(c.length for c in b) + chunk.length <= 100).append(
            chunk
        )
    assert first_fit_decreasing(chunks, 100) == [b for b in bins if b]


def test_compaction_stops_at_padding_target():
    sequences = first_fit_decreasing(split_into_chunks(np.full(100, 51), 100), 100)
    assert [
        len(compact_sequences(sequences, 100, ratio)) for ratio in (1, 0.25, 0)
    ] == [100, 68, 51]
    chunks = [
        chunk for sequence in compact_sequences(sequences, 100, 0) for chunk in sequence
    ]
    positions = sorted(
        (c.document, i) for c in chunks for i in range(c.start, c.start + c.length)
    )
    assert positions == [(document, i) for document in range(100) for i in range(51)]


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return lengths


def test_packing_query_includes_every_token_exactly_once(spark, tiny_dir):
    chunks = queries.packed_pieces(spark, tiny_dir).collect()
    ids = {
        doc_id: id_bytes(BYTE_TOKENIZER, text)
        for doc_id, text in collect_documents(spark, tiny_dir)
    }
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(chunks):
        assert start == packed_counts[doc_id] and 4 * doc_tokens == len(ids[doc_id])
        assert checksum == zlib.crc32(ids[doc_id][4 * start : 4 * (start + length)])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in ids.items()
    }
    lengths = list(sequence_lengths(chunks).values())
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.985 * 2048


def test_packing_edge_cases_in_many_groups_is_independent_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n, 3 * n)) for n in range(80)]
    docs_df = with_conflicting_columns(table(spark, rows), "group", "offset")
    options = {"capacity": 500, "group_text_bytes": 300_000}
    packed_df = pack_documents(docs_df, BYTE_TOKENIZER, 1, **options)
    chunks = packed_df.collect()
    assert_rows(
        pack_documents(docs_df.repartition(5), BYTE_TOKENIZER, 1, **options), chunks
    )
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) > 3
    texts = dict(rows)
    lengths = sequence_lengths(chunks)
    for chunk in chunks:
        assert id_bytes(BYTE_TOKENIZER, texts[chunk.doc_id]).startswith(
            chunk.ids, 4 * chunk.start
        )
    assert sum(lengths.values()) == sum(
        len(whole(BYTE_TOKENIZER, text)) + 1 for _, text in rows
    )
    assert pack_documents(table(spark, []), BYTE_TOKENIZER, 1).collect() == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*values):
        return np.array(values, "<u4").tobytes()

    rows = [
        (0, 2, 1, to_bytes(7)),
        (0, 0, 2, to_bytes(5, 6)),
        (1, 0, 2, to_bytes(8, 9)),
    ]
    chunks_df = table(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    expected = [
        (0, 3, [0, 2], to_bytes(5, 6, 7, *[300] * 5)),
        (1, 2, [0], to_bytes(8, 9)),
    ]
    assert_rows(build_padded_sequences(chunks_df, pad_id=300, capacity=8), expected)
