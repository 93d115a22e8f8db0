"""Tests for the FM-index and contamination spans, checked against brute-force search."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries, queries_sql
from holdfast.llm.decontamination import find_contamination, remove_contamination
from holdfast.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, get_final_plan

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.update(item_ids)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=12),
    st.integers(1, 30),
    st.lists(st.integers(1, 3)),
)
def test_index_locates_every_occurrence(unit, repeats, tail):
    text = unit * repeats + tail
    terminated_text = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated_text)), key=lambda i: terminated_text[i:]
    )
    assert (
        build_suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    )
    index = FMIndex(np.array(text, dtype=np.int64), alphabet=5)
    for pattern in ([1], [4], [2, 1], [1, 1, 1], text[3:9] or [3]):
        (start,), (count,) = index.search(
            np.array(pattern), np.array([0]), np.array([len(pattern)])
        )
        expected_positions = [
            i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
        ]
        assert (
            sorted(index.locate(np.arange(start, start + count))) == expected_positions
        )


def test_query_matches_reference_sql_without_shuffle(spark, small_dir):
    overlap = queries.benchmark_overlap(spark, small_dir)
    assert_matches_sql(overlap, small_dir, queries_sql.BENCHMARK_OVERLAP)
    plan = get_final_plan(overlap.filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_edge_cases_match_brute_force_across_blocks_and_shards(spark):
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(7, 14)))) for n in range(12)]
    items += [
        (3, "X"),
        (None, "1234"),
        (20, None),
        (21, "..."),
        (22, "Ünïcödé"),
        (23, items[0][1]),
    ]
    items += [(24, generate_text(4, 200_000)[-200:])]
    rows = EDGE_CASE_ROWS + [
        (100 + n, " ".join(rng.choices("abA", k=n))) for n in range(60)
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "spans", "item_ids", "n_hit"
    )
    benchmark = table(spark, items, ITEM_SCHEMA)
    expected = brute_force_contamination(rows, items)
    result = find_contamination(documents, benchmark, shard_bytes=900, block_bytes=250)
    assert_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_merges_and_removes_spans_within_each_document(spark):
    items = table(spark, [(1, "one two"), (2, "two three"), (3, "four")], ITEM_SCHEMA)
    rows = [
        (1, "Café: ONE, two three! Four. Stays one"),
        (2, "two é four ü four"),
        (3, "Four!"),
    ]
    rows += [(4, "  clean "), (5, None)]
    spans = dict(
        find_contamination(table(spark, rows), items)
        .select("doc_id", "spans")
        .collect()
    )
    assert spans[1] == [(1, 5, 6, 26)] and spans[2] == [(2, 3, 6, 10), (4, 5, 13, 17)]
    cleaned = remove_contamination(
        with_conflicting_columns(table(spark, rows), "n_hit"), items
    )
    expected = [
        (1, "Café: \n. Stays one"),
        (2, "two é \n ü \n"),
        (4, "  clean "),
        (5, None),
    ]
    assert_rows(cleaned, [(*row, "own", "own") for row in expected])
    documents_with_size = table(spark, rows).selectExpr("*", "-1 AS size")
    updated_sizes = remove_contamination(
        documents_with_size, items, length_column="size"
    ).drop("text")
    assert_rows(updated_sizes, [(1, 18), (2, 11), (4, -1), (5, -1)])


def test_second_pass_removes_match_created_by_first_pass(spark):
    items = table(spark, [(1, "one two"), (2, "four")], ITEM_SCHEMA)
    first_pass = remove_contamination(table(spark, [(1, "a one four two b")]), items)
    assert_rows(first_pass, [(1, "a one \n two b")])
    assert_rows(remove_contamination(first_pass, items), [(1, "a \n b")])


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    result = find_contamination(
        table(spark, [(1, "a b"), (2, None)]), table(spark, [], ITEM_SCHEMA)
    )
    assert_rows(result.select("n_words", "n_hit"), [(2, 0), (0, 0)])
