"""Tests that winnowing matches a reference implementation and meets its detection guarantee."""

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holdfast.llm.fingerprints import (
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_final_plan


def brute_force_winnow(text, k, window):
    """Compute rolling hashes of word k-grams and select the rightmost minimum in each window."""
    spaced_text = "".join(
        f" {c} " if 0x2E80 <= ord(c) <= 0xD7FF else c for c in (text or "").lower()
    )
    word_hashes = [
        xxh64_intdigest(word, seed=42) >> 12 for word in spaced_text.encode().split()
    ]
    if not word_hashes:
        return []
    word_hashes += [0] * (k - len(word_hashes))
    hashes, rolling_hash = [], 0
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rolling_hash * 1021
            + word_hash
            - (word_hashes[i - k] * 1021**k if i >= k else 0)
        ) % 2**52
        hashes += [rolling_hash] * (i >= k - 1)
    starts = range(max(len(hashes) - window + 1, 1))
    windows = (range(len(hashes))[i : i + window] for i in starts)
    selected_positions = {
        min(span, key=lambda i: (hashes[i] >> 20, -i)) for span in windows
    }
    return [(hashes[i], i) for i in sorted(selected_positions)]


@pytest.mark.parametrize("k, window", [(5, 8), (2, 3), (1, 1)])
def test_fingerprints_match_brute_force(spark, k, window):
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n, n)) for n in range(20)]
    rows += [(200, "tie " * 30), (201, "a b " * 20)]
    documents = with_conflicting_columns(table(spark, rows), "fingerprint")
    result = fingerprint_documents(documents, k, window).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.fingerprint == brute_force_winnow(row.text, k, window)


def test_twelve_word_overlap_guarantees_shared_hash_at_expected_offset(spark):
    pairs = [
        (
            n,
            generate_text(n, 12),
            f"{generate_text(n + 500, n)} {generate_text(n, 12)} end",
        )
        for n in range(150)
    ]
    texts = table(spark, pairs, "shift int, a string, b string")
    for shift, left, right in texts.select(
        "shift", winnow(texts.a), winnow(texts.b)
    ).collect():
        assert {(hash_value, position + shift) for hash_value, position in left} & set(
            right
        )


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    text = generate_text(1, 400)
    pairs = [(text, text.upper()), (text, text[:1_200]), (text, generate_text(2, 400))]
    pairs += [(None, " "), ("", "a")]
    a, b = winnow(F.col("a")), winnow(F.col("b"))
    result = table(spark, pairs, "a string, b string").select(
        jaccard_similarity(a, b), format_fingerprint(b)
    )
    (identical, partial_overlap, disjoint, both_empty, one_empty), formatted = zip(
        *result.collect()
    )
    assert (identical, disjoint, both_empty, one_empty) == (
        1,
        0,
        1,
        0,
    ) and 0.3 < partial_overlap < 0.6
    assert formatted[3:] == ("", f"{brute_force_winnow('a', 5, 8)[0][0]:X}:0")


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_final_plan(
        fingerprint_documents(spark.range(3).selectExpr("string(id) as text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert fingerprint_documents(table(spark, [])).collect() == []
