"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm import queries, queries_sql, signature_tree
from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.grouping import connected_components
from holdfast.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from holdfast.llm.signature_tree import SignatureTree
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows

JACCARD_THRESHOLD = Fraction(4, 5)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(sets):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }


def find_connected_components(ids, edges):
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def expected_groups(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    components = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets)
    )
    return [
        (doc_id, len(shingles(text)), components.get(doc_id)) for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def families():
    """Generate texts by successive random edits, so that many pairs are near the threshold."""
    rng, texts = random.Random(3), []
    for seed in range(4):
        variants = [generate_text(seed, 70).split()]
        for _ in range(45):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(["on", "off"])
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [f"{generate_text(99, 40)} {generate_text(100 + n, n)}" for n in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_duplicate_groups_query_matches_sql(spark, small_dir):
    groups_df = queries.duplicate_groups(spark, small_dir)
    assert_matches_sql(groups_df, small_dir, queries_sql.DUPLICATE_GROUPS)


def test_groups_match_brute_force_with_many_slices(spark, families):
    groups_df = near_duplicate_groups(table(spark, families), slice_shingles=300)
    assert_rows(groups_df, expected_groups(families))


def test_similar_pairs_and_equivalence_classes_match_brute_force(spark, families):
    canonical_ids = {shingles(text): doc_id for doc_id, text in reversed(families)}
    pairs_df, classes_df = similar_pairs(table(spark, families), slice_shingles=1_500)
    expected = find_similar_pairs(
        {doc_id: members for members, doc_id in canonical_ids.items()}
    )
    assert_rows(pairs_df, [(*pair, jaccard) for pair, jaccard in expected.items()])
    memberships = [(doc_id, canonical_ids[shingles(text)]) for doc_id, text in families]
    assert_rows(
        classes_df,
        [(doc_id, class_id) for doc_id, class_id in memberships if doc_id != class_id],
    )


def test_groups_handle_edge_cases_and_threshold_boundary(spark):
    rows = EDGE_CASE_ROWS + [
        (20, "a b c d e f g h"),
        (21, "A\tb  c\x0bd e f g h i"),
        (22, "k l m n o p q"),
        (23, "k l m n o p q r"),
        (24, "X"),
        (25, "É"),
        (26, "é"),
        (27, ""),
        (28, generate_text(2, 30)),
        (29, generate_text(4, 190_000)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "block", "salt", "component_id", "n_shingles"
    )
    expected = expected_groups(rows)
    assert {(21, 5, 20), (23, 4, 23), (24, 1, 4), (26, 1, 26), (27, 0, 27)} < set(
        expected
    )
    assert_rows(near_duplicate_groups(docs_df), expected)


def test_documents_without_shared_shingles_form_singleton_groups(spark):
    rows = [(1, generate_text(1, 30)), (2, None)]
    assert_rows(near_duplicate_groups(table(spark, rows)), [(1, 26, 1), (2, 0, 2)])


def test_deduplicates_repeated_rows_and_preserves_distinct_texts(spark):
    unique_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(2, 30)),
        (3, None),
        (4, None),
        (None, generate_text(3, 30)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*unique_rows, *unique_rows, (2, generate_text(1, 30))]), "count"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        unique_rows, key=str
    )


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(table(spark, []), threshold=0)


def test_connected_components_converge_when_edges_span_multiple_tasks(spark):
    ids = random.Random(1).sample(range(10**6), 260)
    edges = [
        *zip(ids[:24], ids[1:25]),
        *((ids[30], n) for n in ids[31:200]),
        (ids[200], ids[201]),
    ]
    components_df = connected_components(
        table(spark, edges, "doc_id bigint, other_id bigint"), 70
    )
    expected = find_connected_components(ids, edges)
    assert_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def build_signature_tree(sets):
    sizes = np.array([len(members) for members in sets])
    return SignatureTree(
        np.concatenate(list(map(list, sets))), lengths_to_offsets(sizes), sizes
    )


@pytest.mark.parametrize("leaf_bits", [2**26, 1])
@pytest.mark.parametrize("count", [1, 2, 3, 150])
def test_tree_finds_all_similar_pairs_regardless_of_bitmap_width(
    monkeypatch, leaf_bits, count
):
    monkeypatch.setattr(signature_tree, "MAX_LEAF_BITS", leaf_bits)
    rng = random.Random(count)
    bases = [rng.randrange(count // 20 + 1) * 25 for _ in range(count)]
    sets = [{base + n for n in range(40) if rng.random() < 0.9} for base in bases]
    actual = [
        (min(a, b), max(a, b))
        for batch in build_signature_tree(sets).similar_pairs(JACCARD_THRESHOLD)
        for a, b, overlap in zip(*batch)
        if overlap == len(sets[a] & sets[b])
    ]
    assert sorted(actual) == sorted(find_similar_pairs(dict(enumerate(sets))))


def test_tree_prunes_most_pairs_of_unrelated_clusters(monkeypatch):
    tree = build_signature_tree(
        [set(range(n // 4 * 30, n // 4 * 30 + 30)) for n in range(512)]
    )
    compared, max_overlap = [], tree._most_overlap
    monkeypatch.setattr(
        tree,
        "_most_overlap",
        lambda pairs: compared.extend(pairs.T) or max_overlap(pairs),
    )
    assert (
        sum(len(left) for left, _, _ in tree.similar_pairs(JACCARD_THRESHOLD))
        == 128 * 6
    )
    assert len(compared) < 512 * 511 / 2 / 5
