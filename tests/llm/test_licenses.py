"""License scanning tests: alignment against a reference, and end-to-end scans of synthetic text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.license_templates import MIT_TEXT, TEMPLATES, Template
from holdfast.llm.licenses import (
    MIN_COVERAGE,
    TemplateIndex,
    align_in_band,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)

TEMPLATE_INDEX = TemplateIndex(TEMPLATES, MIN_COVERAGE)
NOTICES = {
    "Apache License, Version 2.0": "Apache-2.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "MIT License": "MIT",
}


def matches(*texts):
    return TEMPLATE_INDEX.scan(pa.array(texts))["matches"]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=8), st.integers(1, 5), st.data()
)
def test_banded_alignment_matches_reference_recurrence(
    template_tokens, band_width, data
):
    passage_length = len(template_tokens) + band_width - 1
    passage = data.draw(
        st.lists(st.integers(1, 4), min_size=passage_length, max_size=passage_length)
    )
    scores = {}
    for i, token in enumerate(template_tokens):
        for j in range(i, i + band_width):
            diagonal = scores.get((i - 1, j - 1), 0) + (
                2 if token == passage[j] else -1
            )
            gap = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
            scores[i, j] = max(0, diagonal, gap)
    assert align_in_band(np.array(template_tokens), np.array([passage]))[0] == max(
        scores.values()
    )


def test_each_template_matches_only_its_license_with_full_coverage():
    texts = [
        f"Çà {generate_text(n, n)}\n{t.text.upper()}\n{generate_text(n, 9)}"
        for n, t in enumerate(TEMPLATES)
    ]
    for template, text, doc_matches in zip(TEMPLATES, texts, matches(*texts)):
        ((license_id, coverage, start, end),) = doc_matches
        assert (license_id, coverage) == (template.license, 1)
        assert text[start:end] == template.text.upper().strip("\n ./")


def test_edited_license_matches_with_partial_coverage():
    edited_text = MIT_TEXT.replace("free of charge,", "").replace(
        "merge", "blend or else mix"
    )
    (((license_id, coverage, _, _),),) = matches(
        f"{generate_text(1, 500)} {edited_text}"
    )
    n_words = len(MIT_TEXT.replace("/", " ").split())
    assert license_id == "MIT" and coverage == pytest.approx(1 - 4 / n_words)


def test_ignores_near_misses_and_notices_split_across_documents():
    texts = [
        "Released under the Acme License.",
        MIT_TEXT[:200],
        "All rights",
        "reserved",
        "of the",
    ]
    assert matches(*texts) == [[]] * len(texts)


def test_reports_every_notice_in_document():
    (doc_matches,) = matches(
        "All rights reserved. Shared under the MIT license; all rights reserved"
    )
    assert [match[1:] for match in doc_matches] == [
        (1, 0, 19),
        (0.8, 28, 49),
        (1, 51, 70),
    ]
    assert len(matches("All rights reserved. " * 50)[0]) == 50


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    rows = EDGE_CASE_ROWS + [
        (50, f"{generate_text(4, 200_000)} SPDX-License-Identifier: MPL-2.0")
    ]
    result = scan_licenses(
        with_conflicting_columns(table(spark, rows), "licenses", "matches")
    ).collect()
    assert len(result) == len(rows)
    assert [(row.doc_id, row.licenses) for row in result if row.matches] == [
        (50, ["MPL-2.0"])
    ]
    assert scan_licenses(table(spark, [])).collect() == []
    assert matches("") == [[]]
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(table(spark, []), [Template("X", "too short")])


def test_query_matches_substring_search(spark, small_dir):
    documents = queries.read_table(spark, small_dir, "documents")
    rows = (
        queries.document_licenses(spark, small_dir).join(documents, "doc_id").collect()
    )
    assert sum(bool(row.licenses) for row in rows) > 10
    for row in rows:
        assert row.licenses == [
            license_id for notice, license_id in NOTICES.items() if notice in row.text
        ]
