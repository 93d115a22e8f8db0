"""Detect license texts and notices in documents with fuzzy matching.

The templates' winnowed fingerprints form an inverted index. Each document fingerprint found in the
index votes for a diagonal: the word offset at which the template would start. Each band of
diagonals with enough votes is then aligned word by word to get the coverage and span of the match.
Documents are scanned within their partitions, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.arrays import distinct, concat_ranges, find_runs
from holdfast.llm.columns import make_block_udf, with_struct_fields
from holdfast.llm.license_templates import TEMPLATES, Template
from holdfast.llm.texts import Texts, Words, byte_class, ngram_hashes

MIN_COVERAGE = 0.75
# These sizes guarantee that any three consecutive template words share a fingerprint with it.
GRAM_WORDS = 2
WINDOW = 2
MAX_TEMPLATE_BYTES = 16 * 2**20

_WORD_BYTE_CLASS = byte_class(rb"[0-9a-z]")
# Each alignment cell packs its score, matched word count and start position into one integer.
_FIELD = 2**21
_MATCH = (2 * _FIELD + 1) * _FIELD
_MISS = _FIELD * _FIELD
_CELLS_PER_BATCH = 2**18


class Match(NamedTuple):
    """An alignment of a template to the word range ``[first, end)`` of a block."""

    score: int
    coverage: float
    template: int
    first: int
    end: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add each document's sorted, distinct ``licenses`` and its ``matches`` in text order.

    A match has a ``license``, a ``coverage`` (the fraction of template words matched in order), and
    ``start`` and ``end`` offsets in code points. Words are runs of ASCII letters and digits; case,
    punctuation and layout are ignored. When matches overlap, the highest-scoring one is kept, with
    ties broken by coverage and then by template order. Null text has no matches. Each row is
    scanned independently and in full, so duplicate rows get the same matches.
    Empty input gives an empty result. Existing columns with the same names are overwritten.
    """
    index = TemplateIndex(templates, min_coverage)
    match_schema = "struct<license string, coverage double, start bigint, end bigint>"
    scan_udf = make_block_udf(
        index.scan, f"licenses array<string>, matches array<{match_schema}>"
    )
    return with_struct_fields(documents, scan_udf("text"))


class TemplateIndex:
    """Tokenized templates, with a sorted index from fingerprint to template and position."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        keys = _tokenize(
            pa.array([template.key for template in templates], pa.string())
        )
        if len(words.texts.data) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"the templates may take at most {MAX_TEMPLATE_BYTES} bytes"
            )
        if (words.counts < GRAM_WORDS + WINDOW - 1).any():
            raise ValueError(
                f"a template needs at least {GRAM_WORDS + WINDOW - 1} words"
            )
        self.licenses = [template.license for template in templates]
        self.words = [words.hashes[start:end] for start, end in pairwise(words.offsets)]
        self.keys = [
            keys.hashes[start:end].tobytes() for start, end in pairwise(keys.offsets)
        ]
        self.min_coverage = min_coverage

        positions, hashes = winnow_words(words)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.template = words.owner[positions[order]]
        self.position = positions[order] - words.offsets[self.template]
        self.possible = np.bincount(hashes.astype(np.uint16), minlength=2**16) > 0
        # Editing a word invalidates at most the fingerprints of the two n-grams containing it, and
        # can change which fingerprint is selected in adjacent windows.
        max_edits = np.floor(words.counts * (1 - min_coverage))
        n_hashes = np.bincount(self.template, minlength=len(templates))
        self.least_votes = np.maximum(
            n_hashes - (GRAM_WORDS + WINDOW) * max_edits, np.ceil(n_hashes / 4)
        )
        self.band = (max_edits + 2).astype(np.int64)

    def scan(self, strings: pa.Array) -> dict[str, list]:
        words = _tokenize(strings)
        covered = np.zeros(len(words), dtype=bool)
        selected = []
        for match in sorted(
            self._matches(words), key=lambda m: (-m.score, -m.coverage, *m[2:])
        ):
            if not covered[match.first : match.end].any():
                covered[match.first : match.end] = True
                selected.append(match)
        selected.sort(key=lambda match: match.first)
        first, end = (
            np.array([match[-2:] for match in selected], dtype=np.int64)
            .reshape(-1, 2)
            .T
        )
        byte_spans = np.stack([words.starts[first], words.ends[end - 1]])
        char_spans = words.texts.characters_before(
            byte_spans, words.owner[first]
        ).T.tolist()
        results = [[] for _ in range(len(strings))]
        for match, text_idx, span in zip(selected, words.owner[first], char_spans):
            results[text_idx].append(
                (self.licenses[match.template], match.coverage, *span)
            )
        return {
            "licenses": [sorted({name for name, *_ in matches}) for matches in results],
            "matches": results,
        }

    def _candidates(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the template, text indices and lowest diagonals of the bands with enough votes.

        Each vote counts toward two half-overlapping bands, so no match is lost at a band boundary.
        """
        positions, hashes = winnow_words(words)
        maybe_indexed = self.possible[hashes.astype(np.uint16)]
        positions = positions[maybe_indexed]
        hashes = hashes[maybe_indexed]
        first = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, "right") - first
        positions = np.repeat(positions, counts)
        entries = concat_ranges(first, counts)
        order = np.argsort(self.template[entries], kind="stable")
        positions = positions[order]
        entries = entries[order]
        text_indices = words.owner[positions]
        diagonals = positions - words.offsets[text_indices] - self.position[entries]
        for start, count in zip(*find_runs(self.template[entries])):
            template = self.template[entries[start]]
            hits = slice(start, start + count)
            band = self.band[template]
            n_words = len(self.words[template])
            buckets = (text_indices[hits] << 32) + (diagonals[hits] + n_words) // band
            band_keys = np.sort(np.concatenate([buckets, buckets + 1]))
            run_starts, votes = find_runs(band_keys)
            if len(
                candidates := band_keys[run_starts[votes >= self.least_votes[template]]]
            ):
                yield template, candidates >> 32, (
                    (candidates & 0xFFFFFFFF) - 1
                ) * band - n_words

    def _matches(self, words: Words) -> Iterator[Match]:
        for template, text_indices, diagonals in self._candidates(words):
            template_words = self.words[template]
            width = 2 * self.band[template]
            passage_offsets = np.arange(len(template_words) + width - 1)
            batch_size = max(_CELLS_PER_BATCH // len(passage_offsets), 1)
            for i in range(0, len(text_indices), batch_size):
                batch = text_indices[i : i + batch_size, None]
                positions = (
                    words.offsets[batch]
                    + diagonals[i : i + batch_size, None]
                    + passage_offsets
                )
                in_bounds = (positions >= words.offsets[batch]) & (
                    positions < words.offsets[batch + 1]
                )
                passages = words.hashes.take(positions, mode="clip") * in_bounds
                yield from self._aligned(template, passages, positions[:, 0])

    def _aligned(
        self, template: int, passages: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Match]:
        template_words = self.words[template]
        key = self.keys[template]
        vocabulary = distinct(template_words)
        in_vocab = (
            vocabulary.take(np.searchsorted(vocabulary, passages), mode="clip")
            == passages
        )
        is_candidate = in_vocab.sum(axis=1) / len(template_words) >= self.min_coverage
        if not is_candidate.any():
            return
        passages = passages[is_candidate]
        offsets = offsets[is_candidate].tolist()
        alignments = np.column_stack(align_in_band(template_words, passages)).tolist()
        for passage, offset, (score, n_matched, first, end) in zip(
            passages, offsets, alignments
        ):
            coverage = n_matched / len(template_words)
            if coverage >= self.min_coverage and key in passage[first:end].tobytes():
                yield Match(score, coverage, template, offset + first, offset + end)


def winnow_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and value of the rightmost minimum hash in each window of a text."""
    hashes = ngram_hashes(words.hashes, GRAM_WORDS)
    n_windows = max(len(hashes) - WINDOW + 1, 0)
    minima = hashes[:n_windows]
    argmin = np.zeros(n_windows, dtype=np.int8)
    for step in range(1, WINDOW):
        shifted = hashes[step : step + n_windows]
        minima, argmin = np.minimum(minima, shifted), np.where(
            shifted <= minima, np.int8(step), argmin
        )
    within_text = words.owner[:n_windows] == words.owner[len(words) - n_windows :]
    selected = np.zeros(len(hashes), dtype=bool)
    selected[(np.arange(n_windows) + argmin)[within_text]] = True
    positions = np.flatnonzero(selected)
    return positions, hashes[positions]


def align_in_band(
    template_words: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the score, matched word count, start and end of each passage's best local alignment.

    Uses banded Smith-Waterman: a match scores 2, and a substitution, deletion or insertion costs 1.
    Template word ``i`` is compared only with passage words ``i`` through ``i + d``, where ``d`` is
    the passage length minus the template length.
    """
    width = passages.shape[1] - len(template_words) + 1
    band = np.arange(width)
    rows = np.arange(len(passages))
    cells = np.tile(band, (len(passages), 1))
    best, end = np.zeros((2, len(passages)), dtype=np.int64)
    for i, word in enumerate(template_words):
        next_cells = cells + np.where(
            passages[:, i : i + width] == word, _MATCH, -_MISS
        )
        next_cells[:, :-1] = np.maximum(next_cells[:, :-1], cells[:, 1:] - _MISS)
        next_cells = np.maximum(next_cells, i + 1 + band)
        cells = np.maximum.accumulate(next_cells + band * _MISS, axis=1) - band * _MISS
        argmax = cells.argmax(axis=1)
        improved = cells[rows, argmax] > best
        best = np.where(improved, cells[rows, argmax], best)
        end = np.where(improved, i + 1 + argmax, end)
    return best // _MISS, best // _FIELD % _FIELD, best % _FIELD, end


def _tokenize(strings: pa.Array) -> Words:
    texts = Texts.of(strings).lower()
    return texts.words(texts.matching(_WORD_BYTE_CLASS))
