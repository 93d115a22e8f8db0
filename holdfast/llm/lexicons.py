"""Lexicons for the toxicity features: two static word lists and one learned from labelled data."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import distinct, mix64, segment_ids, find_runs
from holdfast.llm.texts import LEADING_BYTE_MASKS, Texts, Words, byte_class

# Common insults in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fool fuck fucking idiot idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly worthless
    abschaum arschloch depp dummkopf trottel vollidiot
    abruti connard crétin débile imbécile ordure salaud
    cabrón escoria estúpido gilipollas idiota imbécil pendejo
"""
# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
"""
# Leetspeak characters used to evade word filters, and the letters they replace.
DISGUISES, DISGUISED = b"013457@$!", b"oieastasi"

STEM_BYTES = range(4, 9)
MIN_EVIDENCE = 3.0
MIN_ODDS_RATIO = 12.0

_DOCUMENT_BITS = 24
_ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xff]")
_OBFUSCATION_CHARS = byte_class(rb"[@$!*]")


def normalize_words(strings: pa.Array) -> Words:
    """Tokenize into lowercase words and normalize leetspeak, so '1d!ot' becomes 'idiot'."""
    texts = Texts.of(pc.utf8_lower(strings))
    is_alphanumeric = texts.matching(_ALPHANUMERIC)
    is_word_internal = np.zeros(len(is_alphanumeric) + 1, dtype=bool)
    is_word_internal[1:-2] = is_alphanumeric[:-2] & is_alphanumeric[2:]
    is_word_internal[texts.offsets] = is_word_internal[texts.offsets - 1] = False
    words = texts.words(
        is_alphanumeric | texts.matching(_OBFUSCATION_CHARS) & is_word_internal[:-1]
    )
    return replace(words, texts=texts.translate(bytes.maketrans(DISGUISES, DISGUISED)))


def find_listed_words(words: Words, word_list: str) -> np.ndarray:
    """Return the positions of the words that appear in ``word_list``."""
    known_hashes = distinct(normalize_words(pa.array([word_list])).hashes)
    return _lookup_hashes(known_hashes, words.hashes)[0]


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of terms that indicate toxicity, with their log-likelihood ratios."""

    terms: np.ndarray
    evidence: np.ndarray

    def weigh(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the whole-word score and the highest stem score for each word."""
        word_scores, stem_scores = np.zeros((2, len(words)), dtype=np.float32)
        for term_type, (positions, terms) in enumerate(_iter_terms(words)):
            match_idx, entry_idx = _lookup_hashes(self.terms, terms)
            np.maximum.at(
                stem_scores if term_type else word_scores,
                positions[match_idx],
                self.evidence[entry_idx],
            )
        return word_scores, stem_scores


def learn_lexicons(
    blocks: Iterator[Words], labels: np.ndarray, subsets: list[np.ndarray]
) -> list[Lexicon]:
    """Learn one lexicon per subset from the words and stems overrepresented in its toxic texts."""
    postings_by_type = [[] for _ in range(1 + len(STEM_BYTES))]
    text_offset = 0
    for words in blocks:
        text_idx = (words.owner + text_offset).astype(np.uint64)
        for postings, (positions, terms) in zip(postings_by_type, _iter_terms(words)):
            postings.append(distinct(terms << _DOCUMENT_BITS | text_idx[positions]))
        text_offset += len(words.texts)
    selected_terms = [
        _select_discriminative_terms(np.sort(np.concatenate(postings)), labels, subsets)
        for postings in postings_by_type
    ]
    lexicons = []
    for subset_terms in zip(*selected_terms):
        terms, scores = (np.concatenate(parts) for parts in zip(*subset_terms))
        order = np.argsort(terms)
        lexicons.append(Lexicon(terms[order], scores[order].astype(np.float32)))
    return lexicons


def _iter_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word positions, term hashes) for whole words, then for each stem length."""
    yield np.arange(len(words)), words.hashes >> _DOCUMENT_BITS
    for stem_length in STEM_BYTES:
        positions = np.flatnonzero(words.lengths > stem_length)
        yield positions, mix64(
            words.heads[positions] & LEADING_BYTE_MASKS[stem_length]
        ) >> _DOCUMENT_BITS


def _lookup_hashes(
    known_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matches in ``hashes`` and in the sorted ``known_hashes``.

    A bitmap prefilter rejects most non-matches before the binary search.
    """
    bitmap = np.zeros(2**16, dtype=bool)
    bitmap[known_hashes.astype(np.uint16)] = True
    candidate_idx = np.flatnonzero(bitmap[hashes.astype(np.uint16)])
    entry_idx = np.searchsorted(known_hashes, hashes[candidate_idx]).clip(
        max=len(known_hashes) - 1
    )
    is_match = known_hashes[entry_idx] == hashes[candidate_idx]
    return candidate_idx[is_match], entry_idx[is_match]


def _select_discriminative_terms(
    postings: np.ndarray, labels: np.ndarray, subsets: list[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Select each subset's toxic terms by log-likelihood ratio and odds ratio.

    ``postings`` holds sorted, packed (term, text) pairs. Each term is tested against the fraction
    of all the subset's postings that come from toxic texts.
    """
    text_idx = (postings & (2**_DOCUMENT_BITS - 1)).astype(np.int32)
    terms_per_text = np.bincount(text_idx, minlength=len(labels))
    starts, counts = find_runs(postings >> _DOCUMENT_BITS)
    text_idx = text_idx[np.repeat(counts > 1, counts)]
    terms = postings[starts[counts > 1]] >> _DOCUMENT_BITS
    term_idx = segment_ids(counts[counts > 1])
    results = []
    for subset in subsets:
        class_masks = [subset & (labels == label) for label in (0, 1)]
        n_clean, n_toxic = (
            np.bincount(term_idx[mask[text_idx]], minlength=len(terms))
            for mask in class_masks
        )
        toxic_rate = (terms_per_text[class_masks[1]].sum() + 1) / (
            terms_per_text[subset].sum() + 2
        )
        total = np.maximum(n_clean + n_toxic, 1)
        log_likelihood_ratio = sum(
            observed * np.log(np.maximum(observed, 1) / (total * expected_rate))
            for observed, expected_rate in (
                (n_toxic, toxic_rate),
                (n_clean, 1 - toxic_rate),
            )
        )
        odds_ratio = n_toxic / (n_clean + 0.5) * (1 - toxic_rate) / toxic_rate
        is_discriminative = (
            (n_toxic > 1)
            & (log_likelihood_ratio >= MIN_EVIDENCE)
            & (odds_ratio >= MIN_ODDS_RATIO)
        )
        results.append(
            (terms[is_discriminative], log_likelihood_ratio[is_discriminative])
        )
    return results
