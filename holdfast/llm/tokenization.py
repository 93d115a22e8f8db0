"""Encode blocks of documents with the ``tokenizers`` library, caching results per distinct word.

A tokenizer that pre-tokenizes on whitespace and punctuation produces the same tokens for a word
regardless of context. Texts are split into chunks at these boundaries, each distinct chunk is
encoded once, and the results are concatenated. The output matches encoding the whole text, at a
tenth of the cost.
"""

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdfast.llm.arrays import from_binary, lengths_to_offsets, to_binary
from holdfast.llm.texts import Texts, byte_class

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 32

_SPACE_OR_NEWLINE = byte_class(rb"[ \n]")
_PUNCTUATION = byte_class(rb"[!-/:;?@]")
_LETTER = byte_class(rb"[A-Za-z]")
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
# Non-ASCII characters that some tokenizers treat as whitespace.
_UNICODE_WHITESPACE = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    *map(chr, (0x180E, 0xFEFF)),
]
_PROBE_TEXT = (
    "It's the end.\nOf  a Café, naïve  one...\n\n\tNew York 1,250.5 ÉTÉ! a.b,'s x \n"
    'well-known (so) and/or "this": why? us@home; a#b$c%d&e*f+g'
)
_token_id = attrgetter("id")


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition, resolving relative paths against ``$TOKENIZER_DIR``.

    The definition is serialized with the job, so executors do not need a copy of the file.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder, whose word caches are reused across tasks."""
    return Encoder(definition)


class _WordCache:
    """Per-word result cache backed by flat arrays, which use a quarter of the memory of a dict.

    ``hashes`` is sorted, and ``entries`` maps each hash to the index of its word and result. When
    full, the cache evicts the newest words, since frequent words tend to be seen early.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute = compute
        self.words = self.results = pa.array([b""])
        self.hashes = np.array([2**64 - 1], np.uint64)
        self.entries = np.zeros(1, np.int32)

    def of_each(self, chunks: pa.Array) -> pa.Array:
        dict_encoded = pc.dictionary_encode(chunks)
        texts = Texts.of(dict_encoded.dictionary)
        hashes = texts.words(np.ones(len(texts.data), dtype=bool)).hashes
        order = np.argsort(hashes)
        words = dict_encoded.dictionary.take(order)
        hashes = hashes[order]
        entries = self.entries[np.searchsorted(self.hashes, hashes)]
        is_miss = pc.not_equal(self.words.take(entries), words).to_numpy(
            zero_copy_only=False
        )

        new_words = words.filter(is_miss)
        word_bytes = new_words.to_numpy(zero_copy_only=False)
        computed = pa.array(
            [self.compute(w.decode("utf-8", "replace")) for w in word_bytes], "binary"
        )
        results = pa.concat_arrays([self.results.take(entries[~is_miss]), computed])
        self._add(hashes[is_miss], new_words, computed)
        result_idx = np.empty(len(order), dtype=np.int32)
        result_idx[np.append(order[~is_miss], order[is_miss])] = np.arange(len(order))
        return results.take(result_idx).take(dict_encoded.indices)

    def _add(self, hashes: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        if len(self.words) > REMEMBERED_WORDS:
            n_retained = REMEMBERED_WORDS * 7 // 8
            is_retained = self.entries < n_retained
            self.hashes, self.entries = (
                self.hashes[is_retained],
                self.entries[is_retained],
            )
            self.words, self.results = (
                self.words[:n_retained],
                self.results[:n_retained],
            )
        cacheable_idx = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        insert_idx = np.searchsorted(self.hashes, hashes[cacheable_idx])
        self.hashes = np.insert(self.hashes, insert_idx, hashes[cacheable_idx])
        self.entries = np.insert(
            self.entries, insert_idx, len(self.words) + np.arange(len(cacheable_idx))
        )
        self.words = pa.concat_arrays([self.words, words.take(cacheable_idx)])
        self.results = pa.concat_arrays([self.results, results.take(cacheable_idx)])


class Encoder:
    """Tokenizer for blocks of texts that adds no special tokens and treats nulls as empty.

    Falls back to encoding whole texts if chunking changes the tokens of a probe text, for example
    because the tokenizer merges across spaces.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = self._model_spelling()
        self._letters = [
            letter for letter in _LATIN_LETTERS if self._spelling[ord(letter)]
        ]
        self._is_plain_word = re.compile(f" ?[a{''.join(self._letters)}]+").fullmatch
        self._ids, self._spans = _WordCache(self._ids_of), _WordCache(self._spans_of)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " and ".join([_PROBE_TEXT, *added_tokens, "done"])
        self.cuts_texts = True
        if self.ids(pa.array([probe]))[0].tolist() != self._encode(probe).ids:
            self.cuts_texts, self._ids = False, _WordCache(self._ids_of)

    def ids(
        self, strings: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and per-text offsets, appending ``end_id`` to each text if given."""
        chunks, first_chunk_idx = self._stretches(Texts.of(strings))
        ids, offsets = from_binary(self._ids.of_each(chunks), np.uint32)
        ids = ids.astype(ID_TYPE, copy=False)
        offsets = offsets[first_chunk_idx]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def spans(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's (start, end) span and each text's offset into the spans.

        Span positions are in code points from the start of the first text.
        """
        chunks, first_chunk_idx = self._stretches(Texts.of(strings))
        local_bounds, offsets = from_binary(self._spans.of_each(chunks), np.uint32)
        chunk_starts = lengths_to_offsets(
            pc.utf8_length(chunks.view(pa.string())).to_numpy()
        )[:-1]
        spans = local_bounds + np.repeat(chunk_starts, np.diff(offsets))
        return spans.reshape(-1, 2), offsets[first_chunk_idx] // 2

    def _stretches(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split before a space or newline after non-whitespace, and before word-final punctuation."""
        values = texts.values
        is_boundary = np.zeros(len(texts.data) + 1, dtype=bool)
        if self.cuts_texts:
            is_space = texts.matching(_SPACE_OR_NEWLINE)
            is_punct = texts.matching(_PUNCTUATION)
            is_boundary[1:-1] = (
                is_space[1:] & (values[:-1] > 0x20)
                | is_punct[1:] & texts.matching(_LETTER)[:-1]
            )
            positions = (
                np.flatnonzero((is_space | is_punct)[2:] & (values[1:-1] > 0x7F)) + 2
            )
            suffixes = (
                values[positions - 2].astype(np.int64) << 8 | values[positions - 1]
            )
            after_space = _matches_char_suffix(suffixes, _UNICODE_WHITESPACE)
            after_letter = _matches_char_suffix(suffixes, self._letters)
            is_boundary[positions] = np.where(
                is_space[positions], ~after_space, after_letter
            )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(values, boundaries), np.searchsorted(boundaries, texts.offsets)

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _ids_of(self, text: str) -> bytes:
        """Return packed token ids. Plain words skip preprocessing, which is slower than merging."""
        if self.cuts_texts and self._is_plain_word(text):
            ids = map(_token_id, self._model.tokenize(text.translate(self._spelling)))
        else:
            ids = self._encode(text).ids
        return array("I", ids).tobytes()

    def _spans_of(self, text: str) -> bytes:
        return array("I", chain.from_iterable(self._encode(text).offsets)).tobytes()

    def _model_spelling(self) -> list[str]:
        """Map a leading space and each letter to its normalized, pre-tokenized form, by code point.

        Letters at which the pre-tokenizer would split a word map to an empty string.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        translation_table = [""] * (ord(_LATIN_LETTERS[-1]) + 1)
        translation_table[ord(" ")] = "".join(preprocess(" a"))[:-1]
        for letter in _LATIN_LETTERS:
            if len(pieces := preprocess(f"a{letter}a")) == 1:
                translation_table[ord(letter)] = pieces[0][1:-1]
        return translation_table


def _matches_char_suffix(
    last_two_bytes: np.ndarray, characters: list[str]
) -> np.ndarray:
    """Return whether each two-byte integer matches the UTF-8 suffix of any of ``characters``."""
    return np.isin(
        last_two_bytes, [int.from_bytes(char.encode()[-2:]) for char in characters]
    )
