"""Document fingerprinting by winnowing (Schleimer et al., 2003), using only Spark built-ins.

Each ``k``-word n-gram gets a rolling polynomial hash. The minimum of every ``window`` consecutive
hashes is selected, with ties going to the rightmost. Texts that share ``k + window - 1``
consecutive words are guaranteed to share a selected hash, and its position locates the overlap.

Fingerprints are row-level expressions, so no shuffle is needed. The cost is linear in the length
of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8

# Words are whitespace-delimited, except that each CJK character counts as a word.
_WORD_PATTERN = r"[^\s\x{2E80}-\x{D7FF}]+|\S"
# Limit the hash width so that multiplying by the base cannot overflow.
_HASH_BITS = 52
_HASH_BASE = 1021
_POSITION_BITS = 31


def fingerprint_documents(
    documents: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add a ``fingerprint`` column by applying ``winnow`` to each row's full text.

    Identical texts get identical fingerprints, regardless of other columns. Empty input yields an
    empty result. An existing ``fingerprint`` column is overwritten.
    """
    return documents.withColumn("fingerprint", winnow(F.col("text"), k, window))


def winnow(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Return the ``hash`` and starting word ``position`` of each selected n-gram, in text order.

    Case and whitespace differences are ignored. A text with fewer than ``k`` words is treated as
    one n-gram, and a text with fewer than ``window`` n-grams as one window. Null texts and texts
    without words have an empty fingerprint.
    """
    return _let(gram_hashes(text, k), lambda hashes: window_minima(hashes, window))


def gram_hashes(text: Column, k: int) -> Column:
    """Compute the Karp-Rabin hash of every ``k``-word n-gram, adding one word to each per pass."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )

    def hash_word(word: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(word), 64 - _HASH_BITS)

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return (acc * _HASH_BASE + F.coalesce(word_hash, F.lit(0))).bitwiseAND(
            2**_HASH_BITS - 1
        )

    def hash_ngrams(word_hashes: Column) -> Column:
        count = F.greatest(F.size(word_hashes) - (k - 1), F.lit(1))
        hashes = F.slice(word_hashes, 1, count)
        for step in range(1, k):
            hashes = F.zip_with(
                hashes, F.slice(word_hashes, 1 + step, count), update_hash
            )
        return hashes

    return _let(F.transform(words, hash_word), hash_ngrams)


def window_minima(hashes: Column, window: int) -> Column:
    """Return each sliding window's minimum hash and its position, deduplicated by position.

    Hashes are compared by their top 32 bits. These are packed with the reversed position into one
    sort key, so ties go to the rightmost hash. Each pass doubles the range the minima cover.
    """
    max_position = 2**_POSITION_BITS - 1

    def encode_sort_key(hash_value: Column, position: Column) -> Column:
        high_bits = F.shiftright(hash_value, _HASH_BITS - 32)
        return F.shiftleft(high_bits, _POSITION_BITS) + (max_position - position)

    def widen_window(minima: Column, step: int) -> Column:
        def min_with_shifted(keys: Column) -> Column:
            return F.zip_with(
                keys, F.slice(keys, 1 + step, F.size(keys)), lambda a, b: F.least(a, b)
            )

        return _let(minima, min_with_shifted)

    def decode_sort_key(key: Column) -> Column:
        position = (max_position - key.bitwiseAND(max_position)).cast("int")
        return F.struct(hashes[position].alias("hash"), position.alias("position"))

    minima, span = F.transform(hashes, encode_sort_key), 1
    while span < window:
        step = min(span, window - span)
        minima, span = widen_window(minima, step), span + step
    n_windows = F.greatest(F.size(hashes) - (window - 1), F.lit(1))
    return F.transform(F.array_distinct(F.slice(minima, 1, n_windows)), decode_sort_key)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``hash:position`` entries with hex hashes."""

    def format_entry(entry: Column) -> Column:
        return F.concat(
            F.hex(entry["hash"]), F.lit(":"), entry["position"].cast("string")
        )

    return F.array_join(F.transform(fingerprint, format_entry), " ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
