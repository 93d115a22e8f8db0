"""Language identification using the mean embedding of each document's hashed subwords.

Subwords are byte n-grams (n = 2 to 4) of a lowercased word and its surrounding spaces. A linear
softmax classifier over their mean embedding predicts the language (Joulin et al., 2016).

Part of the sample is held out to calibrate rejection. It is used to fit the temperature that turns
scores into calibrated probabilities, and to set a threshold on subword coverage: the fraction of a
text's subwords seen in training. The coverage check rejects unseen languages, which softmax cannot.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import lengths_to_offsets, reduce_segments, find_runs
from holdfast.llm.columns import (
    apply_text_step,
    make_block_udf,
    iter_text_blocks,
    with_struct_fields,
)
from holdfast.llm.labelled import collect_sample
from holdfast.llm.texts import Texts, sliding_byte_windows

UNDETERMINED = "und"
BUCKET_BITS = 17
DIMENSIONS = 14
MIN_CONFIDENCE = 0.5

_CELL_BYTES = 64
_BYTES_PER_BATCH = 64 * _CELL_BYTES
_MARGIN = 3
_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or bytes([b]).isalpha() else _SPACE for b in range(256)
)
_CALIBRATION_STRIDE = 6


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one ``embeddings`` row per hash bucket. Bucket 0 is padding.

    The last two embedding columns are indicators, so summing rows also counts the subwords seen in
    training and the total number of subwords.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    min_familiarity: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-language logits and the subword coverage of each text."""
        text_bytes, cell_counts = _letters(texts)
        starts = range(0, len(text_bytes) - _MARGIN, _BYTES_PER_BATCH)
        batches = (
            _hash_subwords(text_bytes[start : start + _BYTES_PER_BATCH + _MARGIN])
            for start in starts
        )
        cell_buckets = (
            batch.reshape(len(batch), -1, _CELL_BYTES).transpose(0, 2, 1)
            for batch in batches
        )
        cell_sums = [
            self.embeddings.take(buckets, axis=0).sum(axis=(0, 1))
            for buckets in cell_buckets
        ]
        sums = reduce_segments(
            np.add,
            np.concatenate(cell_sums, dtype=np.float64),
            lengths_to_offsets(cell_counts),
        )
        means = sums / np.maximum(sums[:, -1:], 1)
        return means[:, :DIMENSIONS] @ self.output, means[:, -2]

    def predict(self, texts: pa.Array, min_confidence: float) -> dict[str, np.ndarray]:
        logits, coverage = self.logits(texts)
        probabilities = _softmax(logits / self.temperature)
        predictions = np.array(self.languages, dtype=object)[
            probabilities.argmax(axis=1)
        ]
        is_identified = _has_letter(texts) & (predictions != UNDETERMINED)
        score = np.where(is_identified, probabilities.max(axis=1), 0.0)
        return {
            "lang_pred": np.where(is_identified, predictions, UNDETERMINED),
            "score": score,
            "accepted": is_identified
            & (score >= min_confidence)
            & (coverage >= self.min_familiarity),
        }


def fit_language_model(
    documents: DataFrame,
    *,
    max_rows: int = 4_000,
    max_bytes: int = 12 * 2**20,
    steps: int = 20_000,
    seed: int = 1,
) -> LanguageModel:
    """Train a ``lang`` classifier on at most ``max_rows`` documents and ``max_bytes`` of text.

    Rows with no language label or no letters are skipped. If no rows remain, the model predicts
    ``UNDETERMINED`` for every text.
    """
    labels_df = documents.select("doc_id", F.col("lang").alias("label"))
    sample = collect_sample(documents, labels_df, max_rows, max_bytes)
    valid_idx = np.flatnonzero(_has_letter(sample.texts))
    rng = np.random.default_rng(seed)
    if not len(valid_idx):
        return _init_model((UNDETERMINED,), rng)
    languages, first_idx, label_ids = np.unique(
        sample.labels[valid_idx], return_index=True, return_inverse=True
    )
    is_holdout = np.arange(len(valid_idx)) % _CALIBRATION_STRIDE == 0
    is_holdout[first_idx] = False
    model = _init_model(tuple(languages.tolist()), rng)
    _train_sgd(
        model,
        sample.texts.take(valid_idx[~is_holdout]),
        label_ids[~is_holdout],
        steps,
        rng,
    )
    return _calibrate_temperature(
        model, sample.texts.take(valid_idx[is_holdout]), label_ids[is_holdout]
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and an ``accepted`` flag.

    A text is rejected if its score is below ``min_confidence`` or its subword coverage is too low.
    Null texts and texts without letters are labelled 'und', scored 0 and rejected. Each row is
    scored independently on its full text, and ties go to the language that sorts first.
    Empty input yields an empty result. Existing columns with the same names are overwritten.
    """
    schema = "lang_pred string, score double, accepted boolean"
    predict_udf = make_block_udf(
        lambda texts: model.predict(texts, min_confidence), schema
    )
    return with_struct_fields(documents, predict_udf("text"))


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep only the documents accepted by ``identify_language``, preserving the input columns."""
    return apply_text_step(
        documents,
        lambda df: identify_language(df, model, min_confidence).filter("accepted"),
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _letters(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a cell-padded buffer of lowercase letters and spaces, and each text's cell count."""
    texts = Texts.of(pc.utf8_lower(strings)).translate(_LETTERS_ONLY_TABLE)
    cell_counts = (np.diff(texts.offsets) + _MARGIN) // _CELL_BYTES + 1
    return texts.in_cells(cell_counts, _CELL_BYTES, _MARGIN, b" "), cell_counts


def _hash_subwords(text_bytes: np.ndarray) -> np.ndarray:
    """Return hash buckets for the 2-, 3- and 4-byte subwords at every offset but the last three."""
    windows = sliding_byte_windows(text_bytes, "<u4")[:-3].copy()
    is_letter = text_bytes != _SPACE
    first_is_letter = is_letter[:-3]
    second_is_letter = is_letter[1:-2]
    third_is_letter = is_letter[2:-1]
    buckets = np.stack([windows & 0xFFFF, windows & 0xFFFFFF, windows])
    buckets *= 0x9E3779B1
    buckets >>= 32 - BUCKET_BITS
    buckets += 1
    buckets *= np.stack(
        [
            first_is_letter | second_is_letter,
            second_is_letter,
            second_is_letter & third_is_letter,
        ]
    )
    return buckets


def _init_model(languages: tuple[str, ...], rng: np.random.Generator) -> LanguageModel:
    embeddings = np.zeros((2**BUCKET_BITS + 1, DIMENSIONS + 2), dtype=np.float32)
    embeddings[1:, -1] = 1
    return LanguageModel(
        languages, embeddings, rng.normal(0, 1, (DIMENSIONS, len(languages)))
    )


def _build_subword_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct subword buckets and their cumulative distribution."""
    bags = []
    text_bytes, cell_counts = _letters(texts)
    for start, end in pairwise(_CELL_BYTES * lengths_to_offsets(cell_counts)):
        buckets = _hash_subwords(text_bytes[start : end + _MARGIN])
        unique_buckets, counts = np.unique(buckets[buckets > 0], return_counts=True)
        bags.append((unique_buckets, np.cumsum(counts) / counts.sum()))
    return bags


def _train_sgd(
    model: LanguageModel,
    texts: pa.Array,
    label_ids: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with SGD, one document per step, decaying the learning rate to zero.

    Each step samples a subset of the document's subwords so the model also handles short texts.
    """
    bags = _build_subword_bags(texts)
    embeddings = model.embeddings[:, :DIMENSIONS]
    output_weights = model.output
    for buckets, _ in bags:
        model.embeddings[buckets, -2] = 1
    doc_indices = rng.integers(len(bags), size=steps)
    sample_sizes = 2 ** rng.integers(4, 9, size=steps)
    for doc_idx, sample_size, learning_rate in zip(
        doc_indices, sample_sizes, np.linspace(0.3, 0, steps)
    ):
        buckets, cdf = bags[doc_idx]
        sampled_buckets = buckets[
            np.searchsorted(cdf, np.sort(rng.random(sample_size)))
        ]
        starts, counts = find_runs(sampled_buckets)
        rows = sampled_buckets[starts]
        frequencies = counts / sample_size
        mean_embedding = frequencies @ embeddings[rows]
        error = _softmax(mean_embedding @ output_weights)
        error[label_ids[doc_idx]] -= 1
        embeddings[rows] -= np.outer(
            learning_rate * frequencies, output_weights @ error
        )
        output_weights -= np.outer(learning_rate * mean_embedding, error)


def _calibrate_temperature(
    model: LanguageModel, texts: pa.Array, label_ids: np.ndarray
) -> LanguageModel:
    """Fit the temperature that minimizes held-out log loss, and set the coverage threshold.

    Labels are smoothed as in Platt scaling; otherwise perfect accuracy would push scores to 1.
    """
    if not len(texts):
        return model
    block_results = [model.logits(texts[block]) for block in iter_text_blocks(texts)]
    logits, coverage = (np.concatenate(parts) for parts in zip(*block_results))
    smoothing = 1 / (len(texts) + 2)
    targets = np.eye(len(model.languages))[label_ids] * (
        1 - smoothing
    ) + smoothing / len(model.languages)

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return replace(
        model,
        temperature=float(min(np.geomspace(0.05, 20, 81), key=log_loss)),
        min_familiarity=float(np.quantile(coverage, 0.01)) / 2,
    )
