"""Score document quality with a small byte-level convolutional network.

The convolution outputs are max-pooled over half-overlapping chunks that cover the whole document.
Each chunk passes through a hidden layer, and the activations are averaged to produce a single
probability, so one bad line cannot cause a long document to be rejected.

Each input byte has an extra bit that flags whether it repeats recent content. The filters are too
narrow to detect repetition without it.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import lengths_to_offsets, concat_ranges, reduce_segments
from holdfast.llm.columns import apply_text_step, make_block_udf, with_struct_fields
from holdfast.llm.labelled import LabelledSample, collect_sample, get_binary_labels
from holdfast.llm.texts import Texts, sliding_byte_windows

FILTERS = 16
FILTER_WIDTH = 5
HIDDEN_UNITS = 16
# A chunk consists of two adjacent cells.
CELL_BYTES = 64
REPEAT_WINDOW = 32
KEEP_THRESHOLD = 0.7

_NUM_SYMBOLS = 512
_PAD_BYTE = 0xFF
_CELLS_PER_BATCH = 64
_DOCUMENTS_PER_STEP = 32
_CHUNKS_PER_DOCUMENT = 4


class Weights(NamedTuple):
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        symbols, n_cells = _encode_texts(Texts.of(texts))
        windows = _extract_windows(symbols, CELL_BYTES)
        batches = np.split(
            windows, range(_CELLS_PER_BATCH, len(windows), _CELLS_PER_BATCH)
        )
        pooled = np.concatenate(
            [_convolve(self.weights, batch).max(axis=0) for batch in batches]
        )
        chunks = concat_ranges(lengths_to_offsets(n_cells)[:-1], n_cells - 1)
        hidden = _hidden_activations(
            self.weights, np.maximum(pooled[chunks], pooled[chunks + 1])
        )
        mean = (
            reduce_segments(np.add, hidden, lengths_to_offsets(n_cells - 1))
            / (n_cells - 1)[:, None]
        )
        return _output_probability(self.weights, mean)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4_000,
    max_bytes: int = 12 * 2**20,
    steps: int = 800,
    seed: int = 1,
) -> QualityModel:
    """Train on ``labels.quality`` using at most ``max_rows`` documents and ``max_bytes`` of text.

    Rows with a null label or text are excluded. With no negative examples the model accepts every
    text, and with only negative examples it rejects every text.
    """
    sample = collect_sample(
        documents, get_binary_labels(documents, labels, "quality"), max_rows, max_bytes
    )
    return QualityModel(_train(sample, steps, np.random.default_rng(seed)))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``, which is 1 if ``score >= threshold``.

    Each row is scored independently, using only its full text. Null text is scored as an empty
    string, and duplicate rows get the same score.
    Empty input gives an empty result. Existing columns with the same names are overwritten.
    """
    score_udf = make_block_udf(
        lambda texts: {"score": model.scores(texts)}, "score double"
    )
    scored = with_struct_fields(documents, score_udf("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_poor_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep the documents that ``score_quality`` accepts, preserving the input columns."""
    return apply_text_step(
        documents,
        lambda df: score_quality(df, model, threshold).filter("predicted = 1"),
    )


def _encode_texts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the network's input symbols and the number of cells per text."""
    n_cells = np.maximum((np.diff(texts.offsets) + REPEAT_WINDOW) // CELL_BYTES + 1, 2)
    values = texts.in_cells(n_cells, CELL_BYTES, REPEAT_WINDOW, bytes([_PAD_BYTE]))
    four_grams = sliding_byte_windows(values, "<u4").copy()
    is_repeat = np.zeros(len(values), dtype=bool)
    for distance in range(1, REPEAT_WINDOW - 3):
        is_repeat[distance:] |= four_grams[distance:] == four_grams[:-distance]
    is_repeat &= values != _PAD_BYTE
    return values + is_repeat * np.uint16(256), n_cells


def _extract_windows(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return the input window for ``size`` convolution positions from the start of each cell."""
    return sliding_window_view(symbols, size + FILTER_WIDTH - 1)[::CELL_BYTES]


def _convolve(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Convolve one-hot input as a sum of lookups. Output axes are (position, window, filter)."""
    symbols = np.ascontiguousarray(windows.T, dtype=np.intp)
    size = len(symbols) - FILTER_WIDTH + 1
    responses = weights.filters[0].take(symbols[:size], axis=0)
    for tap in range(1, FILTER_WIDTH):
        responses += weights.filters[tap].take(symbols[tap : tap + size], axis=0)
    return responses


def _hidden_activations(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ weights.hidden + weights.hidden_bias)


def _output_probability(weights: Weights, mean: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(mean @ weights.output + weights.output_bias)))


def _compute_gradients(
    weights: Weights, chunks: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return mean log loss gradients. Each label has the same number of consecutive ``chunks``."""
    responses = _convolve(weights, chunks)
    max_positions = responses.argmax(axis=0)
    pooled = responses.max(axis=0)
    hidden = _hidden_activations(weights, pooled)
    chunks_per_doc = len(chunks) // len(labels)
    mean = hidden.reshape(len(labels), chunks_per_doc, -1).mean(axis=1)

    error = (_output_probability(weights, mean) - labels) / len(labels)
    grad_hidden = np.outer(
        np.repeat(error, chunks_per_doc) / chunks_per_doc, weights.output
    ) * (1 - hidden**2)
    grad_pooled = grad_hidden @ weights.hidden.T
    grad_filters = np.zeros_like(weights.filters)
    for tap in range(FILTER_WIDTH):
        symbols = np.take_along_axis(chunks, max_positions + tap, axis=1)
        np.add.at(
            grad_filters[tap],
            (symbols, np.arange(FILTERS)),
            grad_pooled.astype(grad_filters.dtype),
        )
    return Weights(
        grad_filters,
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        error @ mean,
        error.sum(),
    )


def _init_weights(rng: np.random.Generator) -> Weights:
    return Weights(
        rng.normal(0, 0.05, (FILTER_WIDTH, _NUM_SYMBOLS, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )


def _train(sample: LabelledSample, steps: int, rng: np.random.Generator) -> Weights:
    """Train with Adam on class-balanced batches, sampling a few random chunks per document."""
    weights = _init_weights(rng)
    negatives, positives = (np.flatnonzero(sample.labels == label) for label in (0, 1))
    if not len(negatives) or not len(positives):
        return weights._replace(
            output_bias=np.array([-10.0 if len(negatives) else 10.0])
        )
    symbols, n_cells = _encode_texts(Texts.of(sample.texts))
    chunks = _extract_windows(symbols, 2 * CELL_BYTES)
    chunk_offsets = lengths_to_offsets(n_cells)
    moments = [np.zeros((2, *param.shape)) for param in weights]
    for step in range(1, steps + 1):
        batch = np.append(
            *(
                rng.choice(rows, _DOCUMENTS_PER_STEP // 2)
                for rows in (negatives, positives)
            )
        )
        doc_indices = np.repeat(batch, _CHUNKS_PER_DOCUMENT)
        chunk_indices = chunk_offsets[doc_indices] + rng.integers(
            n_cells[doc_indices] - 1
        )
        gradients = _compute_gradients(
            weights, chunks[chunk_indices], sample.labels[batch]
        )
        lr = 0.01 * min(1, 2 * (1 - step / steps) + 0.05)
        for param, gradient, (mean, mean_sq) in zip(weights, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6)
            )
    return weights
