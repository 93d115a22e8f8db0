"""Score document toxicity with gradient-boosted trees over a few dozen dense features.

The features are the densities of predefined and learned abusive words, how often those occur near
a second-person pronoun, and the rates of uppercase letters, punctuation and obfuscated spellings.

A lexicon leaks the labels of the texts it was fitted on. The trees are therefore trained on
out-of-fold features: each text uses a lexicon fitted on the other folds, mimicking unseen data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import mix64, reduce_segments
from holdfast.llm.calibrated_trees import CalibratedTrees, fit_calibrated_trees
from holdfast.llm.columns import make_block_udf, iter_text_blocks, with_struct_fields
from holdfast.llm.labelled import LabelledSample, collect_sample, get_binary_labels
from holdfast.llm.lexicons import (
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    learn_lexicons,
    find_listed_words,
    normalize_words,
)
from holdfast.llm.texts import Texts, byte_class, ngram_hashes

FLAG_THRESHOLD = 0.5
FOLDS = 5
NEARBY_WORDS = 5
EVIDENCE_LEVELS = (3, 5, 8, 16)

_UPPERCASE = byte_class(rb"[A-Z]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_EMPHASIS_MARK = byte_class(rb"[!?]")
_LEETSPEAK_CHAR = byte_class(rb"[0-9@$!*#]")


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Predicts ``constant`` without ``trees``, which need both classes."""

    lexicon: Lexicon | None = None
    trees: CalibratedTrees | None = None
    constant: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.trees is None:
            return np.full(len(texts), self.constant)
        return self.trees.probabilities(_build_feature_matrix(texts, self.lexicon))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6_000,
    max_bytes: int = 16 * 2**20,
    rounds: int = 80,
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on at most ``max_rows`` documents and ``max_bytes`` of text.

    Null labels and texts are excluded from training. Every text scores 0 if there are no toxic
    examples, and 1 if all examples are toxic.
    """
    sample = collect_sample(
        documents, get_binary_labels(documents, labels, "toxic"), max_rows, max_bytes
    )
    if len(set(sample.labels)) < 2:
        return ToxicityModel(constant=float(sample.labels.any()))
    sample = _deduplicate_sample(sample)
    texts, is_toxic = sample.texts, sample.labels
    folds = np.argsort(np.argsort(is_toxic, kind="stable")) % FOLDS
    blocks = (normalize_words(texts[block]) for block in iter_text_blocks(texts))
    train_masks = [folds >= 0, *(folds != fold for fold in np.unique(folds))]
    lexicon, *oof_lexicons = learn_lexicons(blocks, is_toxic, train_masks)
    oof_features = [
        _build_feature_matrix(texts.filter(folds == i), lex)
        for i, lex in enumerate(oof_lexicons)
    ]
    order = np.argsort(folds, kind="stable")
    features = np.concatenate(oof_features)
    weights = sample.weights[order]
    trees = fit_calibrated_trees(
        features, is_toxic[order], weights, folds[order], rounds
    )
    return ToxicityModel(lexicon, trees)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 when ``score >= threshold``.

    Each row is scored independently on its full text alone, so duplicates get the same score.
    A null text is treated as an empty one, whose features are all 0.
    Empty input returns an empty result, and existing columns with these names are overwritten.
    """
    score_udf = make_block_udf(
        lambda texts: {"score": model.scores(texts)}, "score double"
    )
    scored_df = with_struct_fields(documents, score_udf("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def word_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute lexicon features for each text. Densities are normalized by word count."""
    words = normalize_words(texts)

    def count(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, words.offsets))

    def density(positions: np.ndarray) -> np.ndarray:
        return count(positions) / np.maximum(words.counts, 1)

    insults = find_listed_words(words, INSULTS)
    pronouns = find_listed_words(words, SECOND_PERSON)
    word_weights, stem_weights = lexicon.weigh(words)
    evidence = np.maximum(word_weights, stem_weights)
    evidence[insults] = EVIDENCE_LEVELS[-1]
    features = {
        "words": words.counts,
        "insults": density(insults),
        "pronouns": density(pronouns),
    }
    for level in EVIDENCE_LEVELS:
        abusive = np.flatnonzero(evidence >= level)
        features[f"abuse_count_{level}"] = count(abusive)
        features[f"abuse_{level}"] = density(abusive)
        features[f"whole_words_{level}"] = density(
            np.flatnonzero(word_weights >= level)
        )

    abusive = np.flatnonzero(evidence >= EVIDENCE_LEVELS[-2])
    text_indices = words.owner[abusive]
    starts = np.maximum(abusive - NEARBY_WORDS, words.offsets[text_indices])
    stops = np.minimum(abusive + NEARBY_WORDS + 1, words.offsets[text_indices + 1])
    near_pronoun = np.searchsorted(pronouns, stops) > np.searchsorted(pronouns, starts)
    return features | {"aimed_abuse": density(abusive[near_pronoun])}


def style_features(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-byte rates of uppercase, punctuation, leetspeak and repeated letters."""
    texts = Texts.of(strings)
    values = texts.values
    is_letter = texts.matching(_LETTER)

    def rate(mask: np.ndarray, width: int = 1) -> np.ndarray:
        """Return the per-byte rate of ``width``-byte matches that fit within a single text."""
        matches = np.flatnonzero(mask)
        starts = texts.offsets[:-1]
        stops = np.maximum(texts.offsets[1:] - width + 1, starts)
        counts = np.searchsorted(matches, stops) - np.searchsorted(matches, starts)
        return counts / np.maximum(np.diff(texts.offsets), 1)

    is_repeated = (values[:-2] == values[1:-1]) & (values[:-2] == values[2:])
    return {
        "capitals": rate(texts.matching(_UPPERCASE)),
        "punctuation": rate(texts.matching(_PUNCTUATION)),
        "outcries": rate(texts.matching(_EMPHASIS_MARK)),
        "disguised": rate(
            is_letter[:-2] & texts.matching(_LEETSPEAK_CHAR)[1:-1] & is_letter[2:], 3
        ),
        "stretched": rate(is_letter[:-2] & is_repeated, 3),
    }


def _build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    blocks = (texts[block] for block in iter_text_blocks(texts))
    features = (
        word_features(block, lexicon) | style_features(block) for block in blocks
    )
    return np.concatenate(
        [np.column_stack(list(columns.values())) for columns in features]
    )


def _deduplicate_sample(sample: LabelledSample) -> LabelledSample:
    """Drop near-duplicate texts, keyed by label and the MinHash of their word trigrams.

    Many copies of one toxic text would otherwise put all its rare words into the lexicon.
    """
    min_hashes = []
    for block in iter_text_blocks(sample.texts):
        words = normalize_words(sample.texts[block])
        padded = np.append(words.hashes, np.zeros(2, dtype=np.uint64))
        is_full_trigram = np.arange(len(words)) + 3 <= words.offsets[words.owner + 1]
        trigram_hashes = np.where(
            is_full_trigram, ngram_hashes(padded, 3), words.hashes
        )
        min_hashes.append(reduce_segments(np.minimum, trigram_hashes, words.offsets))
    dedup_keys = np.concatenate(min_hashes) ^ mix64(sample.labels)
    indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
    return LabelledSample(
        sample.texts.take(indices), sample.labels[indices], sample.weights[indices]
    )
