"""Quality, toxicity and language classifier tests: held-out accuracy, edge cases and internals."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.llm import quality, queries
from holdfast.llm.calibrated_trees import fit_boosted_trees, fit_isotonic
from holdfast.llm.labelled import collect_sample, in_fold
from holdfast.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from holdfast.llm.lexicons import Lexicon
from holdfast.llm.quality import drop_poor_quality, fit_quality_model, score_quality
from holdfast.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    style_features,
    word_features,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
EMPTY_LEXICON = Lexicon(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.float32))
NORDIC_SYLLABLES = ("skr", "øy", "fjä", "gh", "ull")


@pytest.fixture(scope="module")
def labelled(spark):
    """Build labelled synthetic documents: a third repeat words, a quarter have an invented slur."""
    rows, labels = [], []
    for doc_id in range(240):
        language = "nn" if doc_id % 2 else "ss"
        text = (
            generate_text(doc_id, 40, NORDIC_SYLLABLES)
            if language == "nn"
            else generate_text(doc_id, 40)
        )
        if doc_id % 3 == 0:
            text = " ".join(f"{word} {word} {word} {word}" for word in text.split())
        if doc_id % 8 < 2:
            text = f"grolp {text} grolp"
        rows.append((doc_id, text, language))
        labels.append((doc_id, int(doc_id % 3 > 0), int(doc_id % 8 < 2)))
    rows += [(300, None, "nn"), (301, "ka lo", None), (None, "ka lo", "ss")]
    labels += [(300, 1, 0), (301, None, None), (None, 0, 1), (999, 0, 1)]
    return table(spark, rows, DOCUMENT_SCHEMA), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def quality_model(labelled):
    return fit_quality_model(*labelled, steps=150)


@pytest.fixture(scope="module")
def toxicity_model(labelled):
    return fit_toxicity_model(*labelled)


@pytest.fixture(scope="module")
def language_model(labelled):
    return fit_language_model(labelled[0], steps=2_000)


def held_out_match_rate(df, condition):
    return df.filter("held_out").agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_quality_accuracy_on_held_out_documents(spark, small_dir):
    scores = queries.quality_scores(spark, small_dir)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    eval_df = scores.join(queries.read_table(spark, small_dir, "labels"), "doc_id")
    assert held_out_match_rate(eval_df, "predicted = quality") >= 0.97


def test_toxicity_accuracy_on_held_out_documents(spark, small_dir):
    scores = queries.toxicity_scores(spark, small_dir)
    eval_df = scores.join(queries.read_table(spark, small_dir, "labels"), "doc_id")
    assert held_out_match_rate(eval_df, "predicted = toxic") >= 0.95


def test_toxicity_recall_and_specificity(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir)
    eval_df = scores.join(queries.read_table(spark, medium_dir, "labels"), "doc_id")
    assert held_out_match_rate(eval_df.filter("toxic = 1"), "predicted = 1") >= 0.9
    assert held_out_match_rate(eval_df.filter("toxic = 0"), "predicted = 0") >= 0.99


def test_language_accuracy_on_held_out_documents(spark, small_dir):
    predictions = queries.document_languages(spark, small_dir)
    eval_df = predictions.join(
        queries.read_table(spark, small_dir, "documents"), "doc_id"
    )
    assert held_out_match_rate(eval_df, "lang_pred = lang and accepted") >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    queries.read_table(spark, tiny_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = queries.read_table(spark, tiny_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        queries.toxicity_scores(spark, str(d)).collect() for d in (tiny_dir, tmp_path)
    )
    assert sorted(before) == sorted(after)


def test_sample_respects_size_limits_and_balances_classes(spark):
    documents = table(
        spark, [(n, "x" * 100) for n in range(1_000)] + [(1_000, "y" * 50_000)]
    )
    labels = documents.selectExpr("doc_id", "int(doc_id >= 900) as label")
    sample = collect_sample(documents, labels, max_rows=120, max_bytes=10**6)
    assert len(sample.texts) == 120 and 40 < sample.labels.sum() < 80
    assert sample.weights.sum() == pytest.approx(1_001)
    byte_limited_sample = collect_sample(
        documents, labels, max_rows=2_000, max_bytes=10_000
    )
    assert (
        5_000
        < sum(len(text) for text in byte_limited_sample.texts.to_pylist())
        <= 10_000
    )


@pytest.mark.parametrize(
    "apply, model",
    [
        (score_quality, "quality_model"),
        (score_toxicity, "toxicity_model"),
        (identify_language, "language_model"),
    ],
)
def test_scores_every_edge_case_row(spark, request, apply, model):
    model = request.getfixturevalue(model)
    rows = apply(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS), "score", "label"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.label == row["a.b"] == "own" for row in rows)
    null_score, empty_score, original_score, duplicate_score = (
        row.score for row in rows if row.doc_id in (1, 2, 7)
    )
    assert null_score == pytest.approx(empty_score) and original_score == pytest.approx(
        duplicate_score
    )
    assert apply(table(spark, []), model).collect() == []


def test_models_trained_on_empty_data_return_defaults(spark):
    documents = table(spark, [], DOCUMENT_SCHEMA)
    labels = table(spark, [], LABEL_SCHEMA)
    texts = pa.array(["some text", None])
    assert (fit_quality_model(documents, labels).scores(texts) > 0.99).all()
    assert (fit_toxicity_model(documents, labels).scores(texts) == 0).all()
    assert (
        fit_language_model(documents).predict(texts, 0.5)["lang_pred"].tolist()
        == ["und"] * 2
    )


def test_quality_score_uses_full_text_and_is_batch_independent(quality_model):
    good_text = generate_text(900, 60)
    poor_text = "lomi lomi lomi lomi sasa sasa sasa sasa " * 150
    texts = [
        good_text,
        f"{good_text} {poor_text}",
        f"{poor_text[:80]} {generate_text(901, 2_000)}",
    ]
    batch_scores = quality_model.scores(pa.array(texts))
    assert (batch_scores >= 0.7).tolist() == [True, False, True]
    assert batch_scores == pytest.approx(
        [quality_model.scores(pa.array([t]))[0] for t in texts]
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in quality._init_weights(rng)]
    weights = quality.Weights(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = pa.array([generate_text(1, 8), generate_text(2, 9)])
    labels = np.array([0, 1])
    symbols, _ = quality._encode_texts(quality.Texts.of(texts))
    chunks = quality._extract_windows(symbols, 2 * quality.CELL_BYTES)[::2]

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - quality.QualityModel(weights).scores(texts))
        ).mean()

    for param, gradient in zip(
        weights, quality._compute_gradients(weights, chunks, labels)
    ):
        perturbation = rng.normal(0, 1e-7, param.shape)
        baseline_loss = compute_loss()
        param += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_filters_preserve_conflicting_input_columns(
    spark, quality_model, language_model
):
    rows = [(1, generate_text(5, 50)), (2, "lomi " * 80), (3, "12345")]
    documents = with_conflicting_columns(
        table(spark, rows), "score", "predicted", "accepted", "rest"
    )
    assert drop_poor_quality(
        documents.limit(2), quality_model
    ).collect() == documents.take(1)
    assert drop_unidentified(documents, language_model).collect() == documents.take(2)


def test_rejects_unknown_languages_and_non_alphabetic_text(language_model):
    texts = [generate_text(700, 9, NORDIC_SYLLABLES), generate_text(701, 9).upper()]
    texts += ["это совсем другой язык", "1 + 2", None]
    predictions = language_model.predict(pa.array(texts), 0.5)
    assert predictions["accepted"].tolist() == [True, True, False, False, False]
    assert predictions["lang_pred"][[0, 1, 3, 4]].tolist() == ["nn", "ss", "und", "und"]
    assert predictions["lang_pred"][2] in ("nn", "ss")


def test_language_prediction_uses_full_text(language_model):
    text = f"{generate_text(1, 1_000)} {generate_text(2, 9_000, NORDIC_SYLLABLES)}"
    assert language_model.predict(pa.array([text]), 0.5)["lang_pred"].tolist() == ["nn"]


def test_learns_abusive_words_from_labels(toxicity_model):
    clean_text = generate_text(800, 40)
    scores = toxicity_model.scores(pa.array([clean_text, f"{clean_text} GROLP gr0lp!"]))
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_toxicity_features_match_expected_values():
    # The insults are synthetic test data.
    texts = pa.array(["YOU are an 1d!ot", "you", "idiot a b c d e f you", "nooo", None])
    words = word_features(texts, EMPTY_LEXICON)
    style = style_features(texts)
    assert words["insults"].tolist() == [1 / 4, 0, 1 / 8, 0, 0]
    assert words["pronouns"].tolist() == [1 / 4, 1, 1 / 8, 0, 0]
    assert words["aimed_abuse"].tolist() == [1 / 4, 0, 0, 0, 0]
    assert style["capitals"].tolist() == [3 / 16, 0, 0, 0, 0]
    assert (
        style["disguised"].tolist()
        == style["outcries"].tolist()
        == [1 / 16, 0, 0, 0, 0]
    )
    assert style["stretched"].tolist() == [0, 0, 0, 1 / 4, 0]


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).random((1_200, 4))
    labels = ((features[:, 0] > 0.4) ^ (features[:, 1] > 0.6)).astype(int)
    margins = fit_boosted_trees(features[:900], labels[:900], rounds=80).margins(
        features[900:]
    )
    assert ((margins > 0) == labels[900:]).mean() > 0.95


def test_isotonic_regression_pools_adjacent_violators_and_ties():
    x = np.array([1, 2, 3, 4, 4, 5.0])
    y = np.array([0, 1, 0, 1, 0, 1])
    knots, fitted_values = fit_isotonic(x, y, weights=np.array([1, 1, 3, 1, 1, 1.0]))
    assert knots.tolist() == [1, 2, 3, 4, 5] and fitted_values.tolist() == [
        0,
        0.25,
        0.25,
        0.5,
        1,
    ]
