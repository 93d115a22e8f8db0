"""Brute-force reference implementations of the distributed computations, on lists and arrays."""

import hashlib

import numpy as np


def sort_by_hash(keys, prefix):
    return sorted(
        keys, key=lambda key: (hashlib.md5(f"{prefix}:{key}".encode()).hexdigest(), key)
    )


def assign_stratified_folds(labels_by_key, num_folds=5):
    keys_by_class = [
        [key for key, label in labels_by_key.items() if label == class_label]
        for class_label in (0, 1)
    ]
    sorted_keys_by_class = [sort_by_hash(keys, "10:folds") for keys in keys_by_class]
    return {
        key: i % num_folds
        for sorted_keys in sorted_keys_by_class
        for i, key in enumerate(sorted_keys)
    }


def roc_auc(labels, probabilities):
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    pairwise_diffs = np.subtract.outer(
        probabilities[labels == 1], probabilities[labels == 0]
    )
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def f1_score(labels, probabilities):
    y_true = np.asarray(labels) == 1
    y_pred = np.asarray(probabilities) > 0.5
    return float(2 * (y_true & y_pred).sum() / max(y_true.sum() + y_pred.sum(), 1))


def log_loss(labels, probabilities):
    true_class_probabilities = np.where(
        np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
    )
    return float(-np.log(np.clip(true_class_probabilities, 1e-15, 1 - 1e-15)).mean())


def logistic_probabilities(x, weights):
    return 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))


def fit_logistic_regression(x, labels, penalty="l2", c=1.0, steps=30_000):
    """Fit by proximal gradient descent with momentum and return the weights, intercept last."""
    design_matrix = np.column_stack([x, np.ones(len(x))])
    step_size = 1 / (c * np.linalg.norm(design_matrix, 2) ** 2 / 4)
    weights = previous_weights = np.zeros(design_matrix.shape[1])
    for _ in range(steps):
        lookahead = weights + 0.95 * (weights - previous_weights)
        new_weights = lookahead - step_size * c * design_matrix.T @ (
            logistic_probabilities(x, lookahead) - labels
        )
        if penalty == "l2":
            new_weights[:-1] /= 1 + step_size
        else:
            new_weights[:-1] -= np.clip(new_weights[:-1], -step_size, step_size)
        previous_weights, weights = weights, new_weights
    return weights
