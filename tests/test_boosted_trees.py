"""Test histogram aggregation and row routing when training boosted trees on large inputs."""

import cProfile

import numpy as np
import pytest

from holdfast.learning import trees


@pytest.fixture
def grown():
    """Return 6,000 binned rows, their tree grower, and gradients and Hessians for two models."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, [2, 40, 7, 100, 5], (6_000, 5)).astype(float)
    binning = trees.Binning.fit(x, True)
    bins = binning.apply(x)
    grad_hess = rng.normal(size=(2, 6_000)) + 0.25j * rng.random((2, 6_000))
    return (
        bins,
        trees._TreeGrower(binning, bins, trees.BoostingParams(1, 5, 0.1, 1.0, 50)),
        grad_hess,
    )


def test_paired_feature_histograms_match_per_feature_histograms(grown):
    bins, grower, (grad_hess, _) = grown
    row_ids = np.arange(len(bins))
    histograms = grower._sums_by_pairs(3, row_ids % 3, row_ids, grad_hess)
    bin_masks = np.array(
        [column == value for column in bins.T for value in range(column.max() + 1)]
    )
    for node in range(3):
        expected = (
            np.array([grad_hess.real, grad_hess.imag, row_ids >= 0])
            * (row_ids % 3 == node)
            @ bin_masks.T
        )
        assert histograms[:, node, :-1] == pytest.approx(expected, rel=1e-11)
    assert not histograms[..., -1].any()


def test_tree_grower_assigns_leaves_to_unsampled_rows(grown):
    bins, grower, grad_hess = grown
    nodes, leaves = grower.trees(
        np.arange(len(bins)) % 3 != np.array([[0], [1]]), grad_hess
    )
    assert len(np.unique(leaves)) > 10
    assert (leaves == nodes.leaves(bins, np.arange(2))).all()


@pytest.mark.parametrize("min_leaf", [1, 50])
def test_bundling_low_cardinality_features_does_not_change_model(min_leaf, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.integers(0, [2, 2, 100, 3, 2, 40, 4, 5], (9_000, 8)).astype(float)
    labels = (x @ (1 / x.std(axis=0)) + rng.normal(0, 2, len(x)) > 11).astype(int)
    binning = trees.Binning.fit(x, True)
    params = trees.BoostingParams(3, 4, 0.3, 0.8, min_leaf)
    bins = binning.apply(x)
    train_masks = np.arange(len(x)) % 3 != np.array([[0], [1]])
    assert trees._TreeGrower(binning, bins, params).pairs.size == 2 * len(x)
    bundled = trees.grow_ensemble(binning, bins, labels, train_masks, params)
    monkeypatch.setattr(trees, "_PAIRING_ROWS", np.inf)
    unbundled = trees.grow_ensemble(binning, bins, labels, train_masks, params)
    for member in range(2):
        actual, expected = (
            model.probabilities(bins, member, [3]) for model in (bundled, unbundled)
        )
        assert actual == pytest.approx(expected, abs=1e-9)


def test_held_out_rows_are_scored_without_extra_tree_traversal(monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.integers(0, [40, 3, 100, 6], (1_001, 4)).astype(float)
    labels = (x[:, 0] / 40 + x[:, 3] % 2 + rng.normal(0, 0.5, len(x)) > 1).astype(int)
    binning = trees.Binning.fit(x, True)
    params = trees.BoostingParams(6, 12, 0.3, 0.8, 1)
    bins = binning.apply(x)
    train_masks = np.arange(len(x)) % 3 != np.array([[0], [2]])
    ensemble = trees.grow_ensemble(binning, bins, labels, train_masks, params)
    expected = [
        ensemble.probabilities(bins[~mask], i, [2, 6])
        for i, mask in enumerate(train_masks)
    ]
    monkeypatch.delattr(trees.Nodes, "leaves")
    actual = trees.predict_held_out(binning, bins, labels, train_masks, params, {2, 6})
    assert (np.array([actual[2], actual[6]]) == np.hstack(expected)).all()


def test_growing_wide_trees_makes_fewer_function_calls_than_nodes():
    rng = np.random.default_rng(7)
    x = rng.integers(0, 2, (40_000, 11)).astype(float)
    binning = trees.Binning.fit(x, False)
    sample_masks = np.ones((3, len(x)), dtype=bool)
    gradients = rng.normal(size=(3, 2**11))[:, (x @ 2 ** np.arange(11)).astype(int)]
    grower = trees._TreeGrower(
        binning, binning.apply(x), trees.BoostingParams(1, 11, 0.1, 1.0, 1)
    )
    with cProfile.Profile() as profiler:
        nodes, leaves = grower.trees(sample_masks, gradients + 0.25j)
    assert sum(entry.callcount for entry in profiler.getstats()) < len(nodes.value)
    assert (leaves == nodes.leaves(binning.apply(x), np.arange(3))).all()
