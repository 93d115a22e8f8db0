import math
from collections import Counter

import pytest

from holdfast.operators import sampling
from holdfast.plans.sampling import approx_downsample
from holdfast.plans.shared_sql import LABELS
from tests import brute_force
from tests.support import run_sql


def make_cohort(spark, n_retained, n_churned=0, partitions=3):
    rows = [(f"key-{i}", int(i >= n_retained)) for i in range(n_retained + n_churned)]
    return spark.createDataFrame(rows, "msno string, is_churn int").repartition(
        partitions
    )


def count_by_split(df):
    return Counter(row.split for row in df.collect())


def test_exact_sampler_selects_rows_with_lowest_hashes(spark):
    df = make_cohort(spark, 20_000).cache()
    sorted_keys = brute_force.sort_by_hash(
        [row.msno for row in df.collect()], "3:purpose"
    )
    sampler = sampling.ExactSampler(df, "purpose", 3)
    for sample_size in (0, 1, 2, 7_777, 19_999, 20_000):
        sample = df.filter(sampler.first(sample_size)).collect()
        assert {row.msno for row in sample} == set(sorted_keys[:sample_size])
    df.unpersist()


def test_exact_sampler_rejects_duplicate_key_at_cutoff(spark):
    sampler = sampling.ExactSampler(
        spark.createDataFrame([("a",), ("a",)], "msno string"), "purpose", 1
    )
    with pytest.raises(ValueError, match="more than once"):
        sampler.first(1)


@pytest.mark.parametrize(
    ("size", "share", "held_out"), [(11, 0.2, 3), (100, 0.07, 7), (1, 0.2, 1)]
)
def test_validation_size_rounds_up_without_float_error(spark, size, share, held_out):
    sizes = count_by_split(
        sampling.split_train_validation(make_cohort(spark, size), share)
    )
    assert (sizes["validation"], sizes["train"]) == (held_out, size - held_out)


def test_three_way_split_rounds_both_boundaries_down(spark):
    sizes = count_by_split(sampling.split_train_validation_test(make_cohort(spark, 11)))
    assert sizes == {"train": 8, "validation": 1, "test": 2}


@pytest.mark.parametrize(
    ("shares", "error"),
    [
        ("0.75,0.15,0.1", TypeError),
        (0.75, TypeError),
        (["0.75", 0.15, 0.1], TypeError),
        ([0.8, 0.2], ValueError),
        ([0.8, 0.3, 0.1], ValueError),
        ([1.2, -0.3, 0.1], ValueError),
    ],
)
def test_invalid_split_fractions_are_rejected(spark, shares, error):
    with pytest.raises(error):
        sampling.split_train_validation_test(make_cohort(spark, 3), shares)


def test_downsampling_keeps_all_churners_and_is_independent_of_partitioning(spark):
    samples = []
    for partitions in (1, 7):
        df = make_cohort(spark, 19, 4, partitions)
        samples.append(set(df.filter(sampling.downsampling_condition(df)).collect()))
    assert samples[0] == samples[1]
    assert Counter(row.is_churn for row in samples[0]) == {0: 5, 1: 4}


def test_folds_are_assigned_round_robin_within_each_class(spark):
    df = make_cohort(spark, 9_000, 3)
    actual = {row.msno: row.fold for row in sampling.assign_folds(df).collect()}
    assert actual == brute_force.assign_stratified_folds(dict(df.collect()))


def test_bernoulli_downsampling_approximates_fraction_and_samples_rows_independently(
    spark,
):
    sample = set(sampling.downsample_bernoulli(make_cohort(spark, 4_000)).collect())
    subsample = set(
        sampling.downsample_bernoulli(make_cohort(spark, 1_000, partitions=5)).collect()
    )
    assert abs(len(sample) - 1_200) <= 2 * math.sqrt(4_000)
    assert subsample == sample & set(make_cohort(spark, 1_000).collect())


def test_approx_downsample_keeps_churners_and_drops_invalid_labels(spark, awkward_dir):
    _, labels = run_sql(awkward_dir, f"FROM {LABELS}")
    sample_counts = Counter(map(tuple, approx_downsample(spark, awkward_dir).collect()))
    assert {row for row in labels if row[1] == 1} < set(sample_counts)
    assert set(sample_counts) < {row for row in labels if row[1] in (0, 1)}
    assert set(sample_counts.values()) == {1}
