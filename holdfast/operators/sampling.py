"""Exact-size splits, samples and folds that do not depend on row order or partitioning.

Each subscriber gets a *sampling key* from the MD5 hash of a seed, a salt and the subscriber key.
Sorting by it gives a deterministic pseudorandom order, and different salts give independent
orders. Subscriber keys must be unique.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.subscriber import has_valid_label
from holdfast.operators.ordering import running_totals
from holdfast.schema import KEY, LABEL, SPLIT, TEST, TRAIN, VALIDATION

SEED = 10
THREE_WAY_SEED = 30
VALIDATION_SHARE = 0.2
THREE_WAY_SHARES = (0.75, 0.15, 0.1)
NEGATIVE_SAMPLE_FRACTION = 0.3
FOLDS = 5

_PREFIX_DIGITS = 3


def sampling_key(salt: str, seed: int) -> Column:
    """Build a hash-based sort key, appending the subscriber key to resolve hash collisions."""
    return F.concat(F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.col(KEY))), F.col(KEY))


class ExactSampler:
    """Selects the rows with the lowest sampling keys without sorting or shuffling them.

    Sampling keys are counted by their first three hex digits, giving at most 4,096 counts. Only
    the prefix containing the sample boundary is recounted by its next digits, until the boundary
    falls between two prefixes. Ten billion subscribers take about four scans of the key column.
    """

    def __init__(self, rows: DataFrame, salt: str, seed: int):
        self._ticket = sampling_key(salt, seed)
        self._rows = rows
        self._top_counts = self._counts_within("")
        self.size = sum(count for _, count in self._top_counts)

    def first(self, n: int) -> Column:
        """Return a filter condition matching exactly the ``n`` lowest sampling keys."""
        if n >= self.size:
            return F.lit(True)
        prefix, n = _find_boundary_prefix(self._top_counts, n)
        while n:
            longer_prefix, n = _find_boundary_prefix(self._counts_within(prefix), n)
            if longer_prefix == prefix:
                raise ValueError(
                    f"cannot draw an exact share: a {KEY} occurs more than once"
                )
            prefix = longer_prefix
        return self._ticket < prefix

    def _counts_within(self, prefix: str) -> list[tuple[str, int]]:
        rows = self._rows.filter(
            self._ticket.startswith(prefix) if prefix else F.isnotnull(KEY)
        )
        longer_prefix = self._ticket.substr(1, len(prefix) + _PREFIX_DIGITS)
        return sorted(rows.groupBy(longer_prefix).count().collect())


def _find_boundary_prefix(counts: Sequence[tuple[str, int]], n: int) -> tuple[str, int]:
    """Return the prefix of the first excluded key and the number of keys to take from it."""
    for prefix, count in counts:
        if n < count:
            return prefix, n
        n -= count
    raise RuntimeError("the rows changed while a share of them was being drawn")


def _to_exact_fraction(fraction: float) -> Fraction:
    """Validate and convert to an exact ``Fraction``; as a float, 0.07 * 100 would round up to 8."""
    if isinstance(fraction, bool) or not isinstance(fraction, Real):
        raise TypeError(f"a share must be a number, not {fraction!r}")
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not {fraction}")
    return Fraction(str(fraction))


def holdout(
    rows: DataFrame, fraction: float = VALIDATION_SHARE, seed: int = SEED
) -> Column:
    """Build a split column: 'validation' for ``fraction`` of the rows, rounded up, else 'train'."""
    exact_fraction = _to_exact_fraction(fraction)
    sampler = ExactSampler(rows, "holdout", seed)
    return F.when(
        sampler.first(math.ceil(exact_fraction * sampler.size)), VALIDATION
    ).otherwise(TRAIN)


def split_train_validation(
    rows: DataFrame, fraction: float = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Keep rows with a valid label and assign their split with ``holdout``."""
    labelled = rows.filter(has_valid_label())
    return labelled.withColumn(SPLIT, holdout(labelled, fraction, seed))


def split_train_validation_test(
    rows: DataFrame,
    fractions: Sequence[float] = THREE_WAY_SHARES,
    seed: int = THREE_WAY_SEED,
) -> DataFrame:
    """Add a train/validation/test split. Both boundaries round down, so test gets the remainder."""
    if not isinstance(fractions, (list, tuple)):
        raise TypeError(f"shares must be a list of numbers, not {fractions!r}")
    exact_fractions = [_to_exact_fraction(fraction) for fraction in fractions]
    if len(fractions) != 3 or not math.isclose(sum(fractions), 1):
        raise ValueError(f"need three shares that add up to 1, not {fractions}")
    train_fraction, val_fraction, _ = exact_fractions
    sampler = ExactSampler(rows, "split", seed)
    return rows.withColumn(
        SPLIT,
        F.when(sampler.first(math.floor(train_fraction * sampler.size)), TRAIN)
        .when(
            sampler.first(math.floor((train_fraction + val_fraction) * sampler.size)),
            VALIDATION,
        )
        .otherwise(TEST),
    )


def downsampling_condition(
    rows: DataFrame, fraction: float = NEGATIVE_SAMPLE_FRACTION, seed: int = SEED
) -> Column:
    """Return a condition matching all churners and ``fraction`` of non-churners, rounded down."""
    exact_fraction = _to_exact_fraction(fraction)
    is_negative = F.col(LABEL) == 0
    sampler = ExactSampler(rows.filter(is_negative), "downsample", seed)
    return (F.col(LABEL) == 1) | (
        is_negative & sampler.first(math.floor(exact_fraction * sampler.size))
    )


def downsample_bernoulli(
    rows: DataFrame, fraction: float = NEGATIVE_SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Keep all churners, and each non-churner with probability ``fraction``, in a single filter.

    Selection uses the subscriber's own sampling key, so it is independent of other rows.
    """
    hex_digits = 12
    hash_value = F.conv(
        sampling_key("downsample", seed).substr(1, hex_digits), 16, 10
    ).cast("bigint")
    is_sampled = hash_value < math.floor(_to_exact_fraction(fraction) * 16**hex_digits)
    return rows.filter((F.col(LABEL) == 1) | ((F.col(LABEL) == 0) & is_sampled))


def assign_folds(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a stratified ``fold`` column, assigned round-robin per class in sampling key order."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    sort_key = sampling_key("folds", seed)
    keyed = rows.filter(has_valid_label()).withColumns(
        {
            "ticket": sort_key,
            "prefix": sort_key.substr(1, _PREFIX_DIGITS),
            "one": F.lit(1),
        }
    )
    ranked = running_totals(keyed, [LABEL], "prefix", "ticket", "one")
    return ranked.select(
        *rows.columns, (F.col("before") % folds).cast("int").alias("fold")
    )
