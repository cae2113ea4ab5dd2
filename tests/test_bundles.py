"""Compare aggregates over bundled predictors with aggregates computed per predictor."""

import numpy as np
import pytest

from cohortcast.learning.blocks import (
    Branch,
    bundle_predictors,
    compute_residuals,
    compute_label_histograms,
)

SIZES = [2, 3, 5, 4, 70_000, 2, 40, 3]
N_ROWS = 5_000


def make_random_codes():
    rng = np.random.default_rng(1)
    codes = [
        rng.integers(0, size, N_ROWS).astype(np.min_scalar_type(size)) for size in SIZES
    ]
    return codes, rng.normal(size=N_ROWS), rng.poisson(1.0, N_ROWS)


def test_bundled_histograms_match_per_predictor_sums_in_fewer_passes():
    codes, labels, weights = make_random_codes()
    bundles = bundle_predictors(codes)
    low_branch = Branch(None, 2, (np.arange(5) < 2).tobytes())
    row_masks = {
        None: True,
        low_branch: codes[2] < 2,
        Branch(low_branch, 2, (np.arange(5) > 2).tobytes()): False,
    }
    assert len(bundles) == 3
    for mask, histogram in zip(
        row_masks.values(),
        compute_label_histograms(bundles, SIZES, labels, weights, row_masks),
        strict=True,
    ):
        for power in range(3):
            sums = [
                np.bincount(column, mask * weights * labels**power, size)
                for column, size in zip(codes, SIZES)
            ]
            np.testing.assert_allclose(
                histogram[power], np.concatenate(sums), rtol=0, atol=1e-9
            )


@pytest.mark.parametrize("n_leaves", [1, 4, 30])
def test_residual_is_label_minus_leaf_value(n_leaves):
    codes, labels, _ = make_random_codes()
    leaves, parent = [], None
    for code in range(n_leaves - 1):
        leaves.append(
            (Branch(parent, 6, (np.arange(40) == code).tobytes()), float(code))
        )
        parent = Branch(parent, 6, (np.arange(40) != code).tobytes())
    residuals = compute_residuals(
        labels, bundle_predictors(codes), [[*leaves, (parent, n_leaves - 1.0)]]
    )
    assert np.array_equal(residuals, labels - np.minimum(codes[6], n_leaves - 1))
