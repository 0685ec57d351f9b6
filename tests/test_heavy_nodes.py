import numpy as np
import pytest

from flowlens.functions import gini
from flowlens.functions.gini import NUM_BINS, SplitConfig


def make_branch_rows(
    num_rows: int, num_features: int, num_classes: int, noise: float
) -> tuple:
    """Generate synthetic rows for two branches. A `noise` fraction gets random classes; the rest get class 0."""
    rng = np.random.default_rng(0)
    gt = (
        rng.integers(num_classes, size=num_rows) * (rng.random(num_rows) < noise)
    ).astype(np.uint8)
    bins = rng.integers(NUM_BINS, size=(num_features, num_rows), dtype=np.uint8)
    return (
        rng.integers(2, 4, size=num_rows),
        gt,
        rng.integers(1, 4, size=num_rows, dtype=np.uint8),
        bins,
    )


@pytest.mark.parametrize(
    "features, classes, noise", [(1, 2, 0.01), (9, 3, 1), (32, 20, 0.05), (32, 70, 1)]
)
def test_large_node_optimization_produces_identical_splits(
    monkeypatch, features, classes, noise
):
    config = SplitConfig(1, features, classes, max_depth=7, min_leaf=0)
    rows = make_branch_rows(40_000, features, classes, noise)
    nodes = config.finish(0, *rows)
    monkeypatch.setattr(gini, "_COUNTED_ALONE", np.inf)
    np.testing.assert_equal(tuple(nodes), tuple(config.finish(0, *rows)))


def test_large_node_builds_six_feature_histograms_in_fewer_than_four_passes(
    monkeypatch,
):
    rows = make_branch_rows(50_000, 32, 3, 0.01)
    input_sizes = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, *args: input_sizes.append(len(indices))
        or original_bincount(indices, *args),
    )
    num_levels = 3
    nodes = SplitConfig(1, 32, 3, max_depth=1 + num_levels, min_leaf=0).finish(0, *rows)
    assert (
        nodes.path.max() >= 2 << num_levels
        and sum(input_sizes) < 4 * num_levels * 50_000
    )
