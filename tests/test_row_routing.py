import numpy as np

from flowlens.functions.gini import NUM_BINS
from flowlens.operators.deep_trees import _TaskLocalRows


def test_bitmaps_route_sampled_rows_from_all_blocks_to_large_and_small_nodes():
    rng = np.random.default_rng(0)
    block_sizes = enumerate([3001, 1, 2500])
    local_rows = _TaskLocalRows(
        [
            (
                block_id,
                np.zeros(n, int),
                rng.integers(NUM_BINS, size=(3, n), dtype=np.uint8),
            )
            for block_id, n in block_sizes
        ]
    )
    sample_counts, (first_bins, second_bins, _) = (
        local_rows.sample(seed=1, tree=0),
        local_rows.bins,
    )
    expected_masks = {
        4: (first_bins <= 30) & (second_bins <= 20),
        5: (first_bins <= 30) & (second_bins > 20),
        6: first_bins > 30,
    }

    rows_by_node = dict(
        local_rows.at(
            [4, 5, 6, 7], {1: (0, 30), 2: (1, 20), 3: (2, NUM_BINS - 1)}, sample_counts
        )
    )
    np.testing.assert_equal(
        rows_by_node,
        {
            path: np.flatnonzero(mask & (sample_counts > 0))
            for path, mask in expected_masks.items()
        },
    )
    for row_indices in rows_by_node.values():
        np.testing.assert_equal(
            local_rows.all_bins(row_indices), local_rows.bins[:, row_indices]
        )
