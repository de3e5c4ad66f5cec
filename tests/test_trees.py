"""The tree arithmetic against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.models.blocks import Block, TransientBlock
from panelcast.models.params import BoostingParams
from panelcast.models.quantiles import LogGrid, RadixSelect
from panelcast.models.trees import to_bins

LEVELS = {"point": None, "band": 0.2}


class CountingBlock(Block):
    """Counts the requests for sums, each of which is a job where the rows are spread out."""

    requests = 0

    def sums(self, nodes):
        self.requests += 1
        return super().sums(nodes)


@pytest.fixture
def block():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 8, (4, 600), dtype=np.uint8)
    signal = (bins[2] > 4) + 0.5 * (bins[0] > 1) + rng.normal(-0.8, 0.5, 600)
    return bins, np.array([signal, signal + 0.6])


@pytest.fixture
def steep():
    """Labels that triple from bin to bin, so that the best tree peels off one bin after another."""
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 16, (3, 2000), dtype=np.uint8)
    return bins, np.array(
        [3.0 ** bins[0] + rng.normal(0, 1, 2000), rng.normal(0, 1, 2000)]
    )


def make_counting_block(bins, residuals, **overrides):
    usual = {"max_bins": int(bins.max()) + 1, "feature_share": 1, "learning_rate": 1}
    return CountingBlock(
        bins, residuals.copy(), LEVELS, BoostingParams(**{**usual, **overrides})
    )


def grow_trees(bins, residuals, **overrides):
    return make_counting_block(bins, residuals, **overrides).boost(range(1))[0].values()


def gradients(residuals):
    return residuals[0], np.where(residuals[1] > 0, 0.2, -0.8)


def depth(tree):
    depths = [0]
    for leaf in tree.leaf:
        depths[leaf] += 1
        depths.append(depths[leaf])
    return max(depths)


def greedy_splits(bins, gradient, max_leaves):
    """Leaf, feature, cut and gain of each split, by trying all cuts of all leaves every time."""

    def fit(rows):
        return gradient[rows].sum() ** 2 / (rows.sum() + 0.5)

    leaves = [np.ones(len(gradient), bool)]
    splits = []
    while len(leaves) < max_leaves:
        tried = [
            (-np.float32(fit(left) + fit(rows & ~left) - fit(rows)), leaf, feature, cut)
            for leaf, rows in enumerate(leaves)
            for feature, column in enumerate(bins)
            for cut in range(column.max())
            if 20 <= (left := rows & (column <= cut)).sum() <= rows.sum() - 20
        ]
        gaining = [split for split in tried if -split[0] > 1e-9 * fit(leaves[split[1]])]
        if not gaining:
            return splits
        loss, leaf, feature, cut = min(gaining)
        splits.append((leaf, feature, cut, pytest.approx(-loss)))
        leaves.append(leaves[leaf] & (bins[feature] > cut))
        leaves[leaf] = leaves[leaf] & (bins[feature] <= cut)
    return splits


@pytest.mark.parametrize("max_leaves", [2, 9])
def test_every_split_is_the_best_of_all_candidates(block, max_leaves):
    for tree, gradient in zip(
        grow_trees(*block, max_leaves=max_leaves), gradients(block[1])
    ):
        assert list(zip(*tree[:4])) == greedy_splits(block[0], gradient, max_leaves)


def test_a_tree_of_31_leaves_grows_as_deep_as_its_gains_lead(steep):
    trees = list(grow_trees(*steep))
    for tree, gradient in zip(trees, gradients(steep[1])):
        assert list(zip(*tree[:4])) == greedy_splits(steep[0], gradient, 31)
        assert depth(tree) > 8
    assert len(trees[1].value) == 31


def test_looking_ahead_gives_the_same_trees_in_about_a_request_per_level(steep):
    stepwise, ahead = (make_counting_block(*steep, learning_rate=0.1) for _ in range(2))
    ahead.look_ahead = True
    boosted = ahead.boost(range(5))
    assert boosted == stepwise.boost(range(5))
    levels = sum(max(map(depth, trees.values())) + 1 for trees in boosted)
    assert ahead.requests <= levels < stepwise.requests


@pytest.mark.parametrize("count", [39, 40, 79, 150, 400])
def test_few_rows_give_the_best_splits_until_no_leaf_has_room_for_two(block, count):
    bins, residuals = (each[:, :count] for each in block)
    for tree, gradient in zip(grow_trees(bins, residuals), gradients(residuals)):
        assert list(zip(*tree[:4])) == greedy_splits(bins, gradient, 31)


def test_children_too_small_to_split_are_never_read(block):
    rows = make_counting_block(*(each[:, :59] for each in block))
    (trees,) = rows.boost(range(1))
    assert [len(tree.value) for tree in trees.values()] == [2, 2]
    assert rows.requests == 1


@pytest.mark.parametrize("shift", [-9, -1, 1, 9])
@pytest.mark.parametrize("path", [(), ((0, 2, True),), ((0, 7, False), (1, 15, True))])
def test_sums_equal_plain_counting_whichever_sign_is_rarer(steep, shift, path):
    bins, residuals = steep[0], steep[1] + shift
    inside = np.ones(bins.shape[1], bool)
    for feature, cut, above in path:
        inside &= (bins[feature] > cut) == above
    cells = ((bins[:, None] == np.arange(16)[:, None]) & inside).astype(float)
    point, band = make_counting_block(bins, residuals).sums(
        [(key, path) for key in LEVELS]
    )
    assert point == pytest.approx(np.array([cells.sum(axis=2), cells @ residuals[0]]))
    assert np.array_equal(band, [cells.sum(axis=2), cells @ (residuals[1] > 0)])


def test_leaves_respect_their_limits_and_hold_penalised_means(block):
    bins, residuals = block
    point, _ = trees = grow_trees(bins, residuals, max_leaves=6, min_leaf_rows=40)
    sizes = [np.bincount(tree.leaves(bins)) for tree in trees]
    assert [len(of_model) for of_model in sizes] == [6, 6]
    assert min(np.concatenate(sizes)) >= 40
    for leaf, value in enumerate(point.value):
        inside = residuals[0, point.leaves(bins) == leaf]
        assert value == pytest.approx(inside.sum() / (len(inside) + 0.5))


def test_depth_can_be_set_apart_from_the_leaves(block):
    point, _ = grow_trees(*block, max_leaves=31, max_depth=2)
    assert len(np.unique(point.leaves(block[0]))) == len(point.value) == 4


def test_a_single_block_gives_its_leaves_their_exact_quantiles(block):
    bins, residuals = block
    _, band = grow_trees(*block, max_leaves=6)
    for leaf, value in enumerate(band.value):
        inside = residuals[1, band.leaves(bins) == leaf]
        assert value == np.quantile(inside, 0.2, method="inverted_cdf")


@given(
    st.lists(
        st.floats(allow_nan=False) | st.sampled_from([0.0, 1.0, 1 + 1e-15]), min_size=1
    )
)
def test_radix_selection_finds_exact_ranks_from_counts_of_parts(numbers):
    ranks = np.array([0, len(numbers) // 2, len(numbers) - 1])
    search = RadixSelect(ranks, [16] * 4)
    while not search.done:
        search.narrow(
            sum(filter(len, map(search.count, np.array_split(np.array(numbers), 3))))
        )
    assert search.values.tolist() == np.sort(numbers)[ranks].tolist()


@pytest.mark.parametrize("l2_penalty", [0, 0.5])
def test_nothing_is_split_without_a_signal(block, l2_penalty):
    trees = grow_trees(block[0], np.full((2, 600), 0.1), l2_penalty=l2_penalty)
    assert not any(tree.cut for tree in trees)


def test_only_a_share_of_the_features_is_offered(block):
    trees = grow_trees(*block, feature_share=0.25)
    assert len({feature for tree in trees for feature in tree.feature}) == 1


def test_finished_trees_route_values_as_their_bins_were_routed(block):
    columns = block[0] * 0.5
    edges = np.tile([0, 0.5, 0.5, 1.2, 2, 2.7, 3], (4, 1))
    bins = to_bins(columns, edges)
    for tree in grow_trees(bins, block[1], max_leaves=11):
        assert np.array_equal(tree.unbinned(edges).leaves(columns), tree.leaves(bins))


@settings(deadline=None)
@given(st.lists(st.floats(-200, 200), min_size=1), st.sampled_from([0.125, 0.5, 0.875]))
def test_grid_quantiles_lie_just_inside_the_exact_ones(numbers, level):
    grid = LogGrid(bits=4, min_exponent=-10, max_exponent=8)
    estimate = grid.quantile(grid.count(np.array(numbers)), np.array(level))
    exact = np.quantile(numbers, level, method="inverted_cdf")
    assert estimate * exact >= 0
    assert abs(exact) * (1 - 2**-4) - 2**-9 <= abs(estimate) <= abs(exact)


@pytest.mark.parametrize(
    "setting", [{"max_bins": 256}, {"max_leaves": 1}, {"learning_rate": 2}]
)
def test_unworkable_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        BoostingParams(**setting)


@pytest.mark.parametrize("max_bins", [2, 64, 255])
@pytest.mark.parametrize("offered", [[3], [0, 1, 3, 4], [0, 1, 2, 3, 4]])
def test_adding_up_all_nodes_at_once_gives_the_same_sums(max_bins, offered):
    rng = np.random.default_rng(2)
    bins = rng.integers(0, max_bins, (5, 140_001), dtype=np.uint8)
    rows = (
        bins,
        rng.normal(0.3, 1, (2, 140_001)),
        LEVELS,
        BoostingParams(max_bins=max_bins),
    )
    low, high = ((0, max_bins // 2 - 1, above) for above in (False, True))
    few = [(high,), (low, (2, 0, False)), (low, (2, max_bins - 1, True))]
    many = [
        ((1, cut, True), (1, cut + 1, False)) for cut in range(min(max_bins - 1, 127))
    ]
    for paths in ([()], few, many):
        nodes = [(key, path) for path in paths for key in LEVELS]
        at_once = TransientBlock(*rows, offered).sums(nodes)
        plain = Block(*rows).sums(nodes)
        np.testing.assert_allclose(
            at_once[:, :, offered], plain[:, :, offered], rtol=0, atol=1e-8
        )


def test_the_roots_of_many_models_share_their_counts(block, monkeypatch):
    def counted(*arguments):
        sweeps.append(arguments)
        return by_group(*arguments)

    sweeps, by_group = [], TransientBlock._by_group
    monkeypatch.setattr(TransientBlock, "_by_group", counted)
    levels = dict(enumerate([None, 0.1, 0.5, 0.9] * 3))
    residuals = np.random.default_rng(3).normal(0, 1, (len(levels), 600))
    rows = (block[0], residuals, levels, BoostingParams())
    roots = [(key, ()) for key in levels]
    together = TransientBlock(*rows, offered=range(4)).sums(roots)
    np.testing.assert_allclose(together, Block(*rows).sums(roots), rtol=0, atol=1e-9)
    assert len(sweeps) == 4
