"""Training data for pooled models, kept on the executors during boosting.

Models are keyed by cohort and model index. Residuals, and the trees fitted to them, are scaled to
their cohort's units. Residuals are rounded the same way after every tree, so the models do not
depend on where trees are grown, when residuals are cached or when a fit is resumed.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from panelcast.functions.expressions import literals, map_lookup, is_in
from panelcast.models.blocks import RESIDUAL_GRID, TransientBlock, PooledBlock
from panelcast.models.branches import can_distribute_branches, exhaust_apart
from panelcast.models.bundle import to_column_matrix, unpack_features
from panelcast.models.cohorts import Cohort
from panelcast.models.growth import Branch, Path, BoostingRound, TrainingRows
from panelcast.models.params import BoostingParams, Objective
from panelcast.models.totals import PrunedSummarizer, PartialSums, total_by_key
from panelcast.models.trees import Tree, to_bins
from panelcast.operators.relational import select
from panelcast.session import temporary_setting
from panelcast.settings import FEATURES
from panelcast.workspace import materialize

# Tasks apply pending trees on top of the cached residuals. The cache is refreshed every
# TREES_PER_REFRESH trees, and its lineage is truncated every REFRESHES_PER_CHECKPOINT refreshes.
TREES_PER_REFRESH = 1
REFRESHES_PER_CHECKPOINT = 10

# Every tree node has a fixed NumPy call overhead per block, however few rows reach the node.
BLOCK_ROWS = 130_000

# A block packs rows of one cohort: one byte per feature and a 32-bit residual per model. Point and
# quantile residuals are stored separately; quantile splits only need the signs, one bit each.
_RESIDUALS_SCHEMA = "points BINARY, bands BINARY, signs BINARY"
_BLOCK_SCHEMA = f"cohort BIGINT, row_count BIGINT, bins BINARY, {_RESIDUALS_SCHEMA}"
_RESIDUAL_DTYPE = np.dtype(np.float32)

# By default Spark sends 64 MB Arrow batches to Python, and each task holds several off-heap
# copies. With this limit, each full block is sent in its own batch.
_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")

ModelKey = tuple[int, int]


def build_binned_blocks(
    rows: DataFrame, cohorts: Mapping[int, Cohort], objectives: Sequence[Objective]
) -> DataFrame:
    """Bin and pack each cohort's ``rows`` into blocks, with the initial predictions' residuals."""
    targets = [objective.horizon for objective in objectives]
    levels = [objective.level for objective in objectives]

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[int, list] = {}

        def flush(key: int) -> pa.RecordBatch:
            return _pack(key, levels, *map(np.hstack, zip(*buffers.pop(key))))

        for batch in batches:
            for key, cohort in cohorts.items():
                if cohort_rows := batch.filter(batch[cohort.flag]):
                    bins = to_bins(
                        unpack_features(cohort_rows["features"]), cohort.edges
                    )
                    raw_residuals = (
                        to_column_matrix(cohort_rows, targets) - cohort.start[:, None]
                    )
                    residuals = (raw_residuals / cohort.unit[:, None]).astype(
                        _RESIDUAL_DTYPE
                    )
                    buffers.setdefault(key, []).append((bins, residuals))
                    if sum(chunk.shape[1] for chunk, _ in buffers[key]) >= BLOCK_ROWS:
                        yield flush(key)
        yield from map(flush, list(buffers))

    return materialize(rows.mapInArrow(bin_rows, _BLOCK_SCHEMA))


class DataParallelRows(TrainingRows):
    """Data-parallel boosting for any number of rows. Call :meth:`close` when done.

    Blocks are cached on executor disks. Each tree level of a boosting round is one Spark job, in
    which tasks aggregate their rows for all models and return only the totals. The deepest levels,
    whose :mod:`~panelcast.models.branches` are small, share a single job.
    """

    look_ahead = True

    def __init__(
        self,
        blocks: DataFrame,
        num_tasks: int,
        cohort_sizes: Mapping[int, int],
        levels: Mapping[ModelKey, float | None],
        params: BoostingParams,
    ) -> None:
        super().__init__(levels, len(FEATURES), params)
        self._blocks = blocks.persist(StorageLevel.DISK_ONLY)
        self._tasks = num_tasks
        self._reader = _BlockReader(levels, params)
        self._root_rows = sum(cohort_sizes[cohort] for cohort, _ in levels)
        self._reader_class = _Pickled(_BlockReader)
        self._refreshes = 0

    def sums(self, nodes: Sequence[tuple[ModelKey, Path]]) -> list[np.ndarray]:
        totals = self._total(
            partial(_node_sums, nodes), dict(nodes), signs_suffice=True
        )
        return [totals[node] for node in nodes]

    def leaf_quantiles(self, trees: BoostingRound) -> dict[ModelKey, np.ndarray]:
        totals = self._total(partial(_leaf_counts, trees), trees, signs_suffice=False)
        return {
            key: RESIDUAL_GRID.quantile(totals[key], self.levels[key]) for key in trees
        }

    def subtract(self, trees: BoostingRound) -> None:
        self._reader = self._reader._replace(newest=(*self._reader.newest, trees))

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def _grow(self, offered: np.ndarray) -> dict[ModelKey, Tree]:
        self._reader = self._reader._replace(offered=offered.tolist())
        return super()._grow(offered)

    def _deepen(self, branches: Sequence[Branch], offered: np.ndarray) -> None:
        if not can_distribute_branches(branches, self._root_rows):
            super()._deepen(branches, offered)
            return
        columns, predicate = self._needed(
            [branch.key for branch in branches], signs_suffice=True
        )
        blocks = select(self._blocks.filter(predicate), *columns)
        with temporary_setting(blocks.sparkSession, *_ARROW_BATCH_CONF):
            exhaust_apart(self, blocks, self._opener(), self._tasks, branches, offered)

    def _opener(self) -> OpenBlocks:
        return partial(_read_blocks, self._reader_class, tuple(self._reader))

    def _needed(
        self, keys: Iterable[ModelKey], signs_suffice: bool
    ) -> tuple[list[str], str]:
        """Return the columns to read and the block filter predicate for the models in ``keys``."""
        cohorts = {cohort for cohort, _ in keys}
        # Even a filter that matches every block copies each one twice.
        all_selected = all(cohort in cohorts for cohort, _ in self.levels)
        predicate = "true" if all_selected else is_in("cohort", sorted(cohorts))
        bands_column = "signs" if signs_suffice and not self._reader.newest else "bands"
        return ["cohort", "row_count", "bins", "points", bands_column], predicate

    def _total(
        self,
        summarize: Callable[[PooledBlock], PartialSums],
        keys: Iterable[ModelKey],
        signs_suffice: bool,
    ) -> dict:
        """Aggregate the cohorts in ``keys`` in one pass. Other cohorts' trees are complete."""
        previous_blocks = self._blocks
        with temporary_setting(previous_blocks.sparkSession, *_ARROW_BATCH_CONF):
            if len(self._reader.newest) >= TREES_PER_REFRESH:
                self._refresh()
            summarize_batch = partial(_summarize, self._opener(), summarize)
            summarizer = PrunedSummarizer(
                summarize_batch, *self._needed(keys, signs_suffice)
            )
            try:
                return total_by_key(self._blocks, self._tasks, summarizer)
            finally:
                if previous_blocks is not self._blocks:
                    previous_blocks.unpersist()

    def _refresh(self) -> None:
        """Subtract pending trees from the residuals. The next job populates the new cache.

        Only residuals are returned from Python. Bins never change, and returning them would create
        several off-heap copies.
        """
        reader = self._reader
        static_cols = ["cohort", "row_count", "bins"]
        input_cols = [*static_cols, "points", "bands"]

        @arrow_udf(_RESIDUALS_SCHEMA)
        def repack(*columns: pa.Array) -> pa.Array:
            blocks = (
                block
                for _, block in reader.read(pa.record_batch(list(columns), input_cols))
            )
            updates = (
                (b.levels.values(), np.array(list(b.residuals.values())))
                for b in blocks
            )
            return pa.array([_pack_residuals(*update) for update in updates])

        updated = select(
            self._blocks.withColumn("_left", repack(*input_cols)),
            *static_cols,
            "_left.*",
        )
        self._refreshes += 1
        if self._refreshes % REFRESHES_PER_CHECKPOINT == 0:
            updated = materialize(updated)
        self._blocks = updated.persist(StorageLevel.DISK_ONLY)
        self._reader = reader._replace(newest=())


class ModelParallelRows:
    """Model-parallel boosting, only for cohorts whose row counts are known to be small.

    As in a broadcast join, each model's task gets a copy of its cohort's blocks. With no cross-task
    aggregation, it grows many trees in one job where :class:`DataParallelRows` needs hundreds.
    """

    def __init__(
        self,
        blocks: DataFrame,
        levels: Mapping[ModelKey, float | None],
        params: BoostingParams,
    ) -> None:
        task_offsets = {
            cohort: task for task, (cohort, model) in enumerate(levels) if model == 0
        }
        is_quantile = {model: level is not None for (_, model), level in levels.items()}
        models = f"posexplode(array({literals(sorted(is_quantile, key=is_quantile.get))})) AS (place, model)"
        num_bytes = f"INT(row_count * {_RESIDUAL_DTYPE.itemsize})"
        replicated = select(
            select(blocks, "*", models),
            "cohort",
            "row_count",
            "bins",
            residuals=f"substr(concat(points, bands), place * {num_bytes} + 1, {num_bytes})",
            task=f"{map_lookup('cohort', task_offsets)} + model",
        )
        self._copies = replicated.repartitionById(len(levels), "task")
        self._levels, self._params = levels, params
        self._boosted: list[BoostingRound] = []

    def boost(self, rounds: range) -> list[BoostingRound]:
        """Run the equivalent of :meth:`TrainingRows.boost` in a single Spark job."""
        levels = self._levels
        params = self._params
        previous_rounds = self._boosted

        def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            key = list(levels)[table["task"][0].as_py()]
            bins, residuals = zip(
                *((cols["bins"], cols["residuals"]) for _, cols in _unpack(table))
            )
            block = PooledBlock(
                np.hstack(bins), np.hstack(residuals), {key: levels[key]}, params
            )
            for trees in previous_rounds:
                block.subtract(trees)
            new_trees = [tuple(trees[key]) for trees in block.boost(rounds)]
            yield pa.record_batch({"model": [pickle.dumps((key, new_trees))]})

        results = self._copies.mapInArrow(grow_trees, "model BINARY").collect()
        models = dict(pickle.loads(row.model) for row in results)
        new_rounds = [
            dict(zip(models, map(Tree._make, trees))) for trees in zip(*models.values())
        ]
        self._boosted += new_rounds
        return new_rounds

    def subtract(self, trees: BoostingRound) -> None:
        """Record completed trees so that later jobs subtract them from the residuals."""
        self._boosted.append(trees)


class _BlockReader(NamedTuple):
    """Deserializes blocks inside a task and applies the pending trees in ``newest``."""

    levels: Mapping[ModelKey, float | None]
    params: BoostingParams
    newest: tuple[BoostingRound, ...] = ()
    offered: Sequence[int] = range(len(FEATURES))

    def read(self, batch: pa.RecordBatch) -> Iterator[tuple[int, TransientBlock]]:
        for cohort, arrays in _unpack(batch):
            levels = {
                key: level for key, level in self.levels.items() if key[0] == cohort
            }
            bins, points, bands = arrays["bins"], arrays["points"], arrays.get("bands")
            if bands is None:
                bands = np.unpackbits(arrays["signs"], axis=1, count=bins.shape[1])
            points, bands = iter(points), iter(bands)
            residuals = [
                next(points if level is None else bands) for level in levels.values()
            ]
            if self.newest:
                residuals = np.array(residuals)
            block = TransientBlock(bins, residuals, levels, self.params, self.offered)
            for trees in self.newest:
                block.subtract(trees)
            yield cohort, block


class _Pickled:
    """Pickles ``obj`` once instead of once per job, and unpickles as ``obj`` itself in tasks."""

    def __init__(self, obj: Callable) -> None:
        self._pickled = cloudpickle.dumps(obj)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _read_blocks(
    kind: type, fields: tuple, batch: pa.RecordBatch
) -> Iterator[tuple[int, TransientBlock]]:
    return kind(*fields).read(batch)


def _summarize(
    read_blocks: OpenBlocks,
    summarize_block: Callable[[PooledBlock], PartialSums],
    batch: pa.RecordBatch,
) -> PartialSums:
    return (part for _, block in read_blocks(batch) for part in summarize_block(block))


def _node_sums(
    nodes: Sequence[tuple[ModelKey, Path]], block: PooledBlock
) -> PartialSums:
    block_nodes = [node for node in nodes if node[0] in block.levels]
    return zip(block_nodes, block.sums(block_nodes))


def _leaf_counts(trees: BoostingRound, block: PooledBlock) -> PartialSums:
    return (
        (key, block.leaf_counts(key, trees[key]))
        for key in block.levels.keys() & trees.keys()
    )


def _pack(
    cohort: int, levels: Iterable[float | None], bins: np.ndarray, residuals: np.ndarray
) -> pa.RecordBatch:
    static_fields = {
        "cohort": cohort,
        "row_count": bins.shape[1],
        "bins": bins.tobytes(),
    }
    return pa.RecordBatch.from_pylist(
        [static_fields | _pack_residuals(levels, residuals)]
    )


def _pack_residuals(
    levels: Iterable[float | None], residuals: np.ndarray
) -> dict[str, bytes]:
    is_quantile = np.array([level is not None for level in levels])
    bands = residuals[is_quantile]
    return {
        "points": residuals[~is_quantile].tobytes(),
        "bands": bands.tobytes(),
        "signs": np.packbits(bands > 0, axis=1).tobytes(),
    }


def _unpack(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Yield each block's cohort and its binary columns decoded as arrays, keyed by column name."""
    names = [
        field.name for field in batch.schema if not pa.types.is_integer(field.type)
    ]
    for index, row_count in enumerate(batch["row_count"].to_pylist()):
        layouts = {
            "bins": (np.uint8, row_count),
            "signs": (np.uint8, math.ceil(row_count / 8)),
        }
        arrays = {}
        for name in names:
            dtype, length = layouts.get(name, (_RESIDUAL_DTYPE, row_count))
            arrays[name] = np.frombuffer(batch[name][index].as_buffer(), dtype).reshape(
                -1, length
            )
        yield batch["cohort"][index].as_py(), arrays
