"""Finish the small, deep branches of a boosting round in a single shuffle.

A full scan of the blocks grows every tree by one level, however few rows its frontier nodes have,
and best-first trees often end in long, narrow branches. Once the branches are small, their rows
are repartitioned by branch instead. Each task then grows its branches locally to any depth.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructType

from panelcast.models.blocks import TransientBlock
from panelcast.models.growth import Branch, Path, TrainingRows
from panelcast.models.params import BoostingParams
from panelcast.workspace import eager_shuffle_cleanup

# A row takes 29 bytes. These limits cap task memory and per-round shuffle size for any input.
MAX_BRANCH_ROWS = 1_000_000
MAX_DISTRIBUTED_ROWS = 7_000_000

_BRANCH_ROWS_SCHEMA = StructType().add("task", IntegerType()).add("piece", BinaryType())
_EXPLORED_BRANCH_SCHEMA = StructType().add("branch", BinaryType())

BlockLoader = Callable[[pa.RecordBatch], Iterable[tuple[int, TransientBlock]]]


def can_distribute_branches(branches: Sequence[Branch], total_root_rows: int) -> bool:
    """Return whether the ``branches`` are all non-root and small enough to shuffle to tasks."""
    sizes = [branch.node.rows for branch in branches]
    within_limits = max(sizes) <= MAX_BRANCH_ROWS and sum(sizes) <= min(
        MAX_DISTRIBUTED_ROWS, total_root_rows / 2
    )
    return within_limits and all(branch.node.path for branch in branches)


def exhaust_apart(
    rows: TrainingRows,
    blocks: DataFrame,
    load_blocks: BlockLoader,
    num_tasks: int,
    branches: Sequence[Branch],
    offered: np.ndarray,
) -> None:
    """Fully grow the ``branches`` of ``rows`` from ``blocks``, in ``num_tasks`` or more tasks."""
    task_ids = _assign_branches_to_tasks(
        [branch.node.rows for branch in branches], num_tasks
    )
    routes = [
        (branch.key, branch.node.path, task_id)
        for branch, task_id in zip(branches, task_ids)
    ]
    grow_subtrees = partial(_grow_subtrees, branches, rows.levels, rows.params, offered)
    with eager_shuffle_cleanup(blocks.sparkSession):
        branch_rows_df = blocks.mapInArrow(
            partial(_extract_branch_rows, load_blocks, routes), _BRANCH_ROWS_SCHEMA
        )
        partitioned_df = branch_rows_df.repartitionById(max(task_ids) + 1, "task")
        results = partitioned_df.mapInArrow(
            grow_subtrees, _EXPLORED_BRANCH_SCHEMA
        ).collect()
    for branch_id, subtree in (pickle.loads(row.branch) for row in results):
        branches[branch_id].node.adopt(subtree).explored = True


def _assign_branches_to_tasks(sizes: Sequence[float], num_tasks: int) -> list[int]:
    """Return a task ID per branch, assigning the largest first to the least loaded task."""
    loads = [0.0] * max(num_tasks, math.ceil(sum(sizes) / (2 * MAX_BRANCH_ROWS)))
    task_ids = [0] * len(sizes)
    for branch_id in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        task_ids[branch_id] = task_id = loads.index(min(loads))
        loads[task_id] += sizes[branch_id]
    return task_ids


def _extract_branch_rows(
    load_blocks: BlockLoader,
    routes: Sequence[tuple[Hashable, Path, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for _, block in load_blocks(batch)):
        for branch_id, (key, path, task_id) in enumerate(routes):
            if key in block.levels:
                payload = pickle.dumps(
                    (branch_id, block.excerpt(key, path)), pickle.HIGHEST_PROTOCOL
                )
                columns = [
                    pa.array([task_id], pa.int32()),
                    pa.array([payload], pa.binary()),
                ]
                yield pa.record_batch(columns, _BRANCH_ROWS_SCHEMA.names)


def _grow_subtrees(
    branches: Sequence[Branch],
    levels: Mapping[Hashable, float | None],
    params: BoostingParams,
    offered: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks_by_branch = defaultdict(list)
    for payload in (payload for batch in batches for payload in batch["piece"]):
        branch_id, chunk = pickle.loads(payload.as_buffer())
        chunks_by_branch[branch_id].append(chunk)
    for branch_id in list(chunks_by_branch):
        branch = branches[branch_id]
        bins, residuals = map(np.hstack, zip(*chunks_by_branch.pop(branch_id)))
        branch_levels = {branch.key: levels[branch.key]}
        TransientBlock(bins, [residuals], branch_levels, params, offered).exhaust(
            branch, offered
        )
        yield pa.record_batch(
            {"branch": [pickle.dumps((branch_id, branch.node.outline()))]}
        )
