"""Checkpointing for boosted trees, so that another process can resume an unfinished fit.

Trees are appended to a plain Parquet directory, with one atomically written file per checkpoint
interval. The directory is named after a fingerprint of the training data and settings, which
isolates fits from each other. Residuals are not checkpointed: there is one per row and model, and
a single pass over the data recomputes them exactly from the trees.
"""

from __future__ import annotations

import hashlib
import itertools
import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.errors import FitPausedError
from panelcast.models.bundle import TREE_FIELDS
from panelcast.models.growth import BoostingRound
from panelcast.models.trees import Tree
from panelcast.sources import filesystem

CHECKPOINT_INTERVAL = 50

_CHECKPOINT_SCHEMA = pa.schema(
    {
        "cohort": pa.int64(),
        **dict.fromkeys(("model_no", "round_no", "attempt"), pa.int32()),
        **TREE_FIELDS,
        "cut": pa.list_(pa.int32()),
    }
)

logger = logging.getLogger(__name__)


class CheckpointStore:
    """Stores training checkpoints under ``model_dir``. They are never loaded as a model bundle.

    ``every`` is the checkpoint interval in rounds; a fit that completes within one interval is not
    checkpointed. If ``pause_at`` is set, the fit raises :class:`FitPausedError` once that many
    rounds are saved, so a long fit can be split across several runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        every: int = CHECKPOINT_INTERVAL,
        pause_at: int | None = None,
    ) -> None:
        if every < 1:
            raise ValueError(
                f"progress is stored at most once a round, got every={every}"
            )
        self._spark = spark
        self._every = every
        self._pause_at = pause_at
        self._root = self._folder = f"{model_dir}/_progress"
        self._attempt = 1

    def resume(self, fit_key: object) -> list[BoostingRound]:
        """Select the fit identified by ``fit_key`` (its data and settings) and load its rounds."""
        self._folder = (
            f"{self._root}/{hashlib.sha256(repr(fit_key).encode()).hexdigest()}"
        )
        has_checkpoint = filesystem.exists(self._spark, filesystem.escape(self._folder))
        saved_rows = self.trees().toArrow().to_pylist() if has_checkpoint else []
        self._attempt = 1 + max((row["attempt"] for row in saved_rows), default=0)
        rounds: dict[int, dict] = {}
        for row in saved_rows:
            tree = Tree(*map(row.get, Tree._fields))
            rounds.setdefault(row["round_no"], {})[
                row["cohort"], row["model_no"]
            ] = tree
        return list(itertools.takewhile(bool, map(rounds.get, itertools.count(1))))

    def stretches(self, completed: int, total: int) -> Iterator[range]:
        """Yield the rounds from ``completed`` to ``total``, one range per checkpoint interval."""
        stop = total if self._pause_at is None else min(self._pause_at, total)
        for start in range(completed, stop, self._every):
            yield range(start, min(start + self._every, stop))
        if max(completed, stop) < total:
            raise FitPausedError(
                f"{max(completed, stop)} of {total} rounds are kept in {self._folder}"
            )

    def save(
        self, interval: range, rounds: Sequence[BoostingRound], total: int
    ) -> None:
        """Checkpoint the trees from one interval of a fit with ``total`` rounds."""
        if len(interval) == total:
            return
        rows = [
            dict(
                zip(
                    _CHECKPOINT_SCHEMA.names,
                    (*key, round_index + 1, self._attempt, *tree),
                )
            )
            for round_index, trees in zip(interval, rounds, strict=True)
            for key, tree in trees.items()
        ]
        df = self._spark.createDataFrame(pa.Table.from_pylist(rows, _CHECKPOINT_SCHEMA))
        df.coalesce(1).write.option("maxRecordsPerFile", 0).mode("append").parquet(
            self._folder
        )
        logger.info("stored round %d of %d", interval.stop, total)

    def trees(self) -> DataFrame:
        """Read the current fit's checkpointed trees, with 1-based ``round_no`` and ``attempt``."""
        reader = self._spark.read.schema(from_arrow_schema(_CHECKPOINT_SCHEMA))
        return reader.parquet(filesystem.escape(self._folder))
