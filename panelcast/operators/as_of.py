"""As-of join and lag operators that avoid a per-key cross join.

Both operators bucket each key's timeline by hour, and only one summary row per hour is processed
across buckets. This limits skew by spreading a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelcast.functions.dates import hour_index
from panelcast.operators.relational import (
    MAX_BROADCAST_KEYS,
    add_columns,
    aggregate,
    select,
    shuffle_partitions,
    union_all,
)


def as_of_join(
    probes: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    change_time: str,
    probe_id: str,
    change_count: int | None = None,
) -> DataFrame:
    """Join each probe row to the state of its key as of ``probe_time``.

    Every column of ``changes`` except the join keys and ``change_time`` is a state column: the
    probe gets its last non-null value at or before the probe's time, or null. Wrap columns in a
    struct to make them change together.

    Each probe is joined to the state at the start of its hour and to the changes within that hour,
    salted by ``probe_id``; ``probes`` is read twice. If ``change_count`` is small enough, the
    changes are broadcast instead, which avoids shuffling the probes.
    """
    state_cols = [name for name in changes.columns if name not in (*keys, change_time)]
    updates = select(changes, *keys, *state_cols, _time=change_time)
    change_struct = f"IF(_time IS NULL, NULL, struct(_time, {', '.join(state_cols)}))"
    changes_desc = f"sort_array(collect_list({change_struct}), false)"
    if change_count is not None and change_count <= MAX_BROADCAST_KEYS:
        timelines = broadcast(aggregate(updates, keys, _changes=changes_desc))
        as_of_state = {name: _value_at(name, probe_time) for name in state_cols}
        return select(
            probes.join(timelines, list(keys), "left"), *probes.columns, **as_of_state
        )

    salt = f"pmod(hash({probe_id}), {shuffle_partitions(probes)})"
    salted = add_columns(probes, _hour=hour_index(probe_time), _salt=salt)
    join_keys = [*keys, "_hour", "_salt"]
    events = union_all(
        [salted.select(*join_keys), add_columns(updates, _hour=hour_index("_time"))]
    )
    hourly = aggregate(
        events, join_keys[:-1], _changes=changes_desc, _salts="collect_set(_salt)"
    )
    prior_hours = (
        f"(PARTITION BY {', '.join(keys)} ORDER BY _hour"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    start_state = {
        name: f"last({_value_at(name)}, true) OVER {prior_hours}" for name in state_cols
    }
    hourly_state = add_columns(
        add_columns(hourly, **start_state), _salt="explode(_salts)"
    ).drop("_salts")
    as_of_state = {
        name: f"coalesce({_value_at(name, probe_time)}, {name})" for name in state_cols
    }
    return select(
        salted.join(hourly_state, join_keys, "left"), *probes.columns, **as_of_state
    )


def _value_at(name: str, as_of: str | None = None) -> str:
    """Build SQL for the latest non-null ``name`` in ``_changes``, optionally up to ``as_of``."""
    time_filter = f" AND c._time <= {as_of}" if as_of else ""
    return f"get(filter(_changes, c -> c.{name} IS NOT NULL{time_filter}), 0).{name}"


def with_previous(
    versions: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, and ``is_last``.

    ``time_col`` must be unique within a key. Lag and lead are computed within each hour first;
    only the first and last row of each hour then share a window partition across hours.
    """
    partition_by = ", ".join(keys)
    value_struct = f"struct({', '.join(columns)})"
    hour_window = f"(PARTITION BY {partition_by}, _hour ORDER BY {time_col})"
    with_lag_lead = add_columns(
        add_columns(versions, _hour=hour_index(time_col)),
        _before=f"lag({value_struct}) OVER {hour_window}",
        _after=f"lead({time_col}) OVER {hour_window}",
    )
    boundary_window = f"(PARTITION BY {partition_by}, _inside_hour ORDER BY {time_col})"
    return select(
        add_columns(
            with_lag_lead,
            _inside_hour="IF(_before IS NULL OR _after IS NULL, NULL, _hour)",
        ),
        *versions.columns,
        previous=f"coalesce(_before, lag({value_struct}) OVER {boundary_window})",
        is_last=f"coalesce(_after, lead({time_col}) OVER {boundary_window}) IS NULL",
    )
