"""Repair the turn structure of chat transcripts with minimum-cost edits.

Spark sorts the rows and flags their faults, and :mod:`~panelcast.llm.repair_grammar` parses one
token per row, so no text is sent to the parser. A conversation of ordinary length is one *segment*
and is shuffled once. A long one is split into segments by rank. Their parse cells are merged level
by level in further jobs, and the derivation chosen at the root is propagated back to each segment.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast.functions.expressions import case_when, literal, is_in
from panelcast.llm import repair_grammar as grammar
from panelcast.llm.frames import let, salted_join, settle
from panelcast.operators.ranking import with_rank
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    broadcast_if_small,
    select,
    repartition_by_keys,
)
from panelcast.workspace import materialize_with_metrics

SEGMENT_ROWS = 256
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = literal(" \t\n\x0b\x0c\r")
_SENTENCE_ENDS = ".!?"

_SEGMENT_KEY = ["conversation", "segment"]

# A parse cell is stored as a list of derivations sorted by audit. The parent level encodes each
# derivation's index as a single letter, which preserves the sort order and keeps cells small.
_OPTION_ARROW_TYPE = pa.struct(
    {"symbol": pa.string(), "cost": pa.int64(), "audit": pa.string()}
)
_OPTIONS_SQL_TYPE = "array<struct<symbol: string, cost: long, audit: string>>"
_FIRST_LETTER = ord("a")


def repair_conversations(
    turns: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per segment.

    A repaired conversation is either empty, or an optional system turn followed by alternating user
    and assistant turns, ending with an assistant. Roles are matched by their first letter. A row's
    fault is the first that applies: ``blank``; ``duplicate`` of an earlier role and text;
    ``truncated``, not ending in ``.!?``. Blank and duplicate rows are always deleted. The
    minimum-cost edit sequence is chosen, with ties broken in ASCII order.

    Each ``segment``, numbered from 0, covers at most ``segment_rows`` rows and is ``whole`` if it
    is the only one. It holds its repaired ``turns`` as ``(edit, turn, role, text)``, its part of
    the ``audit``, and counts that can be summed per conversation: the faults, the ``gaps`` in the
    turn numbers, the ``illegal`` pairs of adjacent roles and the ``cost``. The segment size does
    not affect the repair, and no task holds more than a segment however long a conversation is.

    Rows are ordered by turn with nulls first, then by role and text; a repeated row is a duplicate.
    A null role or text becomes a single space, and long texts are never truncated. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    if segment_rows < 2:
        raise ValueError(f"a segment needs room for two rows, got {segment_rows}")
    coalesced = {name: f"coalesce({name}, ' ')" for name in ("role", "text")}
    rows = select(
        turns, conversation="struct(conv_id)", turn="BIGINT(turn)", **coalesced
    )
    sizes = aggregate(rows, ["conversation"], size="count(*)").where(
        f"size > {segment_rows}"
    )
    long_sizes, metrics = materialize_with_metrics(
        sizes, count="count(*)", longest="max(size)"
    )
    long_keys = broadcast_if_small(long_sizes.drop("size"), metrics["count"])

    short_rows = (
        rows.join(long_keys, "conversation", "left_anti") if metrics["count"] else rows
    )
    single_segments = add_columns(
        _collect_turns(add_columns(short_rows, seen_before="false"), ["conversation"]),
        segment="0L",
        before="CAST(NULL AS STRUCT<turn: BIGINT, role: STRING>)",
        is_last="true",
    )
    repaired = _repair_segments(single_segments, 1, segment_rows)
    if not metrics["count"]:
        return repaired
    segments = _split_into_segments(
        rows.join(long_keys, "conversation", "left_semi"), long_sizes, segment_rows
    )
    max_segments = math.ceil(metrics["longest"] / segment_rows)
    return repaired.unionByName(_repair_segments(segments, max_segments, segment_rows))


def repair_report(
    segments: DataFrame, expected_ids: DataFrame | None = None
) -> DataFrame:
    """Summarize the output of :func:`repair_conversations`, with one row per conversation.

    Each row has the counts, the audit and ``repaired_sha256``, the digest of the ``role:text``
    lines. SHA-256 is sequential, so the segments of a long conversation stream through a single
    task. Each ``conv_id`` in ``expected_ids`` that has no rows is reported as an empty conversation.
    """
    lines = r"array_join(transform(turns, t -> t.role || ':' || t.text), '\n')"
    report_columns = ("conv_id", *COUNT_COLUMNS, "audit")
    report = select(
        segments.where("whole"), *report_columns, repaired_sha256=f"sha2({lines}, 256)"
    )
    schema = to_arrow_schema(report.schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in itertools.groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_segments(group)}], schema
            )

    parts = select(
        segments.where("NOT whole"),
        *report_columns,
        "segment",
        lines=f"BINARY({lines})",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    report = report.union(sorted_parts.mapInArrow(merge_partition, report.schema))
    if expected_ids is None:
        return report
    distinct_ids = select(expected_ids, wanted="conv_id").distinct()
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, "0L"),
        "audit": "''",
        "repaired_sha256": "sha2('', 256)",
    }
    return select(
        report.join(distinct_ids, expr("conv_id <=> wanted"), "full"),
        conv_id="coalesce(conv_id, wanted)",
        **{name: f"coalesce({name}, {value})" for name, value in defaults.items()},
    )


def _merge_segments(segments: Iterable[dict]) -> dict:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for segment in segments:
        counts.update({name: segment[name] for name in COUNT_COLUMNS})
        audits.append(segment["audit"])
        if segment["lines"]:
            digest.update(separator + segment["lines"])
            separator = b"\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _split_into_segments(
    df: DataFrame, sizes: DataFrame, segment_rows: int
) -> DataFrame:
    """Split long conversations into segments, adding ``before`` (previous row) and ``is_last``."""
    # Duplicate rows are interchangeable, so any tiebreaker lets the ranking distribute them.
    numbered = settle(add_columns(df, copy="monotonically_increasing_id()"))
    ranked = add_columns(
        with_rank(numbered, "conversation", ["turn", "role", "text", "copy"]),
        segment=f"(rank - 1) DIV {segment_rows}",
        content="struct(conversation, role, unhex(sha2(text, 256)) AS digest)",
    )
    ranked = settle(ranked)
    first_seen = aggregate(ranked, ["content"], first_segment="min(segment)")
    joined = salted_join(ranked, first_seen, "content", "segment")
    last_rows = ranked.where(f"rank % {segment_rows} = 0")
    previous_rows = select(
        last_rows, "conversation", segment="segment + 1", before="struct(turn, role)"
    )
    last_segments = select(
        sizes, "conversation", segment=f"(size - 1) DIV {segment_rows}", is_last="true"
    )
    segments = _collect_turns(
        add_columns(joined, seen_before="first_segment < segment"), _SEGMENT_KEY
    )
    return segments.join(previous_rows, _SEGMENT_KEY, "left").join(
        last_segments, _SEGMENT_KEY, "left"
    )


def _collect_turns(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and collect the sorted ``rows``, each labeled with its fault."""
    annotated = add_columns(
        repartition_by_keys(df, *keys),
        nth=f"row_number() OVER (PARTITION BY {', '.join(keys)}, role, text ORDER BY turn)",
        ending=f"right(trim(TRAILING {_WHITE_SPACE} FROM text), 1)",
    )
    conditions = (
        "ending = ''",
        "seen_before OR nth > 1",
        f"NOT {is_in('ending', _SENTENCE_ENDS)}",
    )
    row = f"struct(turn, role, text, nth, {case_when(dict(zip(FAULTS, conditions)))} AS fault)"
    return aggregate(annotated, keys, rows=f"sort_array(collect_list({row}))")


def _repair_segments(segments: DataFrame, max_segments: int, fan_in: int) -> DataFrame:
    """Repair ``segments``, given that no conversation has more than ``max_segments`` of them."""
    initial = "left(r.role, 1)"
    role_token = (
        f"IF({is_in(initial, grammar.INITIALS)}, {initial}, {literal(grammar.OTHER)})"
    )
    token = f"""CASE WHEN r.fault IS NULL THEN {role_token} WHEN r.fault = 'truncated' THEN upper({role_token})
        ELSE {literal(grammar.UNUSABLE)} END"""
    end_token = f"IF(is_last, {literal(grammar.END)}, '')"
    tokens = expr(f"array_join(transform(rows, r -> {token}), '') || {end_token}")
    with_repair = add_columns(
        _with_best_repair(
            segments.withColumn("options", _parse_rows(tokens)), max_segments, fan_in
        ),
        numbers="array_distinct(array_compact(array_prepend(rows.turn, before.turn)))",
        roles="array_compact(array_prepend(rows.role, before.role))",
    )
    is_valid_pair = is_in(
        "left(get(roles, n - 1), 1) || left(role, 1)", grammar.VALID_ROLE_PAIRS
    )
    turn_range = "try_subtract(array_max(numbers), array_min(numbers))"
    return select(
        with_repair,
        "conversation.conv_id",
        "segment",
        whole=literal(max_segments == 1),
        gaps=f"IF(size(numbers) = 0, 0, {turn_range} - size(numbers) + 1)",
        **{
            name: f"BIGINT(size(filter(rows, r -> r.fault = {literal(name)})))"
            for name in FAULTS
        },
        illegal=f"BIGINT(size(filter(roles, (role, n) -> n > 0 AND NOT {is_valid_pair})))",
        cost="repair.cost",
        audit="repair.audit",
        turns=_apply_repair_expr(),
    )


def _with_best_repair(spans: DataFrame, max_segments: int, fan_in: int) -> DataFrame:
    """Add ``repair``, the entry in each span's ``options`` used by the best overall derivation."""
    if max_segments == 1:
        full_parse = (
            f"filter(options, o -> o.symbol = {literal(grammar.START_SYMBOL)})[0]"
        )
        return add_columns(spans, repair=full_parse)
    spans = settle(spans)
    members = select(
        spans,
        "conversation",
        member="struct(segment, options.symbol AS symbols, options.cost AS costs)",
        segment=f"segment DIV {fan_in}",
    )
    parent_spans = aggregate(
        members, _SEGMENT_KEY, members="sort_array(collect_list(member))"
    )
    parsed = parent_spans.select(
        *_SEGMENT_KEY, _parse_spans(col("members")).alias("options")
    )
    parent_repairs = _with_best_repair(parsed, math.ceil(max_segments / fan_in), fan_in)
    selections = select(
        select(
            parent_repairs,
            *_SEGMENT_KEY,
            "posexplode(split(repair.audit, '')) AS (place, letter)",
        ),
        "conversation",
        segment=f"segment * {fan_in} + place",
        pick=f"ascii(letter) - {_FIRST_LETTER}",
    )
    return add_columns(spans.join(selections, _SEGMENT_KEY), repair="options[pick]")


def _apply_repair_expr() -> str:
    """Build SQL applying ``repair`` to ``rows``. New roles alternate back from the span's end."""
    later_turns = "length(replace(substr(repair.audit, n + 2), 'D'))"
    role = f"IF(({later_turns} % 2 = 0) = endswith(repair.symbol, 'u'), 'user', 'assistant')"
    source_row = (
        "IF(edit = 'I', NULL, get(rows, length(replace(left(repair.audit, n), 'I'))))"
    )
    turn = f"""struct(edit AS edit, r.turn AS turn, IF(edit = 'K', r.role, {role}) AS role,
        coalesce(r.text, '') AS text)"""
    edited = (
        f"transform(split(repair.audit, ''), (edit, n) -> {let('r', source_row, turn)})"
    )
    return f"filter({edited}, t -> t.edit <> 'D')"


def _parse_rows(tokens: Column) -> Column:
    @arrow_udf(_OPTIONS_SQL_TYPE)
    def parse_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = grammar.RepairParser()
        return (
            _cells_to_options(map(parser.parse, batch.to_pylist())) for batch in batches
        )

    return parse_rows(tokens)


def _parse_spans(members: Column) -> Column:
    def to_cell(member: dict) -> grammar.Cell:
        labeled_costs = zip(member["costs"], map(chr, itertools.count(_FIRST_LETTER)))
        return dict(zip(member["symbols"], labeled_costs))

    @arrow_udf(_OPTIONS_SQL_TYPE)
    def parse_spans(groups: pa.Array) -> pa.Array:
        return _cells_to_options(
            grammar.parse_cells(list(map(to_cell, group.as_py()))) for group in groups
        )

    return parse_spans(members)


def _cells_to_options(cells: Iterable[grammar.Cell]) -> pa.Array:
    option_lists = (
        [(symbol, *best) for symbol, best in cell.items()] for cell in cells
    )
    return pa.array(
        [sorted(options, key=lambda o: (o[2], o[0])) for options in option_lists],
        pa.list_(_OPTION_ARROW_TYPE),
    )
