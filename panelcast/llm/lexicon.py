"""Learn a lexicon of abusive words from labelled documents.

A *unit* is a word or a stem shared by its variants; each distinct word in a document counts as one
occurrence of each of its units. A unit is abusive if nearly all its occurrences are in toxic
documents, significantly more than chance predicts. Duplicates of one toxic document would turn all
its rare words into false positives. Such words always co-occur with the same stronger unit, so the
occurrences explained by a single other unit count only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.functions.expressions import literal
from panelcast.llm.abuse import WORD_PATTERN, LexiconMatcher, Lexicon
from panelcast.llm.frames import settle
from panelcast.llm.fuzzy_trie import allowed_edits
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    broadcast_if_small,
    select,
)
from panelcast.workspace import materialize_with_metrics

# Every task gets a copy of the lexicon, so learning fails if any entry type exceeds this limit.
MAX_ENTRIES = 200_000
MIN_PRECISION = 0.8
MIN_DOCS = 3

_STEM_LENGTHS = (4, 5, 6)
# The margin by which a unit's log-likelihood ratio must exceed the log of the document count.
_EVIDENCE_MARGIN = 2.0
_FALSE_HITS_PER_DOCUMENT = 0.01


def learn_lexicon(
    labelled_docs: DataFrame,
    seed_terms: Iterable[str] = (),
    max_entries: int = MAX_ENTRIES,
) -> Lexicon:
    """Learn a lexicon from ``seed_terms`` and rows with ``doc_id``, ``text`` and ``toxic``.

    Words with an abusive stem also become terms if they occur mostly in toxic documents. Words from
    clean documents that the lexicon would match are allowlisted as harmless. Entries are never
    truncated: more than ``max_entries`` of any type raises a ``ValueError``.
    """
    distinct_words = (
        f"array_distinct(regexp_extract_all(lower(text), {literal(WORD_PATTERN)}, 0))"
    )
    stem_exprs = (
        f"transform(filter(words, w -> length(w) >= {length}), w -> {_stem('w', length)})"
        for length in _STEM_LENGTHS
    )
    unit_expr = f"explode_outer(concat(words, {', '.join(stem_exprs)}))"
    occurrences = select(
        add_columns(labelled_docs, words=distinct_words),
        "doc_id",
        "toxic",
        unit=unit_expr,
    )
    unit_counts = settle(
        aggregate(
            occurrences, ["unit"], in_toxic="sum(toxic)", in_clean="sum(1 - toxic)"
        )
    )
    high_precision_units = unit_counts.filter(
        f"in_toxic >= {MIN_PRECISION} * (in_toxic + in_clean)"
    )
    abusive_units = _materialise_with_broadcast_hint(
        _select_abusive_units(labelled_docs, occurrences, high_precision_units)
    )

    words = select(
        unit_counts.filter("NOT endswith(unit, '~')"),
        "in_toxic",
        "in_clean",
        word="unit",
    )
    word_units = ", ".join(
        ["word", *(_stem("word", length) for length in _STEM_LENGTHS)]
    )
    candidates = add_columns(
        words.filter("in_toxic > in_clean"), unit=f"explode(array({word_units}))"
    )
    learned_terms = candidates.join(abusive_units, "unit").select("word")
    terms = [*map(str.lower, seed_terms), *_collect_entries(learned_terms, max_entries)]
    stems = _collect_entries(abusive_units.filter("endswith(unit, '~')"), max_entries)
    lexicon = Lexicon(
        {t: allowed_edits(t) for t in terms}, frozenset(s[:-1] for s in stems)
    )
    allowlist = _collect_entries(
        _build_allowlist(words.filter("in_clean > in_toxic"), lexicon), max_entries
    )
    return replace(lexicon, harmless=frozenset(allowlist))


def _stem(word: str, length: int = _STEM_LENGTHS[0]) -> str:
    return f"left({word}, {length}) || '~'"


def _materialise_with_broadcast_hint(units: DataFrame) -> DataFrame:
    """Materialise ``units`` and add a broadcast hint if the row count is small."""
    units, metrics = materialize_with_metrics(units, count="count(*)")
    return broadcast_if_small(units, metrics["count"])


def _collect_entries(entries: DataFrame, limit: int) -> list[str]:
    collected = sorted(entry for (entry,) in entries.distinct().take(limit + 1))
    if len(collected) > limit:
        raise ValueError(
            f"the lexicon needs over {limit} entries of a kind; raise max_entries"
        )
    return collected


def _select_abusive_units(
    labelled_docs: DataFrame, occurrences: DataFrame, unit_counts: DataFrame
) -> DataFrame:
    """Return units that stay significant after discounting co-occurrence with a stronger unit."""
    text_bytes = "coalesce(octet_length(text), 0)"
    toxic_share_expr = (
        f"coalesce((sum(toxic * {text_bytes}) + 1) / (sum({text_bytes}) + 2), 0.5)"
    )
    n_docs, base_rate = aggregate(
        labelled_docs, [], docs="count(*)", share=toxic_share_expr
    ).first()

    def log_likelihood_ratio(n_toxic: str) -> str:
        """Return SQL for the log-likelihood ratio of a unit's toxic rate against the base rate."""
        total = f"({n_toxic} + in_clean)"
        clean_term = f"coalesce(in_clean * ln(in_clean / ({total} * {literal(1 - base_rate)})), 0)"
        return f"{n_toxic} * ln({n_toxic} / ({total} * {literal(base_rate)})) + {clean_term}"

    min_llr = literal(math.log(n_docs + 1) + _EVIDENCE_MARGIN)
    significant_units = add_columns(
        unit_counts, strength=log_likelihood_ratio("in_toxic")
    ).filter(f"strength >= {min_llr}")
    top_stem = f"max(struct(strength, {_stem('unit')} AS stem)) OVER (PARTITION BY doc_id).stem"
    with_top_stem = add_columns(
        occurrences.filter("toxic = 1").join(
            _materialise_with_broadcast_hint(significant_units), "unit"
        ),
        leader=top_stem,
    )
    group_keys = ["unit", "in_toxic", "in_clean"]
    cooccurrences = aggregate(
        with_top_stem,
        [*group_keys, "leader"],
        uses="count(*)",
        docs="count(DISTINCT doc_id)",
    )
    max_cooccurrences = f"max(IF(leader = {_stem('unit')}, 1, uses))"
    unit_stats = aggregate(
        cooccurrences, group_keys, most=max_cooccurrences, docs="sum(docs)"
    ).filter(f"docs >= {MIN_DOCS}")
    adjusted_count = "(in_toxic - most + 1)"
    above_chance = (
        f"{adjusted_count} > {literal(base_rate)} * ({adjusted_count} + in_clean)"
    )
    return unit_stats.filter(
        f"{log_likelihood_ratio(adjusted_count)} >= {min_llr} AND {above_chance}"
    ).select("unit")


def _build_allowlist(words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return allowlist entries that stop ``lexicon`` matching ``words``, except its own terms."""

    def find_allowlist_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(lexicon)
        for batch in batches:
            non_terms = (
                word for word in batch["word"].to_pylist() if word not in lexicon.terms
            )
            entries = {
                matcher.clearing_entry(w)
                for w in non_terms
                if matcher.edits(w) is not None
            }
            yield pa.record_batch({"entry": pa.array(entries, pa.string())})

    return words.select("word").mapInArrow(find_allowlist_entries, "entry string")
