"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail, all its documents are rejected. A raw failure rate would reject
a small host for one bad page, so rates are shrunk towards a beta prior that is fitted to all
hosts. Only built-in Spark functions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.functions.expressions import literal, quoted, inline_rows
from panelcast.llm.frames import let, salted_join, settle
from panelcast.operators.relational import add_columns, aggregate, select

REPEAT_WINDOW = 8
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps each rule to a SQL predicate on the signals that is true when a document fails the rule.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}
ANY_RULE = "any"

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_SYMBOL_PATTERN = literal("[#*$%&|<>]")
_HOST_PATTERN = literal(r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)")


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on the failure rate, with a ``mean`` and a pseudo-count of ``strength``."""

    mean: float
    strength: float

    @classmethod
    def fit(
        cls,
        n_hosts: int,
        n_docs: int,
        n_failed: int,
        sum_sq_sizes: float,
        weighted_sq_rates: float,
    ) -> BetaPrior:
        """Fit the prior by the method of moments for hosts of unequal size (Kleinman, 1973).

        ``sum_sq_sizes`` sums the squared host sizes, and ``weighted_sq_rates`` sums size times
        squared rate. Without overdispersion between hosts, the strength equals the corpus size.
        """
        mean = n_failed / n_docs
        variance = mean * (1 - mean)
        excess_dispersion = (
            weighted_sq_rates - n_failed * mean - variance * (n_hosts - 1)
        )
        max_excess = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
        strength = (
            max_excess / excess_dispersion - 1
            if excess_dispersion > 0 and max_excess > 0
            else n_docs
        )
        return cls(mean, float(min(max(strength, 1), n_docs)))

    def shrink(self, n_failed_expr: str, n_docs_expr: str) -> str:
        """Return a SQL expression for the posterior mean failure rate."""
        prior_failures = literal(self.mean * self.strength)
        return f"({n_failed_expr} + {prior_failures}) / ({n_docs_expr} + {literal(self.strength)})"


def _count_repeated_words(words: str, ngram_size: int) -> str:
    """Return a SQL expression that counts the words covered by duplicate n-grams."""
    starts = f"sequence(1, size({words}) - {ngram_size - 1})"
    ngram = f"slice({words}, i, {ngram_size})"
    hashes = f"transform({starts}, i -> xxhash64({ngram}))"
    sorted_ngrams = f"sort_array(transform({starts}, i -> struct(array_join({ngram}, ' ') AS w, i)))"
    duplicates = "filter(ordered, (x, k) -> x.w = get(ordered, k - 1).w OR x.w = get(ordered, k + 1).w)"
    duplicate_starts = let(
        "ordered", sorted_ngrams, f"sort_array(transform({duplicates}, x -> x.i))"
    )
    increments = (
        f"transform(repeats, (i, k) -> least({ngram_size}, i - get(repeats, k - 1)))"
    )
    n_covered = let(
        "repeats",
        duplicate_starts,
        f"aggregate({increments}, 0L, (total, gain) -> total + gain)",
    )
    # If all hashes are distinct, no n-gram repeats, so most documents can skip the sort.
    return f"""CASE WHEN size({words}) <= {ngram_size} THEN 0L
        WHEN size(array_distinct({hashes})) = size({words}) - {ngram_size - 1} THEN 0L
        ELSE {n_covered} END"""


def compute_text_signals(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and the counts listed in ``SIGNALS`` for each row.

    ``host_column`` may hold hostnames or URLs. Blank lines are not counted.
    """
    text = "coalesce(text, '')"
    parsed = select(
        docs,
        "doc_id",
        host=f"nullif(regexp_extract(lower(trim({quoted(host_column)})), {_HOST_PATTERN}), '')",
        words=f"regexp_extract_all({text}, {_WORD_PATTERN}, 0)",
        lines=f"filter(split({text}, '\\n'), line -> line RLIKE {_WORD_PATTERN})",
        n_symbols=f"BIGINT(regexp_count({text}, {_SYMBOL_PATTERN}))",
    )
    return select(
        parsed,
        "doc_id",
        "host",
        n_words="BIGINT(size(words))",
        word_chars="BIGINT(length(concat_ws('', words)))",
        n_symbols="n_symbols",
        n_lines="BIGINT(size(lines))",
        n_dup_lines="BIGINT(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_count_repeated_words("words", REPEAT_WINDOW),
    )


def host_rates(checked_docs: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Aggregate the ``failed_rules`` column by ``host`` into ``host_docs`` and ``host_rates``.

    ``host_rates`` maps each rule to its shrunk failure rate, and ``any`` to that across all rules.
    """
    predicates = {
        rule: f"array_contains(failed_rules, {literal(rule)})" for rule in rules
    }
    predicates[ANY_RULE] = "size(failed_rules) > 0"
    count_columns = {rule: f"failed_{index}" for index, rule in enumerate(predicates)}
    count_exprs = {
        count_columns[rule]: f"count_if({predicate})"
        for rule, predicate in predicates.items()
    }
    docs_with_host = checked_docs.filter("host IS NOT NULL")
    host_counts = settle(
        aggregate(docs_with_host, ["host"], host_docs="count(*)", **count_exprs)
    )

    unpivot_expr = inline_rows(
        {"rule": literal(rule), "failed": name} for rule, name in count_columns.items()
    )
    moments = aggregate(
        select(host_counts, "host_docs", unpivot_expr),
        ["rule"],
        hosts="count(*)",
        docs="sum(host_docs)",
        failed="sum(failed)",
        squares="sum(pow(host_docs, 2))",
        rates="sum(pow(failed, 2) / host_docs)",
    )
    rate_entries = ", ".join(
        f"{literal(rule)}, {BetaPrior.fit(*sums).shrink(count_columns[rule], 'host_docs')}"
        for rule, *sums in sorted(moments.collect())
    )
    return select(
        host_counts,
        "host",
        "host_docs",
        host_rates=f"map({rate_entries})::MAP<STRING, DOUBLE>",
    )


def evaluate_host_quality(
    docs: DataFrame,
    host_column: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's signals, ``failed_rules``, host failure rates, ``host_kept`` and ``kept``.

    A host is kept unless its shrunk document failure rate exceeds ``max_failure_rate``. A
    document is kept if its host is kept and it passes every rule.

    Null text is treated as empty. Rows without a host are evaluated on the rules alone. Duplicate
    rows are each counted and returned, ``doc_id`` is only passed through, and other columns are
    ignored. Text is never truncated.
    """
    rule_exprs = ", ".join(
        f"IF({predicate}, {literal(rule)}, NULL)" for rule, predicate in rules.items()
    )
    signals = settle(compute_text_signals(docs, host_column))
    checked_docs = add_columns(
        signals, failed_rules=f"array_compact(array({rule_exprs}))"
    )
    docs_with_rates = salted_join(
        checked_docs, host_rates(checked_docs, list(rules)), "host", "doc_id", "left"
    )
    host_passes = f"coalesce(host_rates[{literal(ANY_RULE)}] <= {literal(max_failure_rate)}, true)"
    return add_columns(
        docs_with_rates,
        host_kept=host_passes,
        kept=f"{host_passes} AND size(failed_rules) = 0",
    )
