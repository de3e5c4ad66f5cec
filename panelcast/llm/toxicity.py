"""Score documents for toxicity using fuzzy lexicon matching that tolerates misspellings.

Every word of a text is matched against the lexicon by :mod:`~panelcast.llm.fuzzy_trie`, each hit is
weighted by its context in :mod:`~panelcast.llm.abuse`, and logistic regression maps the total to a
probability. The lexicon and the coefficients are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    make_valid_utf8,
    xxhash64,
)

from panelcast.functions.expressions import literal
from panelcast.llm import arrays
from panelcast.llm.abuse import LexiconMatcher, Lexicon
from panelcast.llm.frames import settle
from panelcast.llm.lexicon import MAX_ENTRIES, learn_lexicon
from panelcast.operators.relational import aggregate, select

MAX_LABELS = 200_000

# Precision (inverse variance) of the prior that shrinks the coefficients towards their defaults.
_PRIOR_PRECISION = 0.1
_NEWTON_STEPS = 100

# Search grid for the per-edit discount, and the fraction of abuse assumed to be obfuscated.
_DISCOUNTS = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
_OBFUSCATED_FRACTION = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic model with log odds ``bias + slope * log(1 + evidence)``.

    With the defaults, one plain hit classifies a text as toxic, but a quoted hit does not.
    """

    lexicon: Lexicon
    bias: float = -3.0
    slope: float = 5.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    max_labels: int = MAX_LABELS,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_labels`` ids are sampled, taking those with the smallest hashes. An id with
    conflicting labels counts as toxic. Without labels, the model uses only the ``seed_terms``.
    Rows with duplicate ids all count, but a term needs three distinct ids. Null text is treated as
    empty. Raises if the lexicon has more than ``max_entries`` terms, stems or benign words.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND INT(toxic) IN (0, 1)")
    doc_labels = aggregate(valid_labels, ["doc_id"], toxic="max(INT(toxic))")
    sample = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    )
    labelled = settle(docs.select("doc_id", "text").join(sample, "doc_id"))
    base_model = ToxicityModel(learn_lexicon(labelled, seed_terms, max_entries))

    hits = labelled.select(
        "toxic", _match_lexicon(base_model.lexicon)["by_edits"].alias("weights")
    )
    binned = select(
        hits, "toxic", levels="transform(weights, weight -> round(log1p(weight), 1))"
    )
    groups = sorted(
        aggregate(binned, ["levels"], docs="count(*)", toxic="sum(toxic)").collect()
    )
    return (
        _calibrate_model(base_model, *map(np.array, zip(*groups)))
        if groups
        else base_model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_hits``, ``n_quoted``, ``evidence`` and ``score``, the probability of being toxic.

    Scoring reads only the text, in full, and needs no shuffle. Null text is treated as empty. Rows
    are scored independently, so duplicates are preserved. Other columns pass through, but result
    columns overwrite existing columns of the same name.
    """
    log_odds = (
        f"{literal(model.bias)} + {literal(model.slope)} * log1p(evidence.evidence)"
    )
    output_cols = {
        name: col(f"evidence.{name}") for name in ("n_hits", "n_quoted", "evidence")
    }
    output_cols["score"] = expr(f"1 / (1 + exp(-({log_odds})))")
    return docs.withColumn("evidence", _match_lexicon(model.lexicon)).withColumns(
        output_cols
    )


def _match_lexicon(lexicon: Lexicon) -> Column:
    @arrow_udf("n_hits long, n_quoted long, evidence double, by_edits array<double>")
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.concat_arrays(
                [matcher.read(texts[rows]) for rows in arrays.iter_slices(texts)]
            )

    return match_batches(make_valid_utf8("text"))


def _calibrate_model(
    model: ToxicityModel,
    log_weights: np.ndarray,
    n_docs: np.ndarray,
    n_toxic: np.ndarray,
) -> ToxicityModel:
    """Fit the edit discount and coefficients to grouped rows, augmented with obfuscated hits.

    Labelled abuse is rarely obfuscated, so a fraction of it is given one extra edit per hit.
    """
    n_obfuscated = _OBFUSCATED_FRACTION * n_toxic
    n_docs, n_toxic = (
        np.concatenate([n - n_obfuscated, n_obfuscated]) for n in (n_docs, n_toxic)
    )

    def fit_with_discount(discount: float) -> tuple[float, float, list[float]]:
        evidence = np.expm1(log_weights) @ discount ** np.arange(log_weights.shape[1])
        log_evidence = np.log1p(np.concatenate([evidence, discount * evidence]))
        coefs = _fit_logistic_regression(
            log_evidence, n_docs, n_toxic, [model.bias, model.slope]
        )
        log_odds = coefs[0] + coefs[1] * log_evidence
        return n_docs @ np.logaddexp(0, log_odds) - n_toxic @ log_odds, discount, coefs

    _, discount, coefs = min(map(fit_with_discount, _DISCOUNTS))
    return ToxicityModel(replace(model.lexicon, edit_discount=discount), *coefs)


def _fit_logistic_regression(
    log_evidence: np.ndarray,
    n_docs: np.ndarray,
    n_toxic: np.ndarray,
    prior: list[float],
) -> list[float]:
    """Fit a logistic regression to grouped rows using Newton's method with a bounded step size."""
    features = np.column_stack([np.ones_like(log_evidence), log_evidence])
    coefs = np.array(prior)
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (n_docs * probs - n_toxic) + _PRIOR_PRECISION * (
            coefs - prior
        )
        hessian = (features.T * n_docs * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_PRECISION * np.eye(2), gradient)
        coefs -= step / max(np.abs(step).max(), 1)
    return coefs.tolist()
