"""Tests for text quality signals, the beta prior and host-level filtering."""

import random
import re

import numpy as np
import pytest

from panelcast.llm.host_quality import (
    BetaPrior,
    evaluate_host_quality,
    compute_text_signals,
)
from tests.llm.brute_force import quality_signals
from tests.llm.support import (
    make_documents_df,
    generate_overlapping_texts,
    get_executed_plan,
    generate_words,
)
from tests.support import make_df, values

SCHEMA = "doc_id long, text string, source string"
GOOD = " ".join(generate_words(random.Random(0), 40))
BAD = "too short"


def test_signals_match_brute_force_without_python_udf_or_shuffle(spark):
    long_text = " ".join(generate_words(random.Random(1), 30_000))
    texts = generate_overlapping_texts(3) | {
        600: "a #\n\n \n \na #\nb <|>\na #\r\nb <|>"
    }
    texts[601] = f"{long_text} {long_text[:99]}"
    texts |= {602 + extra: "a " * (7 + extra) for extra in range(3)}
    signals_df = compute_text_signals(
        make_documents_df(spark, texts).selectExpr("*", "'host' AS source")
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [(doc_id, *quality_signals(texts[doc_id])) for doc_id in sorted(texts)]
    assert values(signals_df, "doc_id", *signal_cols) == expected
    assert not re.search(
        "Python|Pandas|InArrow|Exchange", get_executed_plan(signals_df)
    )


def test_fit_recovers_prior_from_hosts_of_unequal_size():
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    sums = (
        doc_counts.sum(),
        failure_counts.sum(),
        (doc_counts**2).sum(),
        (failure_counts**2 / doc_counts).sum(),
    )
    prior = BetaPrior.fit(len(doc_counts), *sums)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_drops_large_low_quality_host_and_keeps_small_sample_host(spark):
    hosts = {f"site{n}.example": (20 - n % 8, n % 8) for n in range(40)}
    hosts |= {"https://www.Spam.example/a": (4, 20), "spam.example:80": (4, 20)}
    hosts |= {"tiny.example": (1, 2), None: (1, 30)}
    rows = [
        (t, host)
        for host, (n_good, n_bad) in hosts.items()
        for t in [GOOD] * n_good + [BAD] * n_bad
    ]
    result_df = evaluate_host_quality(
        make_df(spark, SCHEMA, [(n, *row) for n, row in enumerate(rows)])
    )
    passing_df = result_df.where("size(failed_rules) = 0")
    assert (
        values(passing_df.where("NOT kept"), "host", "host_docs")
        == [("spam.example", 48)] * 8
    )
    assert result_df.where("kept").count() == passing_df.count() - 8
    (rates,) = values(passing_df.where("host = 'tiny.example'"), "host_rates")
    assert 0.2 < rates["any"] == rates["too_short"] < 0.5
    assert rates["symbols"] == 0


def fails_a_rule(text: str) -> bool:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = quality_signals(text)
    n_lines = sum(bool(line.split()) for line in text.split("\n"))
    repetitive = n_repeat_words > 0.3 * n_words or n_dup_lines > n_lines / 2
    garbled = n_symbols > 0.1 * n_words or not 2 * n_words <= word_chars <= 15 * n_words
    return n_words < 20 or repetitive or garbled


def test_failure_rates_and_filtering_match_python_reference(spark):
    rng, bad_texts = random.Random(2), [
        BAD,
        "# " * 30,
        "buy it now " * 20,
        GOOD + "\nmenu" * 9,
    ]
    hosts = {}
    for host in (f"site{i}" for i in range(200)):
        rate, n_docs = rng.betavariate(2, 6), rng.choice([1, 2, 3, 8, 40])
        hosts[host] = [
            rng.choice(bad_texts) if rng.random() < rate else GOOD
            for _ in range(n_docs)
        ]

    # Estimate the intraclass correlation (between-host share of variance) from the raw rates.
    doc_counts = np.array([len(texts) for texts in hosts.values()])
    failure_counts = np.array(
        [sum(map(fails_a_rule, texts)) for texts in hosts.values()]
    )
    mean = failure_counts.sum() / doc_counts.sum()
    chi_square = (doc_counts * (failure_counts / doc_counts - mean) ** 2).sum() / (
        mean * (1 - mean)
    )
    icc = (chi_square - (len(hosts) - 1)) / (
        (doc_counts - 1) * (1 - doc_counts / doc_counts.sum())
    ).sum()
    host_weights = doc_counts * icc / (doc_counts * icc + 1 - icc)
    smoothed_rates = dict(
        zip(
            hosts,
            host_weights * failure_counts / doc_counts + (1 - host_weights) * mean,
        )
    )
    assert any(
        raw_rate > 0.5 >= rate
        for raw_rate, rate in zip(failure_counts / doc_counts, smoothed_rates.values())
    )
    assert any(
        rate > 0.5 and GOOD in hosts[host] for host, rate in smoothed_rates.items()
    )

    rows = [(text, host) for host, texts in hosts.items() for text in texts]
    result_df = evaluate_host_quality(
        make_df(spark, SCHEMA, [(n, *row) for n, row in enumerate(rows)])
    )
    actual_rates, kept_flags = zip(
        *values(result_df, "host_rates['any']", "kept", order_by="doc_id")
    )
    assert actual_rates == pytest.approx([smoothed_rates[host] for _, host in rows])
    assert list(kept_flags) == [
        smoothed_rates[host] <= 0.5 and not fails_a_rule(text) for text, host in rows
    ]


def test_evaluates_every_edge_case_row(spark):
    rows = [
        (1, GOOD, "a"),
        (1, GOOD, "a"),
        (None, GOOD, ""),
        (2, None, None),
        (3, "# " * 30, "a"),
    ]
    docs_df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS host", "2 AS words", "3 AS kept"
    )
    assert values(
        evaluate_host_quality(docs_df), "doc_id", "host", "failed_rules", "kept"
    ) == [
        (None, None, [], True),
        (1, "a", [], True),
        (1, "a", [], True),
        (2, None, ["too_short"], False),
        (3, "a", ["repetitive", "symbols", "word_length"], False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_host_quality(make_df(spark, SCHEMA, [])).collect() == []
