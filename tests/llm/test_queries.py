"""Tests for the built-in report queries and the corpus pipeline on generated data."""

import hashlib
import random
import re
import string
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from panelcast.llm import queries
from panelcast.llm.toxicity import score_toxicity
from tests.llm import brute_force, test_neighbours
from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id, make_documents_df
from tests.llm.test_bpe import both
from tests.llm.test_packing import SCHEMA, assert_packing_complete
from tests.support import get_data_dir, make_df, values


def table(name: str, scale: str = "sf0.001") -> pd.DataFrame:
    return pd.read_parquet(f"{get_data_dir(scale)}/{name}.parquet")


def collect_query_rows(query, spark, scale: str = "sf0.001") -> list[tuple]:
    return sorted(map(tuple, query(spark, get_data_dir(scale)).collect()))


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def kept(items, removal_mask: list[bool]) -> list:
    return [
        item
        for item, is_removed in zip(items, removal_mask, strict=True)
        if not is_removed
    ]


def load_texts(scale: str) -> dict[int, str]:
    return table("documents", scale).set_index("doc_id").text.sort_index().to_dict()


@pytest.fixture(scope="module")
def texts():
    return load_texts("sf0.001")


def test_suffix_dedup(spark, texts):
    expected = [
        (
            doc_id,
            len(dup_mask),
            sum(dup_mask),
            len(brute_force.find_true_runs(dup_mask)),
            sha256(bytes(remaining)),
        )
        for doc_id, dup_mask in brute_force.mark_repeated_bytes(texts, 200).items()
        for remaining in [kept(texts[doc_id].encode(), dup_mask)]
    ]
    assert collect_query_rows(queries.suffix_dedup, spark) == expected


def test_substring_dedup(spark, texts):
    expected = [
        (
            doc_id,
            len(dup_mask),
            sum(dup_mask),
            sha256(" ".join(kept(brute_force.split_words(texts[doc_id]), dup_mask))),
        )
        for doc_id, dup_mask in brute_force.mark_repeated_words(texts, 20).items()
    ]
    assert collect_query_rows(queries.substring_dedup, spark) == expected


def test_toxicity_scores_on_held_out_labels(spark):
    scores = queries.toxicity_scores(spark, get_data_dir("sf0.1")).toPandas()
    assert (
        len(scores) == len(table("documents", "sf0.1"))
        and scores.score.between(0, 1).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(table("labels", "sf0.1"))
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_detects_held_out_toxicity_with_misspelled_lexicon_terms(spark):
    model = queries.train_toxicity_model(spark, get_data_dir("sf0.1"))
    rng = random.Random(0)

    def inject_typo(match: re.Match) -> str:
        word = match[0]
        position = rng.randrange(len(match[0]))
        if not word.lower().startswith(tuple(model.lexicon.stems)):
            return word
        replacement = rng.choice(
            string.ascii_lowercase.replace(word[position].lower(), "")
        )
        return word[:position] + replacement + word[position + 1 :]

    toxic_docs = (
        table("documents", "sf0.1").merge(table("labels", "sf0.1")).query("toxic == 1")
    )
    held_out = toxic_docs[
        [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in toxic_docs.doc_id]
    ]
    texts = {
        doc_id: re.sub(r"\w+", inject_typo, text)
        for doc_id, text in zip(held_out.doc_id, held_out.text)
    }
    predictions = values(
        score_toxicity(make_documents_df(spark, texts), model), "score >= 0.5"
    )
    assert np.mean(predictions) >= 0.85, (sum(predictions), len(predictions))


def test_mixture_packing(spark, texts):
    reference_encode = both(queries.TOKENIZER_FILE)[1]
    packed_counts = defaultdict(int)
    token_ids = {
        doc_id: np.array([*reference_encode(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    for doc_id, start, length, checksum, total, *_ in collect_query_rows(
        queries.mixture_packing, spark
    ):
        assert (start, total) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_bpe_round_trip(spark, texts):
    token_ids = {
        doc_id: both(queries.RANKS_FILE)[1](text) for doc_id, text in texts.items()
    }
    expected = [
        (
            n,
            len(token_ids[n]),
            sha256(" ".join(map(str, token_ids[n]))),
            sha256(texts[n]),
        )
        for n in token_ids
    ]
    assert collect_query_rows(queries.bpe_round_trip, spark) == expected


def test_secret_spans(spark):
    texts = load_texts("sf0.01")
    actual = collect_query_rows(queries.secret_spans, spark, "sf0.01")
    assert sum(row[1] for row in actual) > 0
    for (doc_id, text), row in zip(texts.items(), actual, strict=True):
        tokens = list(re.finditer('token = "([0-9a-f]{40})', text))
        spans = ",".join(
            f"assign:{t.start()}:{t.end()},hex:{t.start(1)}:{t.end()}" for t in tokens
        )
        assert row == (doc_id, len(tokens), 0, len(tokens), sha256(spans), spans)


def test_pii_surrogates(spark, texts):
    pii_pattern = r"\S+@\S+com|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) 555-\d{4}"
    actual = collect_query_rows(queries.pii_surrogates, spark)
    assert sum(count for *_, count in actual) > 0
    for text, (_, rewritten, _, count) in zip(texts.values(), actual, strict=True):
        originals = re.findall(pii_pattern, text)
        assert count == len(originals) and not any(
            value in rewritten for value in originals
        )
        assert originals or rewritten == text


def test_jaccard_components(spark, texts):
    expected = [row[:3] for row in brute_force.jaccard_rows(texts, 4, "0.85")]
    assert collect_query_rows(queries.jaccard_components, spark) == expected


def test_nearest_embeddings(spark):
    vectors = np.stack(
        table("embeddings", "sf0.1").sort_values("vec_id").embedding
    ).astype(float)
    expected = test_neighbours.brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    actual = [
        row[:3]
        for row in collect_query_rows(queries.nearest_embeddings, spark, "sf0.1")
    ]
    assert (
        len(actual) == len(expected) and test_neighbours.recall(actual, expected) >= 0.9
    )


def test_host_verdicts(spark, texts):
    actual = collect_query_rows(queries.host_verdicts, spark)
    for (doc_id, text), row in zip(texts.items(), actual, strict=True):
        signals = brute_force.quality_signals(text)
        failed = signals[0] < 20 or 100 * signals[4] > 30 * signals[0]
        assert row[:7] == (doc_id, *signals, failed) and not (failed and row[7])


def test_each_pipeline_stage_applies_its_transformation(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    # This is a fake credential used only for testing.
    extra_texts = [*EDGE_CASE_TEXTS, f'token = "{"5e" * 20}"']
    edge_cases_df = make_df(
        spark,
        schema,
        [(-n, text, None, None, None) for n, text in enumerate(extra_texts, 1)],
    )
    docs_df = (
        queries.load(spark, data_dir)
        .union(edge_cases_df)
        .selectExpr("*", "1 AS score", "2 AS others")
    )
    expected_dtypes = docs_df.dtypes
    snapshots = [index_by_doc_id(docs_df)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
        snapshots.append(index_by_doc_id(docs_df))
    raw, non_toxic, doc_deduped, span_deduped, redacted = (
        {n: row.text for n, row in s.items()} for s in snapshots
    )

    toxic_ids = set(
        values(
            queries.toxicity_scores(spark, data_dir).where("predicted = 1"), "doc_id"
        )
    )
    assert toxic_ids and non_toxic == {
        n: text for n, text in raw.items() if n not in toxic_ids
    }
    canonical_ids = {row[2] for row in brute_force.jaccard_rows(non_toxic, 5, "0.8")}
    assert doc_deduped == {n: non_toxic[n] for n in canonical_ids} != non_toxic
    for n, dup_mask in brute_force.mark_repeated_words(doc_deduped, 20).items():
        assert brute_force.split_words(span_deduped.get(n)) == kept(
            brute_force.split_words(doc_deduped[n]), dup_mask
        )
        assert any(dup_mask) or snapshots[3][n] == snapshots[2][n]
    secret_pattern = re.compile('(?<=token = ")[0-9a-f]{40}')
    assert (
        redacted
        == {
            n: text and secret_pattern.sub("[SECRET]", text)
            for n, text in span_deduped.items()
        }
        != span_deduped
    )
    assert all(
        row.n_chars == len(row.text) for n, row in snapshots[4].items() if n >= 0
    )
    pieces = corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    assert_packing_complete(
        pieces, [(n, row.text, row.source) for n, row in snapshots[4].items()], 1024
    )


def test_each_stage_handles_duplicate_rows_null_ids_and_long_text(spark):
    rng = random.Random(0)
    data_dir = get_data_dir("sf0.001")
    short_text, long_text = (
        " ".join(str(rng.randrange(10**6)) for _ in range(n)) for n in (30, 60_000)
    )
    rows = [
        (None, "no id", "a"),
        (1, short_text, "a"),
        (1, short_text, "a"),
        (2, long_text, None),
        (3, None, "a"),
    ]
    docs_df = make_df(spark, SCHEMA, rows)
    stages = dict(corpus_pipeline.STAGES)
    assert_packing_complete(
        stages.pop("packing")(spark, docs_df, data_dir).collect(), rows, 1024
    )
    for name, stage in stages.items():
        expected = rows[2:] if name == "substring_dedup" else rows
        assert (
            values(stage(spark, docs_df, data_dir), *docs_df.columns) == expected
        ), name


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        df = queries.load(spark, get_data_dir("sf0.001"), name)
        df.where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
