"""Predefined reports that each apply one corpus operator to a full table in a data directory.

Where an operator returns text or tokens, the report returns counts and digests instead, which are
small enough to store and compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import literal, is_in
from panelcast.llm import (
    bpe,
    host_quality,
    packing,
    secret_scan,
    surrogates,
    toxicity,
    vocabulary,
)
from panelcast.llm.jaccard import jaccard_join
from panelcast.llm.neighbours import nearest_neighbours
from panelcast.llm.substring_dedup import remove_repeated_passages
from panelcast.llm.suffix_dedup import remove_repeated_bytes
from panelcast.operators.relational import select
from panelcast.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SURROGATE_KEY_SETTING = "spark.panelcast.surrogates.secret"
TOXICITY_THRESHOLD = 0.5

# Hold out 20% of the documents from training so that scores can be evaluated.
_HOLDOUT_PREDICATE = "crc32(STRING(doc_id)) % 5 = 0"


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of vocabulary file ``name``. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = load(spark, data_dir, "labels").filter(f"NOT ({_HOLDOUT_PREDICATE})")
    return toxicity.train_toxicity(load(spark, data_dir), labels)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of duplicate 200-byte substrings."""
    return select(
        remove_repeated_bytes(load(spark, data_dir)),
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans="BIGINT(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating 20-word passages, keeping first occurrences."""
    whitespace_pattern = literal(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")
    return select(
        remove_repeated_passages(load(spark, data_dir)),
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=f"sha2(trim(regexp_replace(text, {whitespace_pattern}, ' ')), 256)",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, predicted label and hit counts."""
    return select(
        toxicity.score_toxicity(
            load(spark, data_dir), train_toxicity_model(spark, data_dir)
        ),
        "doc_id",
        held_out=_HOLDOUT_PREDICATE,
        score="score",
        predicted=f"INT(score >= {literal(TOXICITY_THRESHOLD)})",
        n_hits="n_hits",
        n_quoted="n_quoted",
    )


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    vocab = vocabulary.load_tokenizer(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    pieces = packing.pack_documents(load(spark, data_dir), vocab)
    placement_columns = ("doc_tokens", "sequence_id", "offset", "source")
    return select(
        pieces,
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        *placement_columns,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocab = vocabulary.load_ranks(tokenizer_path(RANKS_FILE, tokenizer_dir))
    return select(
        bpe.encode(load(spark, data_dir), vocab, round_trip=True),
        "doc_id",
        n_tokens="BIGINT(size(ids))",
        ids_sha256="sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fixed-pattern match counts and digest, plus all detected spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = {
        f"n_{kind}": f"BIGINT(size(filter(secrets, s -> s.kind = {literal(kind)})))"
        for kind in secret_scan.PATTERNS
    }
    matches = f"filter(secrets, s -> {is_in('s.kind', secret_scan.PATTERNS)})"
    return select(
        secret_scan.scan_secrets(load(spark, data_dir)),
        "doc_id",
        **counts,
        base_sha256=f"sha2({format_spans(matches)}, 256)",
        spans=format_spans("secrets"),
    )


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the inserted entities.

    The key defaults to the Spark config ``spark.panelcast.surrogates.secret``. If neither is set,
    a publicly known key is used, which is only suitable for testing.
    """
    key = key or spark.conf.get(SURROGATE_KEY_SETTING, "not a secret")
    docs = load(spark, data_dir).select("doc_id", "text")
    pseudonymized = surrogates.replace_personal_data(docs, key)
    return select(
        pseudonymized, "doc_id", "text", "entities", n_entities="BIGINT(size(entities))"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_join(
        load(spark, data_dir), shingle_words=4, threshold=0.85, count_links=False
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, smoothed host failure rate and filter decision."""
    return select(
        host_quality.evaluate_host_quality(load(spark, data_dir)),
        "doc_id",
        *(signal for signal in host_quality.SIGNALS if signal != "n_lines"),
        base_failed="arrays_overlap(failed_rules, array('too_short', 'repetitive'))",
        kept="kept",
        host="host",
        host_failure_rate=f"host_rates[{literal(host_quality.ANY_RULE)}]",
        host_kept="host_kept",
    )
