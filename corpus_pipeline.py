"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return documents with their input columns. Each result is checkpointed under
``spark.checkpoint.dir`` and read back, so a failure recomputes at most one stage.

Every stage processes texts of any length without truncation, ignores unused columns regardless of
their names, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import literal, quoted
from panelcast.llm import queries
from panelcast.llm.jaccard import jaccard_join
from panelcast.llm.packing import pack_documents
from panelcast.llm.secret_scan import scan_secrets
from panelcast.llm.substring_dedup import remove_repeated_passages
from panelcast.llm.toxicity import score_toxicity
from panelcast.llm.vocabulary import load_tokenizer
from panelcast.operators.relational import select
from panelcast.workspace import new_temp_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Rows are scored independently, including duplicates and rows with a null id. Rows with null
    text are kept.
    """
    scored = score_toxicity(
        _pack_metadata_columns(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return _unpack_metadata_columns(
        scored.filter(f"score < {literal(queries.TOXICITY_THRESHOLD)}"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Documents match at 80% Jaccard similarity of their five-word shingles. Rows that share an id are
    kept or dropped together, based on their maximum text value. Rows with a null id, null text or
    no words never match and are kept.
    """
    duplicates = jaccard_join(docs, count_links=False).filter("doc_id <> component_id")
    return _unpack_metadata_columns(
        _pack_metadata_columns(docs).join(duplicates, "doc_id", "left_anti"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of any 20-word span, and drop documents left empty as a result.

    Occurrences are ordered by id, so rows with a null id are dropped, and only the row with the
    maximum text value is kept for each id. Null text stays null.
    """
    deduplicated = remove_repeated_passages(
        _pack_metadata_columns(docs), carry=["others", "has_text"]
    )
    remaining_docs = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return _unpack_metadata_columns(
        remaining_docs, docs, text="IF(has_text, text, NULL)", changed="n_removed > 0"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, and null text stays null."""
    scanned = scan_secrets(_pack_metadata_columns(docs))
    return _unpack_metadata_columns(
        scanned, docs, text="redacted", changed="size(secrets) > 0"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences stratified by source, returning chunks with their token ids.

    Every row is packed, including duplicates and rows with a null id or source. Null text is
    treated as empty.
    """
    return pack_documents(
        docs, load_tokenizer(queries.tokenizer_path(queries.TOKENIZER_FILE))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = queries.load(spark, sf_dir)
    for name, stage in STAGES:
        path = new_temp_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _pack_metadata_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in ``others`` so stage outputs cannot overwrite them."""
    metadata_columns = ", ".join(
        quoted(name) for name in docs.columns if name != "text"
    )
    return select(
        docs,
        "doc_id",
        "text",
        has_text="text IS NOT NULL",
        others=f"struct({metadata_columns})",
    )


def _unpack_metadata_columns(
    df: DataFrame, docs: DataFrame, text: str = "text", changed: str = "false"
) -> DataFrame:
    """Restore the columns of ``docs`` with the new ``text``, updating ``n_chars`` if it changed."""
    columns = {name: f"others.{quoted(name)}" for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = f"IF({changed}, length({text}), others.n_chars)"
    return select(df, **columns)
