"""Corpus preprocessing: filter toxic, duplicate and contaminated documents, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing ``documents``, ``labels`` and ``benchmark``. Every stage
except the last only filters rows.

Null text is treated as empty. Empty texts are deduplicated to a single row with no tokens. IDs may
be null or non-unique: each row is evaluated on its own text, and duplicate rows are reduced to one.
Texts are never truncated, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from starfold.llm.columns import sanitize_text
from starfold.llm.decontamination import drop_contaminated
from starfold.llm.exact_copies import drop_exact_duplicates
from starfold.llm.near_copies import drop_near_duplicates
from starfold.llm.piece_model import load_model
from starfold.llm.pieces import encode_texts
from starfold.llm.queries import read_corpus_table, read_training_labels
from starfold.llm.toxicity import drop_toxic, train_toxicity
from starfold.plans.staging import materialize_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring >= 0.5."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check."""
    encoded = encode_texts(docs, load_model(), with_decoded=True)
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == sanitize_text("text"),
    }
    return encoded.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to shared storage.

    A stage's intermediate tables are removed as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs
