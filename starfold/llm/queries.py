"""Predefined ``(spark, data_dir)`` queries that run the corpus operators over full tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as ``<name>.parquet``. Large
outputs are reported as counts and SHA-256 digests, which makes runs easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
)

from starfold.llm.columns import sanitize_text
from starfold.llm.decontamination import mark_contamination
from starfold.llm.exact_copies import mark_exact_duplicates, squeeze_spaces
from starfold.llm.keys import join_lookup
from starfold.llm.main_text import extract_main_text
from starfold.llm.near_copies import mark_near_duplicates
from starfold.llm.personal_data import SEED_PATTERNS, find_personal_data
from starfold.llm.piece_model import load_model
from starfold.llm.pieces import encode_texts
from starfold.llm.secret_scan import BASE_RULES, find_secrets
from starfold.llm.sharding import assign_shards
from starfold.llm.toxicity import score_toxicity, train_toxicity
from starfold.llm.url_filter import UrlRule, classify_urls
from starfold.llm.urls import extract_path
from starfold.sources.tables import table_path

NUM_SHARDS = 40
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels. A fifth of the ids are held out for testing."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(docs, load_model(), with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its host's reputation.

    A page maps to the document whose id is the last number in its path. The page counts as bad if
    that document is labeled toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels")
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    path_numbers = regexp_extract_all(
        extract_path(sanitize_text("url")), lit("[0-9]+"), 0
    )
    doc_id = try_element_at(path_numbers, lit(-1)).try_cast("long")
    doc_outcomes = (
        labels.dropna(subset="doc_id").groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    )
    return classify_urls(
        pages, join_lookup(pages, doc_id, doc_outcomes, "inner"), URL_RULES
    ).select("page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the base kinds."""
    scanned = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *_span_summary_columns("secrets", [rule.kind for rule in BASE_RULES])
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS (
        SELECT row_number() OVER () AS line, id, is_item,
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
              UNION ALL SELECT item_id, true, text FROM benchmark)),
    lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND n > 0),
    words AS (
        SELECT line, id, is_item, len(words) AS size, unnest(words) AS word,
               unnest(range(len(words))) AS start
        FROM texts),
    windows AS (
        SELECT line, id, is_item, start, n, ahead[:n] AS wording
        FROM (SELECT *, list(word) OVER (PARTITION BY line ORDER BY start
                                         ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
              FROM words)
        JOIN lengths ON start + n <= size AND (NOT is_item OR n = least(size, 10))),
    hits AS (
        SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM (SELECT d.line, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word
              FROM windows d JOIN windows b USING (wording) WHERE b.is_item AND NOT d.is_item)
        GROUP BY line)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
           hits.line IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (line) WHERE NOT is_item"""


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id of each document's exact duplicates, after collapsing whitespace."""
    text_sha256 = sha2(squeeze_spaces(sanitize_text("text")), 256).alias("text_sha256")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", text_sha256
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_COPY_GROUPS_SQL = r"""
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(content) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
          FROM documents)
    WINDOW copies AS (PARTITION BY content)"""


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard >= 0.9 on three-word shingles)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = mark_near_duplicates(docs, shingle_words=3, similarity=0.9)
    return marked.select("doc_id", "n_shingles", "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the seed kinds."""
    scanned = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *_span_summary_columns("personal_data", list(SEED_PATTERNS))
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    The balancing criterion (``law``) is ``rows``: shard sizes differ by at most one row.
    ``grown_shard`` is null, since under bounded loads a key alone does not determine its shard.
    """
    text_bytes = sanitize_text("text").cast("binary")
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(manifest, NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic sentence spans; training excludes held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    sentence_spans = transform(
        "offending", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("offending"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _digest(parts: Column) -> Column:
    return sha2(array_join(parts, ","), 256)


def _span_summary_columns(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        array_join(format_spans(col(spans_col)), ",").alias("spans"),
    ]
