"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Texts with identical shingle sets are deduplicated first, and sets that provably have no match are
pruned. The rest go through the grouped prefix join in ``prefix_join``. No step introduces false
negatives; shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    monotonically_increasing_id,
    nvl,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starfold.llm.columns import row_key, unique_column_name, sanitize_text
from starfold.llm.exact_copies import select_first_per_group
from starfold.llm.keys import KeySet, join_lookup
from starfold.llm.prefix_join import (
    JaccardThreshold,
    find_similarity_components,
    find_similar_pairs,
)
from starfold.llm.shingles import shingle_set
from starfold.plans.staging import materialize, materialize_steps

# The frequency sample covers the fraction of a set that a match may lack, plus this margin. The
# value does not affect results: a larger sample costs more but prunes more texts.
FREQUENCY_SAMPLE_MARGIN = 0.15


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join over deduplicated shingle sets.

    ``members`` is the input plus ``set_id``, the smallest id with the same shingles. ``pairs`` has
    one row per similar pair of distinct sets: ``set_id``, ``other_id`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


class _CorpusProfile(NamedTuple):
    """The row ``key`` to set ``digest`` mapping, the distinct sets, and the join candidates."""

    rows: DataFrame
    sets: DataFrame
    suspects: DataFrame


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Two texts are connected if their full shingle sets (see ``shingles.shingle_set``) have a Jaccard
    similarity of at least ``similarity``. A null, empty or blank text matches nothing and keeps its
    own id. Each row is evaluated on its own text, regardless of its id; ``component_id`` is null
    only if all ids in the component are null.
    """
    assign_components = partial(
        _assign_components, docs, shingle_words, similarity, id_col, text_col
    )
    assignments = materialize_steps(docs.sparkSession, assign_components)
    labels = assignments.select("key", col("size").alias("n_shingles"), "component_id")
    defaults = {
        "n_shingles": zeroifnull("n_shingles"),
        "component_id": nvl("component_id", id_col),
    }
    return join_lookup(docs, row_key(id_col, text_col), labels).withColumns(defaults)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per component found by ``mark_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. All rows without words are kept.
    """
    key = row_key(id_col, text_col)
    cluster_col = unique_column_name("family", docs)
    assign_components = partial(
        _assign_components, docs, shingle_words, similarity, id_col, text_col
    )
    assignments = materialize_steps(docs.sparkSession, assign_components)
    duplicates = assignments.filter(col("component").isNotNull() | (col("copies") > 1))
    cluster_id = struct(
        "component", when(col("component").isNull(), col("digest")).alias("set")
    )
    clusters = materialize(duplicates.select("key", cluster_id.alias(cluster_col)))
    duplicate_keys = KeySet(clusters.select("key"))
    duplicate_docs = join_lookup(duplicate_keys.keep(docs, key), key, clusters)
    representatives = select_first_per_group(
        duplicate_docs, col(cluster_col), id_col, docs.columns
    )
    return duplicate_keys.drop(docs, key).unionByName(representatives)


def find_near_duplicate_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarityJoinResult:
    """Return all pairs underlying ``mark_near_duplicates``. Cost is at least linear in their count."""
    corpus = _profile_corpus(docs, shingle_words, similarity, id_col, text_col)
    pairs = find_similar_pairs(corpus.suspects, JaccardThreshold(similarity))
    set_ids = join_lookup(corpus.rows, col("digest"), corpus.sets).select(
        "key", "set_id"
    )
    members = join_lookup(docs, row_key(id_col, text_col), set_ids)
    node_set_ids = corpus.suspects.select("node", "set_id")
    pairs = join_lookup(pairs, col("node"), node_set_ids)
    sorted_ids = sort_array(array("set_id", "other_id"))
    return SimilarityJoinResult(
        members.withColumn("set_id", nvl("set_id", id_col)),
        join_lookup(pairs, col("other"), node_set_ids.toDF("other", "other_id")).select(
            sorted_ids[0].alias("set_id"), sorted_ids[1].alias("other_id"), "similarity"
        ),
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, similarity: float, id_col: str, text_col: str
) -> DataFrame:
    """Map the ``key`` of each row with words to its shingle set and its ``component``, if any."""
    corpus = _profile_corpus(docs, shingle_words, similarity, id_col, text_col)
    components = find_similarity_components(
        corpus.suspects, JaccardThreshold(similarity)
    )
    matched_sets = materialize(
        components.join(corpus.suspects.drop("size", "elements"), "node")
    )
    component_ids = matched_sets.groupBy("component").agg(
        F.min("set_id").alias("component_id")
    )
    labels = join_lookup(
        matched_sets.select("digest", "component"), col("component"), component_ids
    )
    sets = corpus.sets.join(labels, "digest", "left")
    sets = sets.withColumn("component_id", nvl("component_id", "set_id"))
    return join_lookup(corpus.rows, col("digest"), sets)


def _profile_corpus(
    docs: DataFrame, shingle_words: int, similarity: float, id_col: str, text_col: str
) -> _CorpusProfile:
    """Sample every text's shingles, then compute all shingles for one text per candidate set."""
    threshold = JaccardThreshold(similarity)
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        col(id_col).alias("set_id"),
        sanitize_text(text_col).alias("text"),
    )

    def compute_shingles(rows: DataFrame, sample_fraction: float) -> DataFrame:
        shingle_struct = shingle_set(col("text"), shingle_words, sample_fraction).alias(
            "set"
        )
        return rows.select("key", "set_id", shingle_struct).select(
            "key", "set_id", "set.*"
        )

    profiles = materialize(
        compute_shingles(texts, 1 - similarity + FREQUENCY_SAMPLE_MARGIN)
    ).filter("size > 0")
    first_row = F.min(struct(col("set_id").isNull(), "set_id", "key"))
    sets = materialize(
        profiles.groupBy("digest", "size").agg(
            first_row["set_id"].alias("set_id"),
            first_row["key"].alias("key"),
            count("*").alias("copies"),
        )
    )
    candidate_keys = KeySet(
        _filter_candidate_sets(sets, profiles, threshold).select("key")
    )
    candidates = compute_shingles(
        candidate_keys.keep(texts, col("key")).dropDuplicates(["key"]), 1.0
    ).select(
        monotonically_increasing_id().alias("node"),
        "set_id",
        "digest",
        "size",
        col("shingles").alias("elements"),
    )
    row_digests = profiles.select("key", "digest").distinct()
    return _CorpusProfile(row_digests, sets.drop("key"), materialize(candidates))


def _filter_candidate_sets(
    sets: DataFrame, profiles: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Prune sets that cannot reach the threshold because too many shingles are unique to them.

    Sampling the same part of the hash range across all texts gives a lower bound on that count.
    The bound is enough to prune most texts, so their remaining shingles are never shuffled.
    """
    set_hash = xxhash64("digest")
    unique_counts = (
        profiles.select(set_hash.alias("owner"), "shingles")
        .select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .filter(col("owner") == col("last"))
        .groupBy("owner")
        .count()
    )
    # Counts are keyed by a 64-bit hash, so they cannot be used to prune sets whose hashes collide.
    has_collision = count("*").over(Window.partitionBy("owner")) > 1
    can_match = zeroifnull("count") <= threshold.spare(col("size"))
    sets_with_counts = sets.withColumn("owner", set_hash).join(
        unique_counts, "owner", "left"
    )
    return sets_with_counts.withColumn("suspect", has_collision | can_match).filter(
        "suspect"
    )
