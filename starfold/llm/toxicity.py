"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

Spark selects cues (words and stems significantly overrepresented in toxic examples) and reduces
each example to a small bag of the sentences containing them. ``noisy_or`` fits the cue weights on
those bags. Scoring takes a single pass with no shuffle and also locates the offending sentences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    explode,
    log,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starfold.errors import require_positive_int
from starfold.llm import noisy_or
from starfold.llm.batches import (
    split_texts,
    hash64,
    build_list_array,
    map_slices,
    lengths_to_offsets,
    split_words,
)
from starfold.llm.columns import sanitize_text
from starfold.llm.keys import join_lookup, with_struct_fields
from starfold.plans.staging import materialize

# Cue selection thresholds: toxic example count, odds ratio and G statistic (p < 0.005). Without
# the odds ratio threshold, common words would qualify as cues in a large sample.
MIN_CUE_EXAMPLES = 2
MIN_CUE_ODDS = 3
MIN_CUE_EVIDENCE = 6.63

# Word prefixes of these lengths are also cue candidates, to cover forms unseen in training.
STEM_LENGTHS = (4, 5)

# A sentence ends at a newline, or at one of these characters followed by a space.
_SENTENCE_TERMINATORS = list(b".!?")
_SCORE_SCHEMA = "score double, offending array<struct<start:int,end:int,score:double>>"


class ToxicityModel(NamedTuple):
    """Cue hashes and weights, plus the bias and leak terms described in ``noisy_or``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak_logit: float


class TrainingConfig(NamedTuple):
    """Sample and vocabulary size limits, and the L2 regularization strength."""

    max_examples: int = 40_000
    max_cues: int = 5_000
    penalty: float = 0.01


class _CueSentences(NamedTuple):
    """The ``document`` index, code point span and matched cues of each sentence containing a cue."""

    document: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on at most ``config.max_examples`` labelled texts, sampled by ID hash.

    Labels with a null ID or value are ignored. Texts are deduplicated, and an ID or text with
    conflicting labels is treated as toxic. The model has no cues unless both classes are present.
    """
    require_positive_int("max_examples", config.max_examples)
    require_positive_int("max_cues", config.max_cues)
    valid_labels_df = labels.select(
        id_col, col(label_col).cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels_df = broadcast(
        _sample_labels(valid_labels_df, col(id_col), config.max_examples)
    )
    texts_df = docs.select(
        col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    labelled_df = join_lookup(texts_df, col("id"), sampled_labels_df, "inner")
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples_df = materialize(deduplicated_df)

    cues = _select_cue_words(examples_df, config.max_cues)
    bags = _collect_bags(examples_df, cues, config.max_examples)
    weights, bias, leak_logit = noisy_or.fit(bags, len(cues), config.penalty)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias, leak_logit)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a document-level ``score`` between 0 and 1 and the ``offending`` sentence spans.

    Spans are ``(start, end, score)`` with code point offsets. They cover sentences that reach the
    threshold, or the highest-scoring sentences if only the document as a whole reaches it. Scores
    depend only on the text. Texts without cues, including null and empty ones, get the model's
    leak probability regardless of length.
    """
    return with_struct_fields(
        docs, _score_text(sanitize_text(text_col), model, threshold)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows that ``score_toxicity`` scores below the threshold, leaving them unchanged."""
    return docs.filter(
        _score_text(sanitize_text(text_col), model, threshold)["score"] < threshold
    )


def _sample_labels(labels: DataFrame, key: Column, limit: int) -> DataFrame:
    deduplicated_df = labels.groupBy(key).agg(F.max("toxic").alias("toxic"))
    return materialize(deduplicated_df.orderBy(xxhash64(key), key).limit(limit))


def _select_cue_words(examples: DataFrame, max_cues: int) -> np.ndarray:
    """Select the tokens whose toxic rate most significantly exceeds the length-weighted base rate."""
    text_length = F.length("text")
    toxic = col("toxic")
    base_rate = examples.select(
        try_divide(F.sum(when(toxic, text_length)), F.sum(text_length))
    ).first()[0]
    if not base_rate or base_rate == 1:
        return np.empty(0, np.int64)

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(2 * observed * log(observed / (col("all") * expected_rate)))

    tokens = array_distinct(map_slices(_tokenize_texts, col("text"), "array<long>"))
    g_statistic = g_test_term(toxic, base_rate) + g_test_term(
        col("all") - toxic, 1 - base_rate
    )
    min_odds = MIN_CUE_ODDS * base_rate / (1 - base_rate)
    top_cues_df = (
        examples.select("toxic", explode(tokens).alias("word"))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count("*").alias("all"))
        .filter((toxic >= MIN_CUE_EXAMPLES) & (toxic > min_odds * (col("all") - toxic)))
        .filter(g_statistic > MIN_CUE_EVIDENCE)
        .orderBy(g_statistic.desc(), "word")
        .limit(max_cues)
    )
    return np.array([row.word for row in top_cues_df.collect()], np.int64)


def _collect_bags(
    examples: DataFrame, cues: np.ndarray, max_examples: int
) -> noisy_or.Bags:
    def build_bags(texts: pa.Array) -> pa.Array:
        matches = _find_cue_sentences(texts, cues)
        sentences = _group_into_lists(
            matches.cue, matches.sentence, len(matches.document)
        )
        return _group_into_lists(sentences, matches.document, len(texts))

    bags_df = examples.select(
        xxhash64("text").alias("order"),
        "toxic",
        map_slices(build_bags, col("text"), "array<array<int>>").alias("bag"),
    )
    # One ID can map to multiple texts, so apply the limit to the texts as well.
    table = bags_df.orderBy("order").limit(max_examples).toArrow()
    documents = table["bag"].combine_chunks()
    sentences = documents.flatten()
    return noisy_or.Bags(
        labels=table["toxic"].to_numpy(),
        document=pc.list_parent_indices(documents).to_numpy(),
        sentence=pc.list_parent_indices(sentences).to_numpy(),
        cue=sentences.flatten().to_numpy(),
    )


def _score_text(text: Column, model: ToxicityModel, threshold: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        matches = _find_cue_sentences(texts, model.cues)
        logits = model.bias + np.bincount(matches.sentence, model.weights[matches.cue])
        hazards = noisy_or.hazard(logits)
        doc_hazards = np.bincount(matches.document, hazards, len(texts))
        doc_scores = noisy_or.probability(
            noisy_or.hazard(model.leak_logit) + doc_hazards
        )
        sentence_scores = noisy_or.probability(hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, matches.document, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
        )
        is_offending = sentence_scores >= cutoffs[matches.document]
        spans = pa.StructArray.from_arrays(
            [matches.start, matches.end, sentence_scores], ["start", "end", "score"]
        )
        offending = _group_into_lists(
            spans.filter(is_offending), matches.document[is_offending], len(texts)
        )
        return pa.StructArray.from_arrays(
            [doc_scores, offending], ["score", "offending"]
        )

    return map_slices(score_batch, text, _SCORE_SCHEMA)


def _find_cue_sentences(texts: pa.Array, cues: np.ndarray) -> _CueSentences:
    sentences, first_sentence = split_texts(texts, _is_sentence_boundary)
    token_hashes, token_sentence_ids = _words(sentences)
    cue_indices = (
        pc.index_in(token_hashes, value_set=pa.array(cues)).fill_null(-1).to_numpy()
    )
    sentence_ids, inverse_indices = np.unique(
        token_sentence_ids[cue_indices >= 0], return_inverse=True
    )
    doc_indices = np.searchsorted(first_sentence, sentence_ids, "right") - 1
    offsets = lengths_to_offsets(pc.utf8_length(sentences)).astype(np.int32)
    doc_offsets = offsets[first_sentence[doc_indices]]
    start = offsets[sentence_ids] - doc_offsets
    end = offsets[sentence_ids + 1] - doc_offsets
    return _CueSentences(
        doc_indices, start, end, inverse_indices, cue_indices[cue_indices >= 0]
    )


def _is_sentence_boundary(byte: np.ndarray, following: np.ndarray) -> np.ndarray:
    is_terminator = np.logical_or.reduce(
        [byte == terminator for terminator in _SENTENCE_TERMINATORS]
    )
    return (byte == ord("\n")) | (is_terminator & (following == ord(" ")))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words and stems, and the source text index of each."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    vocabulary, token_ids, text_indices = split_words(normalized)
    hash_arrays = [hash64(vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        hash_arrays.append(
            hash64(stems.dictionary)[stems.indices.to_numpy()] + np.uint64(length)
        )
    return np.column_stack(hash_arrays)[token_ids].ravel().view(
        np.int64
    ), text_indices.repeat(len(hash_arrays))


def _tokenize_texts(texts: pa.Array) -> pa.Array:
    return _group_into_lists(*_words(texts), len(texts))


def _group_into_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists. The input must be sorted by parent index."""
    return build_list_array(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), values
    )
