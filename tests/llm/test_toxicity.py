import random

import numpy as np
import pytest

from starfold.llm import noisy_or, queries
from starfold.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    make_dataframe,
    edge_case_rows,
    random_text,
    read_rows,
    collect_results,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

# These insults are synthetic test data.
INSULTS = ["snorf", "blägh", "grubnik"]


def make_example(doc_id):
    """Return a text and its toxic sentences. Every fifth text has one among its benign sentences."""
    rng = random.Random(doc_id)
    sentences = [
        f" {random_text(100 * doc_id + n, 8, vocabulary=300)}."
        for n in range(2 + doc_id % 9)
    ]
    toxic_sentence = (
        f" 😀 {random_text(-doc_id, 3, vocabulary=300)}, {rng.choice(INSULTS).upper()}!"
    )
    if doc_id % 5 == 0:
        sentences.insert(rng.randrange(len(sentences)), toxic_sentence)
    return "".join(sentences), [toxic_sentence] if doc_id % 5 == 0 else []


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        *((doc_id, make_example(doc_id)[0]) for doc_id in range(500)),
        *edge_case_rows("snorf"),
    ]
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(500)]
    labels += [
        (None, 1, 1),
        (1, 1, None),
        (5, 1, 0),
        (9001, 1, 0),
        (9002, 1, 0),
        (777_777, 1, 1),
    ]
    return train_toxicity(
        make_dataframe(spark, docs), make_dataframe(spark, labels, "labels")
    )


def test_learns_toxic_sentences_from_document_labels(spark, model):
    held_out = {doc_id: make_example(doc_id) for doc_id in range(1000, 1200)}
    scored_df = score_toxicity(
        make_dataframe(spark, ((k, text) for k, (text, _) in held_out.items())), model
    )
    for doc_id, text, score, spans in collect_results(
        scored_df, "doc_id", "text", "score", "offending"
    ):
        assert [text[start:end] for start, end, _ in spans] == held_out[doc_id][1]
        assert (score >= 0.5) == bool(spans)


def test_sentence_scores_combine_by_noisy_or(spark, model):
    scored_df = score_toxicity(
        make_dataframe(spark, [(1, "snorf. fine\ngrubnik"), (2, "")]), model, 0.0
    )
    (leak, _), (score, spans) = sorted(collect_results(scored_df, "score", "offending"))
    assert [span[:2] for span in spans] == [(0, 6), (12, 19)]
    assert 1 - score == pytest.approx(
        (1 - leak) * (1 - spans[0][2]) * (1 - spans[1][2])
    )


def test_edge_case_rows_are_classified_by_full_text_only(spark, model):
    rows = [*edge_case_rows("you snorf"), (1, "Harmless. " * 200_000)]
    actual = collect_results(
        drop_toxic(make_dataframe(spark, rows), model), "doc_id", "text"
    )
    assert_same_rows(actual, [row for row in rows if "snorf" not in (row[1] or "")])


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)], [(1, 1, 1)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, labels):
    docs = make_dataframe(spark, [(1, "snorf"), (2, None)])
    assert (
        drop_toxic(
            docs, train_toxicity(docs, make_dataframe(spark, labels, "labels"))
        ).count()
        == 2
    )


def test_training_sample_is_capped_at_max_examples(spark, monkeypatch):
    sample_sizes, original_fit = [], noisy_or.fit
    monkeypatch.setattr(
        noisy_or,
        "fit",
        lambda bags, *args: sample_sizes.append(len(bags.labels))
        or original_fit(bags, *args),
    )
    docs = make_dataframe(spark, ((n % 50, make_example(n)[0]) for n in range(200)))
    labels = make_dataframe(
        spark, ((doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(50)), "labels"
    )
    train_toxicity(docs, labels, TrainingConfig(max_examples=30))
    assert sample_sizes == [30]


def test_loss_gradient_matches_finite_differences():
    bags = noisy_or.Bags(
        *map(np.array, ([1, 0, 1], [0, 0, 1], [0, 0, 1, 2], [0, 1, 1, 0]))
    )

    def loss(w0, w1, bias, leak):
        logits = np.array([bias + w0 + w1, bias + w1, bias + w0, leak])
        a, b, c, no_leak = 1 / (1 + np.exp(logits))
        return -np.log((1 - a * b * no_leak) * c * no_leak * (1 - no_leak))

    params = np.array([0.7, 1.9, -2.0, -3.0])
    numerical_gradient = [
        (loss(*(params + step)) - loss(*(params - step))) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    assert noisy_or.loss_gradient(bags, params[:2], *params[2:]) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_rows(sample_dir, "labels")
    scored_rows = collect_rows(queries.toxicity_scores(spark, sample_dir))
    predictions = {row[0]: row[3] for row in scored_rows if row[1]}
    is_correct = [
        predictions[doc_id] == toxic
        for doc_id, _, toxic in labels
        if doc_id in predictions
    ]
    assert np.mean(is_correct) >= 0.9

    flipped_labels = [
        (doc_id, 1, 1 - toxic if doc_id in predictions else toxic)
        for doc_id, _, toxic in labels
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=read_rows(sample_dir), labels=flipped_labels
    )
    assert_same_rows(queries.toxicity_scores(spark, corpus_dir), scored_rows)
