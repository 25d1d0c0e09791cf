import pytest

import corpus_pipeline
from starfold.llm import queries
from starfold.plans.staging import materialize
from tests.llm.corpus import (
    make_dataframe,
    edge_case_rows,
    random_text,
    collect_results,
    write_corpus,
)
from tests.support import assert_same_rows

PIPELINE_QUERIES = [
    queries.piece_round_trip,
    queries.url_verdicts,
    queries.secret_spans,
    queries.benchmark_overlap,
    queries.exact_copy_groups,
    queries.near_copy_components,
    queries.personal_data_spans,
    queries.ring_shards,
    queries.toxicity_scores,
    queries.main_texts,
    corpus_pipeline.run,
]


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    # The insult and the benchmark passage are synthetic test data.
    passage = random_text(7000, 12)
    clean_rows = [(doc_id, random_text(100 + doc_id, 120)) for doc_id in range(200)]
    edge_cases = edge_case_rows(random_text(7001, 12))
    expected_drops = {
        "toxicity": [
            (doc_id, f"{random_text(100 + doc_id, 60)}. You snorf!")
            for doc_id in range(200, 240)
        ],
        "exact_dedup": [
            (300, clean_rows[0][1].replace(" ", "\n ")),
            edge_cases[1],
            edge_cases[3],
            edge_cases[4],
            edge_cases[7],
        ],
        "ngram_jaccard_join": [
            (301, clean_rows[1][1] + " more"),
            (302, clean_rows[2][1].upper()),
        ],
        "benchmark_decontamination": [(303, f"{random_text(7002, 50)} {passage}")],
    }
    remaining_rows = [
        *clean_rows,
        *(edge_cases[n] for n in (0, 2, 5, 6, 8, 9, 10)),
        *sum(expected_drops.values(), []),
    ]
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id in range(230)]
    corpus_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, passage)])

    docs = make_dataframe(spark, remaining_rows)
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        for row in expected_drops[name]:
            remaining_rows.remove(row)
        assert filtered_df.dtypes == docs.dtypes
        assert_same_rows(collect_results(filtered_df, "doc_id", "text"), remaining_rows)
        docs = filtered_df
    token_stats = collect_results(
        tokenize(spark, docs, corpus_dir), "doc_id", "n_tokens", "round_trips"
    )
    expected = [(doc_id, bool(text), True) for doc_id, text in remaining_rows]
    assert_same_rows(
        [
            (doc_id, n_tokens > 0, round_trips)
            for doc_id, n_tokens, round_trips in token_stats
        ],
        expected,
    )


@pytest.mark.parametrize("run", PIPELINE_QUERIES)
def test_empty_tables_return_empty_results(spark, tmp_path, run):
    assert run(spark, write_corpus(tmp_path)).collect() == []
