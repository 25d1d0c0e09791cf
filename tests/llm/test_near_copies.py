import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from starfold.llm import prefix_join, queries
from starfold.llm.near_copies import (
    drop_near_duplicates,
    find_near_duplicate_pairs,
    mark_near_duplicates,
)
from tests.llm.corpus import (
    ascii_lower,
    make_dataframe,
    edge_case_rows,
    random_text,
    read_rows,
    collect_results,
)
from tests.support import assert_same_rows


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choice(
            [[], ["the"], [f"x{rng.random()}"]]
        )
    return " ".join(words)


def make_near_duplicates():
    """Build star and chain clusters above and below the similarity thresholds, plus short texts."""
    rng = random.Random(0)
    texts = ["Tiny", "tiny\n", "tiny text", "É", "é", "a a a", "a a a a a a"]
    for seed in range(12):
        texts.append(base_text := random_text(10 + seed, 20 + 15 * seed))
        for _ in range(20):
            texts.append(
                apply_random_edits(
                    texts[-1] if seed % 2 else base_text, rng, rng.randrange(5)
                )
            )
    texts += [random_text(seed, 25, vocabulary=2) for seed in range(60)]
    texts += [random_text(99, num_words) for num_words in range(7, 15)]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(random_text(10, 20))]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def similar_pairs(shingle_sets, threshold):
    exact_threshold = Fraction(str(threshold))
    for a, b in combinations(sorted(set(shingle_sets) - {frozenset()}, key=len), 2):
        if len(a) >= threshold * len(b) - 1 and (overlap := len(a & b)):
            if (
                jaccard := Fraction(overlap, len(a) + len(b) - overlap)
            ) >= exact_threshold:
                yield a, b, float(jaccard)


def min_non_null(keys):
    return min((key for key in keys if key is not None), default=None)


def expected_components(rows, width, threshold):
    """Compare all pairs and return connected components as lists of ``(id, text, n_shingles)``."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    component_by_set = {shingle_set: {shingle_set} for shingle_set in shingle_sets}
    for a, b, _ in similar_pairs(shingle_sets, threshold):
        merged = component_by_set[a] | component_by_set[b]
        component_by_set.update(dict.fromkeys(merged, merged))
    components = {}
    for i, (row, shingle_set) in enumerate(zip(rows, shingle_sets)):
        components.setdefault(
            frozenset(component_by_set[shingle_set]) if shingle_set else i, []
        ).append((*row, len(shingle_set)))
    return components.values()


def labels(rows, width, threshold):
    return [
        (doc_id, n_shingles, min_non_null(member[0] for member in members))
        for members in expected_components(rows, width, threshold)
        for doc_id, _, n_shingles in members
    ]


@pytest.mark.parametrize(("width", "similarity"), [(3, 0.9), (5, 0.8), (1, 1.0)])
def test_components_match_brute_force(spark, many_tasks, width, similarity):
    marked_df = mark_near_duplicates(
        make_dataframe(spark, make_near_duplicates()), width, similarity
    )
    actual = collect_results(marked_df, "doc_id", "n_shingles", "component_id")
    assert_same_rows(actual, labels(make_near_duplicates(), width, similarity))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicates()
    shingle_sets = [shingles(text, 3) for _, text in rows]
    set_ids = {
        s: min_non_null(row[0] for row, other in zip(rows, shingle_sets) if other == s)
        for s in shingle_sets
    }
    result = find_near_duplicate_pairs(make_dataframe(spark, rows), 3, 0.7)
    expected_pairs = [
        (*sorted([set_ids[a], set_ids[b]]), jaccard)
        for a, b, jaccard in similar_pairs(shingle_sets, 0.7)
    ]
    assert_same_rows(result.pairs, expected_pairs)
    expected_members = [
        (doc_id, set_ids[s] if s else doc_id)
        for (doc_id, _), s in zip(rows, shingle_sets)
    ]
    assert_same_rows(
        collect_results(result.members, "doc_id", "set_id"), expected_members
    )


def test_deduplication_keeps_one_row_per_component(spark):
    docs = make_dataframe(spark, make_near_duplicates())
    deduplicated_df = drop_near_duplicates(docs)
    expected = [
        (min_non_null(row[0] for row in rows),)
        for rows in expected_components(make_near_duplicates(), 5, 0.8)
    ]
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(collect_results(deduplicated_df, "doc_id"), expected)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    base_text = random_text(0, 200)
    pair_counts = []
    original_verify = prefix_join._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(prefix_join, "_verify", verify_spy)
    marked_df = mark_near_duplicates(
        make_dataframe(
            spark, [(n, apply_random_edits(base_text, rng, 2)) for n in range(3000)]
        )
    )
    assert set(collect_results(marked_df, "component_id")) == {(0,)}
    assert sum(pair_counts) < 20 * 3000


def test_components_match_brute_force_on_sample_documents(spark, sample_dir):
    expected = labels(read_rows(sample_dir), 3, 0.9)
    assert_same_rows(queries.near_copy_components(spark, sample_dir), expected)
