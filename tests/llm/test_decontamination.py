import re

import pytest
from pyspark.sql.functions import lit, sequence

from starfold.llm import keys, queries
from starfold.llm.decontamination import drop_contaminated, mark_contamination, winnow
from tests.llm.corpus import (
    ascii_lower,
    make_dataframe,
    edge_case_rows,
    random_text,
    collect_results,
    run_sql,
)
from tests.support import assert_same_rows

PASSAGE = random_text(50, 25)
ITEMS = [
    *((n, random_text(100 + n, 10 + 4 * n, vocabulary=3)) for n in range(12)),
    (20, PASSAGE),
    (20, PASSAGE),
    (21, PASSAGE.upper()),
    (22, "Lone!"),
    (22, "Été, ça VA"),
    (23, random_text(51, 8)),
    (24, "la " * 12),
    (None, "nobody owns this"),
    (25, None),
    (26, " ... "),
]
DOCS = [
    *((n, random_text(n, 3 * n, vocabulary=3)) for n in range(120)),
    (200, "lone"),
    (201, "alone; ÉTÉ ça va; Été-ça_va nobody owns this"),
    (202, f"x {random_text(51, 8)} y {random_text(51, 7)}"),
    (203, "la " * 400),
    (204, ", ".join(PASSAGE.split()[3:13])),
    (205, " ".join(PASSAGE.split()[3:12])),
    *edge_case_rows(PASSAGE),
]


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(text):
    item_ids_by_window = {}
    for item_id, item_text in ITEMS:
        words = tokenize(item_text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window.setdefault(words[start : start + 10], set()).add(item_id)
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for length in set(map(len, item_ids_by_window)):
        for start in range(len(words) - length + 1):
            if matched_ids := item_ids_by_window.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids - {None}
    starts = sorted(hit_positions - {n + 1 for n in hit_positions})
    ends = sorted({n + 1 for n in hit_positions} - hit_positions)
    return (
        len(words),
        len(hit_positions),
        list(zip(starts, ends)),
        sorted(item_ids),
        bool(hit_positions),
    )


@pytest.mark.parametrize("gram_words", [2, 7])
def test_mark_contamination_matches_brute_force(spark, gram_words):
    benchmark = make_dataframe(spark, ITEMS, "benchmark")
    marked = mark_contamination(
        make_dataframe(spark, DOCS), benchmark, gram_words=gram_words
    )
    actual = collect_results(
        marked, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    )
    assert_same_rows(actual, [(doc_id, *brute_force(text)) for doc_id, text in DOCS])


def test_drop_contaminated_keeps_clean_rows_without_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    clean = drop_contaminated(
        make_dataframe(spark, DOCS), make_dataframe(spark, ITEMS, "benchmark")
    )
    expected = [row for row in DOCS if not brute_force(row[1])[-1]]
    assert_same_rows(collect_results(clean, "doc_id", "text"), expected)


def test_empty_benchmark_produces_no_matches(spark):
    marked = mark_contamination(
        make_dataframe(spark, [(1, PASSAGE)]), make_dataframe(spark, [], "benchmark")
    )
    assert collect_results(marked, "n_words", "n_hit", "item_ids") == [(25, 0, [])]


def test_winnow_covers_all_windows_at_expected_density(spark):
    fingerprints = (
        spark.range(1).select(winnow(sequence(lit(1), lit(5009)), 10, 5)).first()[0]
    )
    assert [pos for fp in fingerprints for pos in range(fp.first, fp.last + 1)] == list(
        range(5000)
    )
    assert len(fingerprints) / 5000 == pytest.approx(2 / 7, rel=0.1)


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(sample_dir, queries.BENCHMARK_OVERLAP_SQL)
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
