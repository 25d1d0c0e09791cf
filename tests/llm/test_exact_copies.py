import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, lit

from starfold.llm import keys, queries
from starfold.llm.columns import hash128
from starfold.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import make_dataframe, edge_case_rows, collect_results, run_sql
from tests.support import assert_same_rows

TEXTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "a b\n",
    "a b ",
    "A b",
    "a\xa0b",
    "b a",
]
DOCS = [
    *enumerate(TEXTS),
    *((500 - n, "crowd") for n in range(300)),
    *edge_case_rows("twice"),
]


def colliding_hash(text):
    return length(text) % 2


def expected_groups():
    groups = defaultdict(list)
    for doc_id, text in sorted(DOCS, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return groups.values()


@pytest.mark.parametrize("digest", [hash128, colliding_hash])
@pytest.mark.parametrize("broadcast_keys", [0, keys.MAX_BROADCAST_KEYS])
def test_deduplication_is_exact_despite_hash_collisions(
    spark, monkeypatch, digest, broadcast_keys
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast_keys)
    docs = make_dataframe(spark, DOCS).withColumn("kept", lit("stale"))
    marked = mark_exact_duplicates(docs, digest=digest)
    assert_same_rows(
        collect_results(marked, "doc_id", "text", "keep_id", "group_size", "kept"),
        [
            (*row, rows[0][0], len(rows), row[0] == rows[0][0])
            for rows in expected_groups()
            for row in rows
        ],
    )
    deduplicated = drop_exact_duplicates(docs, digest=digest)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_results(deduplicated, "doc_id", "text"),
        [rows[0] for rows in expected_groups()],
    )


def test_duplicate_groups_match_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(sample_dir, queries.EXACT_COPY_GROUPS_SQL)
    assert_same_rows(queries.exact_copy_groups(spark, sample_dir), expected)
