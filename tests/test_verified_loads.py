"""Loads that partition a ratings file read back and verify the layout before committing."""

from unittest import mock

import pytest

from starfold.errors import IntegrityError
from starfold.jobs import layouts, ratings
from starfold.operators import partitioning
from tests.support import assert_same_rows


@pytest.fixture
def ratings_file(tmp_path):
    path = tmp_path / "ratings.dat"
    path.write_text("".join(f"{user}::7::3.5::0\n" for user in range(5)))
    return str(path)


def test_partitioning_and_verification_share_one_sort(spark, database, ratings_file):
    with mock.patch.object(
        partitioning, "with_ordinal", wraps=partitioning.with_ordinal
    ) as spy:
        layout = ratings.load_round_robin(spark, ratings_file, database.root, 2)
    assert spy.call_count == 1
    assert_same_rows(
        layout.select("userid", "part_id"), [(user, user % 2) for user in range(5)]
    )


def test_load_aborts_when_write_drops_row(spark, database, ratings_file, monkeypatch):
    real_store = layouts.store_layout

    def store_with_missing_row(change, name, placement):
        real_store(
            change, name, placement._replace(rows=placement.rows.filter("userid != 3"))
        )

    monkeypatch.setattr(layouts, "store_layout", store_with_missing_row)
    with pytest.raises(IntegrityError):
        ratings.load_round_robin(spark, ratings_file, database.root, 2)
    assert database.table_names() == []
