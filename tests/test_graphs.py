import math
import random

import pytest

from starfold.plans import components
from starfold.plans.components import connected_components
from tests.support import assert_same_rows


def test_chain_and_star_components_spanning_multiple_tasks(
    spark, configure, many_tasks, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    monkeypatch.setattr(components, "BATCHES_IN_MEMORY", 1)
    chain = range(-100, 100)
    star = range(2**60, 2**60 + 150)
    edges = [
        *zip(chain, chain[1:]),
        *((star[70], leaf) for leaf in star),
        (500, 501),
        (501, 500),
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, (900, 900)], "a long, b long")
    )
    groups = (chain, star, (500, 501))
    assert_same_rows(
        actual, [(node, group[0], len(group)) for group in groups for node in group]
    )
