from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starfold.plans.parallel import map_concurrently
from starfold.plans.staging import (
    materialize,
    materialize_steps,
    scratch_folder,
    scratch_scope,
)


def folder_of(frame):
    return Path(urlparse(frame.inputFiles()[0]).path).parent


def test_scratch_scope_cleans_up_only_its_own_staging_dirs(spark):
    outer_dir = folder_of(materialize(spark.range(1)))
    with scratch_scope():
        scoped_dirs = list(
            map(folder_of, map_concurrently(spark, materialize, [spark.range(1)] * 2))
        )
        assert all(path.exists() for path in scoped_dirs)
    assert outer_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_materialize_steps_cleans_up_intermediate_results(spark):
    original_conf = spark.conf.getAll
    staging_dirs = []

    def run_steps():
        intermediate_df = materialize(spark.range(4))
        staging_dirs.append(folder_of(intermediate_df))
        return intermediate_df.distinct()

    assert materialize_steps(spark, run_steps).count() == 4
    assert not staging_dirs[0].exists() and spark.conf.getAll == original_conf


def test_staging_uses_session_checkpoint_dir(spark):
    path = scratch_folder(spark, "probe")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(root)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_staging_on_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "probe")
