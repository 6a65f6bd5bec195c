"""Test checkpoint directories, temporary directories and materialization."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from liftworks.session import get_checkpoint_dir, materialize, create_temp_dir


def make_session_without_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session, _ = make_session_without_checkpoint_dir(master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_local_session_creates_checkpoint_dir():
    session, checkpoint_dirs = make_session_without_checkpoint_dir("local[4]")
    assert [get_checkpoint_dir(session)] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).is_dir()


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_session_without_checkpoint_dir("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_temp_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_temp_dir(spark, "trial")
    second = create_temp_dir(spark, "trial")
    assert first != second
    assert Path(first).parent == Path(get_checkpoint_dir(spark))


def test_materialized_rows_are_computed_once(spark):
    df = materialize(spark.range(3).selectExpr("current_timestamp()"))
    assert df.select("*").collect() == df.select("*").collect()
