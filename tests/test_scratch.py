"""Tests for resolving the storage location of intermediate tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from daybook.sources.scratch import CHECKPOINT_DIR_KEY, materialize, shared_root
from tests.support import values


def make_session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_intermediate_tables_are_written_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert values(materialized_df) == [0, 1, 2]
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_root(make_session_without_checkpoint_dir("yarn"))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_checkpoint_dir("local[2]")
    shared_root(session)
    assert (
        Path(*session.sparkContext.setCheckpointDir.call_args.args).parent == tmp_path
    )
