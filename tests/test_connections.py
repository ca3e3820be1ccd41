"""Tests for scratch and checkpoint directory setup. All hostnames are dummy test values."""

import logging
from unittest.mock import MagicMock

import pytest

from clickmart.session import CHECKPOINT_SETTING, scratch_folder


def mock_session(master: str, checkpoint_dir: str | None = None) -> MagicMock:
    session = MagicMock(conf={CHECKPOINT_SETTING: checkpoint_dir})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = mock_session("yarn", "hdfs://storage.example/shared/")
    folders = {scratch_folder(session, "step") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith("hdfs://storage.example/shared/clickmart/")
        for folder in folders
    )
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_local_mode_sets_checkpoint_dir_when_missing():
    session = mock_session("local[2]")
    folder = scratch_folder(session, "step")
    assert folder.startswith(session.sparkContext.setCheckpointDir.call_args.args[0])
