from unittest.mock import MagicMock

import pytest

from metricloom.session import CHECKPOINT_DIR, make_unique_path, get_shared_folder


def mock_session_without_checkpoint_dir(master: str) -> MagicMock:
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_unique_paths_use_configured_checkpoint_dir(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR, "hdfs://cluster.invalid/shared/")
    first, second = (make_unique_path(session, "job") for _ in range(2))
    assert first.startswith("hdfs://cluster.invalid/shared/job-") and first != second


def test_only_local_session_falls_back_to_temp_dir():
    local_session = mock_session_without_checkpoint_dir("local[2]")
    get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
            get_shared_folder(mock_session_without_checkpoint_dir(master))
