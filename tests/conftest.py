"""Shared fixtures: one local Spark session and the test data folder.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1; it must be
set in the environment.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from farebox.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="farebox-tests-")
    session = local_session(app="farebox-tests", cores=8, checkpoint_dir=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
