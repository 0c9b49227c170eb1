"""Fixture for a corpus large enough to evaluate classifiers on."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
