"""Data directory fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tiny_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
