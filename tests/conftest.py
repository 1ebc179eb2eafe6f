from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.messy_feeds import write_messy_feeds


@pytest.fixture(scope="session")
def small_feeds() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def feeds() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_feeds(small_feeds: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_feeds(Path(small_feeds), data_dir)
    return str(data_dir)
