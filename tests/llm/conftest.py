"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from sellerbooks.session import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions: the operators run many small jobs, and three still expose partitioning bugs."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def as_on_a_cluster(spark, no_broadcast):
    """Force shuffle joins and disable AQE partition coalescing."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
