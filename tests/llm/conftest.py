import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cellpulse.llm.queries import DEFAULT_PIECE_MODEL
from cellpulse.session import default_settings


@pytest.fixture(scope="session")
def corpus_dir(tables: Path) -> str:
    """Return the path to a sample corpus of 1,000 documents."""
    return str(tables / "sf0.01")


@pytest.fixture(scope="session")
def piece_model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)


@pytest.fixture
def many_small_tasks(spark: SparkSession, nothing_is_small: None) -> Iterator[None]:
    """Simulate a large input with many partitions, small Arrow batches and no broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with default_settings(spark, settings):
        yield
