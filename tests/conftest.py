import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from cellpulse.models import Models
from cellpulse.session import build_session
from cellpulse.sources.lookup import MAX_ROWS_SETTING
from cellpulse.sources.schemas import SCHEMAS_BY_TABLE
from tests.samples import RAW_SCHEMA, make_edge_case_posts, make_raw_table

# Tests run many small plans once each, so the optimizing JIT compiler is not worth its overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a non-UTC session, since results must not depend on the time zone."""
    session = build_session(
        "cellpulse-tests",
        {
            "spark.master": "local[4]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tables: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest sample dataset and add the synthetic posts from `make_edge_case_posts`."""
    output_dir = tmp_path_factory.mktemp("data")
    for name in SCHEMAS_BY_TABLE:
        shutil.copyfile(
            tables / "sf0.001" / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
    sample_posts = pq.read_table(output_dir / "raw_posts.parquet").cast(RAW_SCHEMA)
    posts = pa.concat_tables([make_raw_table(make_edge_case_posts()), sample_posts])
    pq.write_table(posts, output_dir / "raw_posts.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def model_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic models small enough to verify predictions by hand."""
    output_dir = tmp_path_factory.mktemp("models")
    bigrams = ["good game", "bad rain", "rain good"]
    model_tables = {
        "topic_labels": {"label": ["weather", "sport"], "bias": [0.0, 0.0]},
        "topic_weights": {
            "label": ["sport", "weather", "weather", "retired"],
            "term": ["game", "rain", "the", "game"],
            "weight": [2.0, 1.5, 100.0, 50.0],
        },
        "term_idf": {"term": bigrams, "idf": [1.0, 2.0, 0.5]},
        "sentiment_weights": {"term": bigrams, "weight": [1.0, -1.0, 1.0]},
    }
    for name, columns in model_tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def models(spark: SparkSession, model_dir: str) -> Models:
    return Models.load(spark, model_dir)


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasting by treating every model and table as over the size threshold."""
    limits = {MAX_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in limits.items():
        spark.conf.set(key, value)
    yield
    for key in limits:
        spark.conf.unset(key)
