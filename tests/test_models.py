"""Tests for model loading, validation and installation. The invalid model files are synthetic."""

import math
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellpulse.jobs.model_intake import install_sentiment_model, install_topic_model
from cellpulse.models import ModelError, Models, SentimentModel
from cellpulse.operators.classify import score_texts
from cellpulse.plans import inputs
from tests.samples import collect_sorted_rows


@pytest.fixture
def folder(model_dir, tmp_path) -> Path:
    return shutil.copytree(model_dir, tmp_path / "models")


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "topic_labels",
            {"label": pa.array([], "string"), "bias": pa.array([], "double")},
        ),
        ("topic_labels", {"label": ["a", "a"], "bias": [0.0, 1.0]}),
        ("topic_labels", {"name": ["a"], "bias": [0.0]}),
        ("topic_weights", {"label": ["a"], "term": ["b"], "weight": ["heavy"]}),
        ("term_idf", {"term": ["a b"], "idf": [math.nan]}),
        ("sentiment_weights", {"term": ["a b", None], "weight": [1.0, 1.0]}),
    ],
)
def test_load_rejects_invalid_model_table(spark, folder, name, columns):
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    with pytest.raises(ModelError):
        Models.load(spark, str(folder))


def test_load_error_names_missing_or_malformed_json_file(spark, tmp_path):
    (tmp_path / "term_idf.json").write_text('{"term": "a b", "idf": 1}\n')
    with pytest.raises(ModelError, match="neither sentiment_weights"):
        SentimentModel.load(spark, str(tmp_path))
    (tmp_path / "sentiment_weights.json").write_text(
        '{"term": "a b", "weight": 1}\n{"term": "c'
    )
    with pytest.raises(ModelError, match="sentiment_weights.json"):
        SentimentModel.load(spark, str(tmp_path))


def test_install_rejects_duplicate_terms(spark, folder, tmp_path):
    pq.write_table(
        pa.table({"term": ["a b"] * 2, "idf": [1.0, 2.0]}), folder / "term_idf.parquet"
    )
    with pytest.raises(ModelError, match="more than one row"):
        install_sentiment_model(spark, str(folder), str(tmp_path / "installed"))


def test_installed_model_scores_match_source_models(spark, data_dir, tmp_path):
    install_topic_model(spark, data_dir, str(tmp_path))
    install_sentiment_model(spark, data_dir, str(tmp_path))
    source = Models.load(spark, data_dir)
    installed = Models.load(spark, str(tmp_path))

    rejected = pq.read_table(tmp_path / "rejected_weights.parquet")
    assert set(rejected["reason"].to_pylist()) == {
        "unknown_label",
        "stop_word",
        "not_a_token",
    }
    accepted_count = installed.topics.weights.local.num_rows
    assert accepted_count + rejected.num_rows == source.topics.weights.local.num_rows

    posts = inputs.posts(spark, data_dir)
    columns = ("post_id", "evidence", "margin")
    before, after = (
        collect_sorted_rows(score_texts(posts, *m), *columns)
        for m in (source, installed)
    )
    assert before == after
