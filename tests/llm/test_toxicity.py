import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellpulse.llm import queries, toxicity
from cellpulse.llm.subword_bag import SubwordClassifier
from tests.llm.corpora import with_conflicting_columns, table, words

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults, plus misspellings that never appear in the training data.
INSULTS = ["blorgface", "snivelwit", "grumbucket"]
MISSPELLED = ["blorgfaec", "sniiivelwit", "grumbuckett"]


def text(rng, insults=(), length=80):
    tokens = words(rng, length) + rng.choices(insults, k=length // 20 if insults else 0)
    rng.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(15)
    docs = [(n, text(rng, INSULTS if n % 5 == 0 else ())) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    docs += [(400, None), (401, ""), (None, "lost"), docs[0]]
    labels += [(400, 0), (401, None), (None, 1), (999, 1), labels[0]]
    return with_conflicting_columns(
        table(spark, docs), "toxic"
    ), with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text")


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(*examples)


def scores(spark, model, texts):
    scored_df = toxicity.score(
        with_conflicting_columns(table(spark, enumerate(texts)), "score"), model
    )
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


def test_detects_unseen_misspellings(spark, model):
    rng = random.Random(16)
    assert (
        scores(spark, model, [text(rng, MISSPELLED) for _ in range(50)]) >= 0.7
    ).mean() > 0.9
    assert scores(spark, model, [text(rng) for _ in range(50)]).max() < 0.3


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    rng = random.Random(17)
    toxic_suffix_text = text(rng, length=200_000) + " blorgface" * 12_000
    result = scores(
        spark,
        model,
        [None, "", "?!", "é", "BLORGFACE!", "BLORGFACE!", toxic_suffix_text],
    )
    assert result[0] == result[1] == result[2] < 0.3 and result[3] < 0.3
    assert result[4] == result[5] > 0.7 and result[6] > 0.7

    docs = with_conflicting_columns(
        table(spark, [(None, None), (1, "fine"), (2, "snivelwit")]), "score"
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [None, 1]
    assert toxicity.score(docs.limit(0), model).isEmpty()


def test_training_without_both_classes_falls_back_to_base_rate(spark, examples):
    docs, labels = examples
    assert scores(spark, toxicity.train(docs.limit(0), labels), ["blorgface"]) == [0.5]
    assert (
        scores(spark, toxicity.train(docs, labels.filter("toxic = 0")), ["blorgface"])
        < 0.01
    )


def test_training_sample_respects_row_and_byte_limits(examples, monkeypatch):
    monkeypatch.setattr(SubwordClassifier, "fit", lambda texts, *_: texts.to_pylist())
    assert len(toxicity.train(*examples, max_examples=50)) == 50
    assert 4_000 < len("".join(toxicity.train(*examples, max_bytes=5_000))) <= 5_000


def test_held_out_accuracy(spark, tables):
    result = queries.toxicity_scores(spark, str(tables / "sf0.1")).toArrow()
    held_out_mask = [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in result["doc_id"].to_pylist()
    ]
    assert result["held_out"].to_pylist() == held_out_mask
    labels = pq.read_table(tables / "sf0.1/labels.parquet")
    held_out = result.filter(held_out_mask).join(labels, "doc_id", join_type="inner")
    toxic, predicted = (
        held_out[name].to_numpy() == 1 for name in ("toxic", "predicted")
    )
    assert predicted[toxic].mean() > 0.9 and predicted[~toxic].mean() < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    shutil.copyfile(f"{corpus_dir}/documents.parquet", tmp_path / "documents.parquet")
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 3 == 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    original_df, flipped_df = (
        queries.toxicity_scores(spark, str(d)) for d in (corpus_dir, tmp_path)
    )
    assert sorted(original_df.collect()) == sorted(flipped_df.collect())
