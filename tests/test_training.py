"""Test model accuracy on held-out sample data and exact behaviour on synthetic examples."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, collect_set, xxhash64

from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.models import ModelError, SentimentModel, TopicModel
from cellpulse.operators.classify import with_topic
from cellpulse.operators.features import word_occurrences
from cellpulse.operators.posts import assign_located_cells, project_geo
from cellpulse.plans import models as plans
from cellpulse.sources.tables import read_table
from cellpulse.training import sentiment
from cellpulse.training.discovery import discover_topics
from cellpulse.training.evaluation import threshold_curve
from cellpulse.training.sentiment import compute_updated_weights, train_sentiment_model
from cellpulse.training.topics import train_topic_model
from tests.comparison import assert_same_rows
from tests.samples import (
    make_cells_df,
    make_data_dir,
    make_df,
    in_cell,
    make_post,
    collect_sorted_rows,
)


def test_topic_model_predicts_held_out_articles(spark, tables):
    predictions = plans.train_topic_model(spark, str(tables / "sf0.01"))
    assert predictions.selectExpr("avg(int(label = predicted))").first()[0] >= 0.65


@pytest.mark.parametrize("shards", [8, 640])
def test_sentiment_model_predicts_held_out_posts(spark, tables, monkeypatch, shards):
    monkeypatch.setattr(sentiment, "_MIN_SHARDS", shards)
    predictions = plans.train_sentiment_model(spark, str(tables / "sf0.01")).dropna()
    accuracy_expr = "avg(int(sentiment = if(is_positive, 'positive', 'negative')))"
    assert predictions.selectExpr(accuracy_expr).first()[0] >= 0.68


@pytest.mark.parametrize(
    ("table", "train"),
    [
        ("topic_examples", train_topic_model),
        ("sentiment_examples", train_sentiment_model),
    ],
)
def test_held_out_rows_and_partitioning_do_not_affect_model(
    spark, data_dir, table, train
):
    examples = read_table(spark, data_dir, table)
    train_df = examples.where(~col("held_out")).repartition(5)
    assert_same_rows(train(examples).weights.rows, train(train_df).weights.rows)


def test_training_does_not_prune_small_topic_weights(spark):
    texts = ["x " * 20 + "y " * 21, "x " * 21 + "y " * 20]
    model = train_topic_model(
        make_df(spark, label=["a", "b"], held_out=[False] * 2, text=texts)
    )
    weights = collect_sorted_rows(model.weights.rows, "weight")
    assert len(weights) == 4 and all(0 < abs(weight) < 0.03 for (weight,) in weights)


def test_online_model_adapts_to_concept_drift(spark, tmp_path, model_dir):
    examples = {
        "example_id": range(80),
        "is_positive": [False, True] * 40,
        "held_out": [False] * 80,
        "text": ["good game", "bad rain"] * 40,
    }
    input_dir = make_data_dir(tmp_path, model_dir, [], sentiment_examples=examples)
    results = plans.online_sentiment_stream(spark, input_dir)
    _, accuracy, initial_accuracy = zip(
        *collect_sorted_rows(results, "batch", "accuracy", "initial_accuracy")
    )
    assert (accuracy[0], accuracy[-1]) == (0, 1) and initial_accuracy == (0, 0, 0, 0)


def test_topic_training_raises_without_labels(spark, data_dir):
    with pytest.raises(ModelError):
        train_topic_model(
            read_table(spark, data_dir, "topic_examples").where("label IS NULL")
        )


@pytest.mark.parametrize("shards", [8, 640])
def test_update_is_passive_beyond_margin_and_corrects_misclassifications(
    spark, monkeypatch, shards
):
    monkeypatch.setattr(sentiment, "_MIN_SHARDS", shards)
    terms = ["all good", "so bad"]
    model = SentimentModel.of(
        make_df(spark, term=terms, idf=[2.0, 2.0]),
        make_df(spark, term=terms, weight=[1.0, 1.0]),
    )
    examples = make_df(
        spark,
        example_id=[1, 2],
        is_positive=[True, False],
        held_out=[False, False],
        text=terms,
    )
    # One shard updates the wrong weight from 1 to -0.5 and is averaged with seven unchanged shards.
    assert collect_sorted_rows(compute_updated_weights(examples, model)) == [
        ("all good", 1),
        ("so bad", 1 - 1.5 / 8),
    ]


def test_rates_are_null_for_class_without_examples(spark, models):
    examples = make_df(
        spark, is_positive=[True, True, None], text=["good game", "bad rain", "x"]
    )
    assert collect_sorted_rows(threshold_curve(examples, models.sentiment)) == [
        (1, 1.0, 1, 0, 1.0, 0.5, None),
        (2, -2.0, 2, 0, 1.0, 1.0, None),
    ]


def test_discovery_recovers_synthetic_topics_despite_spam_cell(spark):
    rng = random.Random(2)
    vocabularies = [
        [f"{prefix}{i}" for i in range(12)] for prefix in ("sea", "sky", "soil", "song")
    ]
    noise_terms = [f"filler{i}" for i in range(40)]
    texts = [
        rng.sample(vocabularies[i % 4], 3) + rng.sample(noise_terms, 4)
        for i in range(1200)
    ]
    rows = [
        make_post(i, i, in_cell(i, 0), " ".join(words)) for i, words in enumerate(texts)
    ]
    rows += [
        make_post(-1, 0, in_cell(-5, 0), "sea1 sky1 https://spam.example/sea2")
    ] * 600

    discovered = discover_topics(
        make_cells_df(spark, rows), n_topics=4, skip_links_and_mentions=True
    )
    terms = (
        discovered.top_terms(12)
        .groupBy("topic")
        .agg(collect_list("term").alias("terms"))
    )
    assert sorted(sorted(row.terms) for row in terms.collect()) == sorted(
        map(sorted, vocabularies)
    )
    unseen_df = make_df(
        spark, text=[" ".join(vocabulary[:2]) for vocabulary in vocabularies]
    )
    assert (
        len(
            set(collect_sorted_rows(with_topic(unseen_df, discovered.model()), "topic"))
        )
        == 4
    )

    reference_model = TopicModel.of(
        make_df(spark, label=["boats"], bias=[3.0]),
        make_df(spark, label=["boats"] * 12, term=vocabularies[0], weight=[1.0] * 12),
    )
    novelty_rows = collect_sorted_rows(
        discovered.novelty(reference_model), "nearest_label", "n_covered", "novel"
    )
    assert novelty_rows == [(None, 0, True)] * 3 + [("boats", 10, False)]


def test_discovery_assigns_all_cells_with_terms_and_finds_rare_topic(
    spark, tmp_path, model_dir
):
    rng = random.Random(4)
    common_terms = [f"common{i}" for i in range(800)]
    rare_terms = [f"rare{i}" for i in range(12)]
    texts = [rng.sample(common_terms, 10) for _ in range(4000)] + [
        ["alone"],
        ["the"],
        [],
    ]
    texts += [
        rng.sample(rare_terms, 4) + rng.sample(common_terms, 2) for _ in range(60)
    ]
    rows = (
        make_post(i, i, in_cell(i, 0), " ".join(words)) for i, words in enumerate(texts)
    )
    discovered = plans.discover_topics(spark, make_data_dir(tmp_path, model_dir, rows))
    terms_agg = collect_set("term").alias("terms")
    topics = discovered.groupBy("topic", "topic_cells").agg(terms_agg).collect()
    assert sum(topic.topic_cells for topic in topics) == len(texts) - 2
    assert any(len(set(topic.terms) & set(rare_terms)) == 10 for topic in topics)


def test_novel_topics_are_distinguished_from_known_topics(spark, tables):
    input_dir = str(tables / "sf0.1")
    topics = plans.novel_topics(spark, input_dir).collect()
    assert len({topic.nearest_label for topic in topics if not topic.novel}) >= 8

    raw_df = read_table(spark, input_dir, "raw_posts").union(
        read_table(spark, input_dir, "later_posts")
    )
    occurrences = word_occurrences(
        assign_located_cells(project_geo(raw_df)),
        [xxhash64(*CELL_COLUMNS).alias("cell")],
    ).toPandas()
    n_cells = occurrences.cell.nunique()
    assert sum(topic.n_cells for topic in topics) == n_cells
    novel_topics = [topic.terms.split() for topic in topics if topic.novel]
    term_cells = (
        occurrences[occurrences.term.isin(sum(novel_topics, []))]
        .groupby("term")
        .cell.agg(set)
    )

    def terms_cooccur(a, b):
        return len(term_cells[a] & term_cells[b]) >= max(
            20, 10 * len(term_cells[a]) * len(term_cells[b]) / n_cells
        )

    coherent_topics = [
        t
        for t in novel_topics
        if sum(terms_cooccur(*pair) for pair in combinations(t, 2)) > 22
    ]
    assert any(
        len(set(a + b + c)) == 30 for a, b, c in combinations(coherent_topics, 3)
    )


@pytest.mark.parametrize(("text", "terms"), [("alone", [(1, "alone")]), ("the", [])])
def test_discovery_handles_single_word_corpus(spark, text, terms):
    discovered = discover_topics(make_cells_df(spark, [make_post(1, 0, text=text)]))
    assert collect_sorted_rows(discovered.top_terms(), "topic_cells", "term") == terms
