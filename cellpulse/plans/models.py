"""Queries for the model lifecycle: import, training, evaluation and rollout."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellpulse.jobs.labels import PostLabels
from cellpulse.jobs.model_intake import install_sentiment_model, install_topic_model
from cellpulse.models import SentimentModel, TopicModel
from cellpulse.models.storage import save_model_table
from cellpulse.operators.classify import with_sentiment, with_topic
from cellpulse.operators.posts import assign_located_cells, project_geo
from cellpulse.plans import inputs, sql
from cellpulse.session import with_session_defaults
from cellpulse.sources.scratch import ScratchScope, materialize, scratch_path
from cellpulse.sources.tables import Source, read_table
from cellpulse.streaming.learning import OnlineSentiment, build_online_learning_job
from cellpulse.streaming.playback import get_backlog_batch_rows, split_by_range
from cellpulse.training import discovery, evaluation, sentiment, topics

PRUNING_THRESHOLD = 0.125
MIN_LEARNING_BATCHES = 4


@with_session_defaults
def load_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic model, save its usable weights for scoring, and return per-label stats."""
    return install_topic_model(spark, data_dir, scratch_path(spark, "topic-model"))


LOAD_TOPIC_MODEL_SQL = rf"""
SELECT label, bias, count(term) AS n_weights, count(*) FILTER (usable) AS n_usable,
       sqrt(coalesce(sum(weight * weight) FILTER (usable), 0)) AS norm
FROM (SELECT *, bias IS NOT NULL AND regexp_full_match(term, '[\p{{L}}\p{{N}}]+')
                AND term = lower(term) AND term NOT IN {sql.STOP_WORDS} AS usable
      FROM topic_labels FULL JOIN topic_weights USING (label))
GROUP BY ALL"""


@with_session_defaults
def load_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sentiment model as JSON, re-import it, and return a per-term validation report."""
    work_dir = scratch_path(spark, "sentiment-model")
    tables = (
        read_table(spark, data_dir, name) for name in ("term_idf", "sentiment_weights")
    )
    SentimentModel.of(*tables).save(f"{work_dir}/exported", "json")
    return install_sentiment_model(
        spark, f"{work_dir}/exported", f"{work_dir}/installed"
    )


LOAD_SENTIMENT_MODEL_SQL = r"""
SELECT term, idf, weight,
       CASE WHEN term <> lower(term)
              OR NOT regexp_full_match(term, '[\p{L}\p{N}]+ [\p{L}\p{N}]+') THEN 'bad_term'
            WHEN idf IS NULL THEN 'no_idf' WHEN weight IS NULL THEN 'no_weight' ELSE 'ok' END
         AS status,
       CASE WHEN status = 'ok' THEN idf * weight END AS effect
FROM term_idf FULL JOIN sentiment_weights USING (term)"""


@with_session_defaults
def fit_idf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the bigram IDF model, and return each term's IDF and document frequency."""
    examples_df = read_table(spark, data_dir, "sentiment_examples")
    idf_df = materialize(sentiment.fit_idf(examples_df), "document-frequencies")
    save_model_table(
        idf_df.select("term", "idf"), scratch_path(spark, "idf-model"), "term_idf"
    )
    return idf_df


FIT_IDF_MODEL_SQL = f"""
WITH training AS (SELECT * FROM sentiment_examples WHERE NOT held_out)
SELECT term, count(DISTINCT example_id) AS df,
       ln(((SELECT count(*) FROM training) + 1) / (df + 1)) AS idf
FROM {sql.pairs("training")} GROUP BY term"""


@with_session_defaults
def train_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a topic model, then reload it to score the held-out articles."""
    examples_df = read_table(spark, data_dir, "topic_examples")
    model_dir = scratch_path(spark, "trained-topics")
    topics.train_topic_model(examples_df).save(model_dir)
    scored_df = with_topic(
        examples_df.filter("held_out"), TopicModel.load(spark, model_dir)
    )
    return scored_df.select("example_id", "label", col("topic").alias("predicted"))


@with_session_defaults
def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment model, then reload it to score the held-out posts."""
    examples_df = read_table(spark, data_dir, "sentiment_examples")
    model_dir = scratch_path(spark, "trained-sentiment")
    sentiment.train_sentiment_model(examples_df).save(model_dir)
    scored_df = with_sentiment(
        examples_df.filter("held_out"), SentimentModel.load(spark, model_dir)
    )
    return scored_df.select("example_id", "is_positive", "margin", "sentiment")


@with_session_defaults
def online_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an online model on labelled posts streamed in ID order; return per-batch accuracy.

    The stream stops after each batch and restarts from its checkpoint and saved weights.
    """
    work_dir = scratch_path(spark, "online-sentiment")
    learner = OnlineSentiment(
        spark, f"{work_dir}/model", SentimentModel.load(spark, data_dir)
    )
    examples_df = read_table(spark, data_dir, "sentiment_examples")
    num_batches = max(
        MIN_LEARNING_BATCHES,
        math.ceil(examples_df.count() / get_backlog_batch_rows(spark)),
    )
    with ScratchScope(spark) as scope:
        source = Source(scope.path("inbox"))
        for batch_df in split_by_range(examples_df, "example_id", num_batches):
            batch_df.write.mode("append").parquet(source.path)
            build_online_learning_job(
                spark, source, learner, f"{work_dir}/checkpoint"
            ).catch_up()
    return learner.test_results()


@with_session_defaults
def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsupervised topic discovery on per-cell text and return each topic's top 10 terms."""
    return discovery.discover_topics(inputs.cells(spark, data_dir)).top_terms()


@with_session_defaults
def novel_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match topics discovered in both weeks' posts to the nearest known label; save novel ones."""
    raw_df = read_table(spark, data_dir, "raw_posts").union(
        read_table(spark, data_dir, "later_posts")
    )
    topic_model = TopicModel.load(spark, data_dir)
    with ScratchScope(spark) as scope:
        discovered_topics = discovery.discover_topics(
            assign_located_cells(project_geo(raw_df))
        )
        novelty_df = scope.keep(
            discovered_topics.novelty(topic_model), "compared-topics"
        )
    novelty_df.filter("novel").write.parquet(scratch_path(spark, "novel-topics"))
    return novelty_df


@with_session_defaults
def evaluate_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic confusion matrix on the labelled articles, with recall and precision."""
    examples_df = read_table(spark, data_dir, "topic_examples")
    return evaluation.confusion_matrix(examples_df, TopicModel.load(spark, data_dir))


EVALUATE_TOPIC_MODEL_SQL = f"""
WITH {sql.labelled("topic_examples")}
SELECT label, topic AS predicted, count(*) AS n,
       n / sum(count(*)) OVER (PARTITION BY label) AS label_share,
       n / sum(count(*)) OVER (PARTITION BY topic) AS predicted_share
FROM labelled WHERE label IS NOT NULL GROUP BY label, topic"""


@with_session_defaults
def evaluate_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the sentiment model on the labelled posts at every possible decision threshold."""
    examples_df = read_table(spark, data_dir, "sentiment_examples")
    return evaluation.threshold_curve(examples_df, SentimentModel.load(spark, data_dir))


EVALUATE_SENTIMENT_MODEL_SQL = f"""
WITH {sql.labelled("sentiment_examples")},
curve AS (
  SELECT DISTINCT dense_rank() OVER falling AS rank, margin AS threshold,
         count(*) FILTER (is_positive) OVER falling AS true_positives,
         count(*) FILTER (NOT is_positive) OVER falling AS false_positives
  FROM labelled WHERE is_positive IS NOT NULL WINDOW falling AS (ORDER BY margin DESC))
SELECT *, true_positives / (true_positives + false_positives) AS precision,
       true_positives / nullif(max(true_positives) OVER (), 0) AS recall,
       false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate
FROM curve"""


@with_session_defaults
def relabel_after_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each post's topic, then relabel with the model pruned at `PRUNING_THRESHOLD`."""
    posts_df = inputs.posts(spark, data_dir)
    topic_model = TopicModel.load(spark, data_dir)
    label_store = PostLabels(spark, scratch_path(spark, "post-labels"))
    label_store.roll_out(posts_df, topic_model)
    label_store.roll_out(posts_df, topic_model.pruned(PRUNING_THRESHOLD))
    return label_store.read()


RELABEL_AFTER_MODEL_CHANGE_SQL = f"""
WITH {sql.POSTS},
firsts AS (SELECT * FROM posts QUALIFY serial = min(serial) OVER (PARTITION BY post_id)),
pruned AS (SELECT * FROM topic_weights WHERE abs(weight) >= 0.125),
{sql.labelled("firsts", "earlier")}, {sql.labelled("firsts", "later", "pruned")}
SELECT post_id, earlier.topic AS old_topic, later.topic,
       if(earlier.topic = later.topic, 1, 2) AS revision
FROM earlier JOIN later USING (post_id)"""
