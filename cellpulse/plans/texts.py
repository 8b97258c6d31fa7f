"""Queries for per-post text features, scores and labels."""

from pyspark.sql import DataFrame, SparkSession

from cellpulse.analytics import health
from cellpulse.models import Models, SentimentModel, TopicModel
from cellpulse.models.sentiment import load_idf_model
from cellpulse.operators import classify, features
from cellpulse.plans import inputs, sql
from cellpulse.session import with_session_defaults

_LABELLED_POSTS = f"{sql.POSTS}, {sql.labelled('posts')}"


@with_session_defaults
def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's term frequencies, excluding stop words, as used by the topic model."""
    return features.bag_of_words(inputs.posts(spark, data_dir), ["post_id"])


BAG_OF_WORDS_SQL = f"""
WITH {sql.POSTS}
SELECT post_id, term, count(*) AS tf FROM {sql.words("posts")} GROUP BY serial, post_id, term"""


@with_session_defaults
def topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row against every label of the topic model."""
    topic_model = TopicModel.load(spark, data_dir)
    return classify.topic_scores(
        inputs.posts(spark, data_dir), ["post_id"], topic_model
    )


TOPIC_SCORES_SQL = f"""
WITH {_LABELLED_POSTS}
SELECT post_id, label, score FROM labelled_texts JOIN labelled_scores USING (text_id)"""


@with_session_defaults
def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's highest-scoring topic and its score."""
    scored_df = classify.with_topic(
        inputs.posts(spark, data_dir), TopicModel.load(spark, data_dir)
    )
    return scored_df.select("post_id", "topic", "score")


POST_TOPICS_SQL = f"WITH {_LABELLED_POSTS} SELECT post_id, topic, score FROM labelled"


@with_session_defaults
def topic_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each row's predicted topic."""
    topic_model = TopicModel.load(spark, data_dir)
    return classify.topic_evidence(
        inputs.posts(spark, data_dir), ["post_id"], topic_model
    )


TOPIC_EVIDENCE_SQL = f"""
WITH {_LABELLED_POSTS}
SELECT post_id, topic,
       row_number() OVER (PARTITION BY serial ORDER BY sum(weight) DESC, term)::INTEGER AS rank,
       term, sum(weight) AS contribution
FROM {sql.words("labelled")} JOIN topic_weights USING (term)
WHERE label = topic AND weight > 0 GROUP BY serial, post_id, topic, term QUALIFY rank <= 3"""


@with_session_defaults
def ngram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's bigrams with their positions, as used by the sentiment model."""
    return features.ngram_tokens(inputs.posts(spark, data_dir), ["post_id"])


NGRAM_TOKENS_SQL = f"SELECT id AS post_id, position, term FROM {sql.pairs('raw_posts')}"


@with_session_defaults
def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each row's in-vocabulary bigrams, using the stored IDF model."""
    idf_model = load_idf_model(spark, data_dir)
    return features.tfidf_features(
        inputs.posts(spark, data_dir), ["post_id"], idf_model
    )


TFIDF_FEATURES_SQL = f"""
WITH {sql.POSTS}
SELECT post_id, term, count(*) AS tf, count(*) * idf AS value
FROM {sql.pairs("posts")} JOIN term_idf USING (term) GROUP BY serial, post_id, term, idf"""


@with_session_defaults
def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's margin and sentiment label: positive, negative or unknown."""
    sentiment_model = SentimentModel.load(spark, data_dir)
    scored_df = classify.with_sentiment(inputs.posts(spark, data_dir), sentiment_model)
    return scored_df.select("post_id", "margin", "sentiment")


POST_SENTIMENT_SQL = (
    f"WITH {_LABELLED_POSTS} SELECT post_id, margin, sentiment FROM labelled"
)


@with_session_defaults
def model_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily vocabulary coverage, to detect when it needs retraining."""
    return health.model_coverage_daily(
        inputs.posts(spark, data_dir), Models.load(spark, data_dir)
    )


MODEL_COVERAGE_DAILY_SQL = f"""
WITH {sql.POSTS},
terms AS (
  SELECT serial, 'topic' AS model, term,
         term IN (SELECT term FROM topic_weights JOIN topic_labels USING (label)) AS known
  FROM {sql.words("posts")}
  UNION ALL
  SELECT serial, 'sentiment', term,
         term IN (SELECT term FROM term_idf JOIN sentiment_weights USING (term))
  FROM {sql.pairs("posts")}),
days AS (
  SELECT serial, {sql.period("received_at", 86400)}::DATE AS day,
         unnest(['topic', 'sentiment']) AS model
  FROM posts)
SELECT day, model, count(DISTINCT serial) AS n_rows, count(term) AS n_terms,
       count(*) FILTER (known) AS n_known,
       count(DISTINCT serial) - count(DISTINCT serial) FILTER (known) AS n_blind,
       first(term ORDER BY uses DESC, term) FILTER (NOT known) AS top_unknown
FROM (SELECT *, count(*) OVER (PARTITION BY day, model, term) AS uses
      FROM days LEFT JOIN terms USING (serial, model))
GROUP BY ALL"""
