"""Queries for topic, sentiment and term trends by location and time."""

from pyspark.sql import DataFrame, SparkSession

from cellpulse.analytics import terms, topics
from cellpulse.models import Models
from cellpulse.plans import inputs, sql
from cellpulse.session import with_session_defaults

_HOUR = sql.period("received_at", 3600)


@with_session_defaults
def classify_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cell's hourly text with a topic and sentiment, and count the posts that agree."""
    return topics.label_cells_hourly(
        inputs.cells(spark, data_dir), Models.load(spark, data_dir)
    )


CLASSIFY_CELLS_SQL = f"""
WITH {sql.CELLS},
hourly AS (SELECT *, {_HOUR} AS hour_start FROM cells),
joined AS (SELECT hour_start, cell_lat, cell_lng, {sql.summary_aggregates()} FROM hourly GROUP BY ALL),
{sql.labelled("joined", "whole")}, {sql.labelled("hourly", "alone")}
SELECT hour_start, cell_lat, cell_lng, n, whole.topic, whole.score, whole.margin, whole.sentiment,
       count(*) FILTER (alone.topic = whole.topic) AS same_topic,
       count(*) FILTER (alone.sentiment = whole.sentiment) AS same_sentiment
FROM whole JOIN alone USING (hour_start, cell_lat, cell_lng) GROUP BY ALL"""


@with_session_defaults
def cell_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in a cell's topic or sentiment between consecutive windows."""
    return topics.cell_label_changes(
        inputs.cells(spark, data_dir), Models.load(spark, data_dir)
    )


CELL_LABEL_CHANGES_SQL = f"""
WITH {sql.CELLS}, {sql.WINDOW_SUMMARIES}, {sql.labelled("summaries")}
SELECT b.window_end, b.cell_lat, b.cell_lng, a.topic AS old_topic, b.topic,
       a.sentiment AS old_sentiment, b.sentiment
FROM labelled a JOIN labelled b
  ON a.cell_lat = b.cell_lat AND a.cell_lng = b.cell_lng
 AND a.window_end + INTERVAL 2 SECOND = b.window_end
WHERE a.topic <> b.topic OR a.sentiment <> b.sentiment"""


@with_session_defaults
def topic_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume and sentiment counts per topic, by hour and by day."""
    models = Models.load(spark, data_dir)
    return topics.topic_sentiment_timeline(inputs.posts(spark, data_dir), models)


TOPIC_SENTIMENT_TIMELINE_SQL = f"""
WITH {sql.POSTS}, {sql.labelled("posts")}
SELECT period, period_start, topic, count(*) AS n,
       count(*) FILTER (margin > 0) AS n_positive, count(*) FILTER (margin < 0) AS n_negative,
       count(*) FILTER (margin = 0) AS n_unknown,
       count(*) / sum(count(*)) OVER (PARTITION BY period, period_start) AS share
FROM (SELECT *, unnest(['hour', 'day']) AS period,
             unnest([{_HOUR}, {sql.period("received_at", 86400)}]) AS period_start
      FROM labelled)
GROUP BY period, period_start, topic"""


@with_session_defaults
def area_topic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent topic, its lift, and the net sentiment for each 0.1-degree tile."""
    return topics.area_topic_map(
        inputs.cells(spark, data_dir), Models.load(spark, data_dir)
    )


AREA_TOPIC_MAP_SQL = f"""
WITH {sql.CELLS}, {sql.labelled("cells")},
counts AS (
  SELECT floor(cell_lat / 1000)::BIGINT AS area_lat, floor(cell_lng / 1000)::BIGINT AS area_lng,
         topic, count(*) AS topic_n, sum(sign(margin)) AS balance
  FROM labelled GROUP BY ALL)
SELECT area_lat, area_lng, (sum(topic_n) OVER area)::BIGINT AS n, topic, topic_n,
       topic_n / n / (sum(topic_n) OVER (PARTITION BY topic) / sum(topic_n) OVER ()) AS lift,
       sum(balance) OVER area / n AS mood
FROM counts WINDOW area AS (PARTITION BY area_lat, area_lng)
QUALIFY row_number() OVER (area ORDER BY topic_n DESC, topic) = 1"""


@with_session_defaults
def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top 10 terms by growth over the prior 24 hours, as filter candidates."""
    return terms.trending_terms(inputs.posts(spark, data_dir))


TRENDING_TERMS_SQL = f"""
WITH {sql.POSTS},
counts AS (
  SELECT {_HOUR} AS hour_start, term, count(DISTINCT serial) AS n
  FROM {sql.words("posts")} GROUP BY ALL),
compared AS (
  SELECT now.hour_start, now.term, now.n, coalesce(sum(past.n), 0)::BIGINT AS n_before
  FROM counts now LEFT JOIN counts past
    ON past.term = now.term AND past.hour_start < now.hour_start
   AND past.hour_start >= now.hour_start - INTERVAL 24 HOUR
  WHERE now.n >= 3 GROUP BY ALL)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, n DESC, term)::INTEGER
         AS rank,
       term, n, n_before, growth
FROM (SELECT *, 24 * n / (n_before + 24) AS growth FROM compared)
WHERE growth > 1 QUALIFY rank <= 10"""


@with_session_defaults
def area_signature_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF for each one-degree tile, to use as map captions."""
    return terms.area_signature_terms(inputs.cells(spark, data_dir))


AREA_SIGNATURE_TERMS_SQL = f"""
WITH {sql.CELLS},
placed AS (
  SELECT floor(cell_lat / 10000)::BIGINT AS area_lat, floor(cell_lng / 10000)::BIGINT AS area_lng,
         text
  FROM cells),
scored AS (
  SELECT area_lat, area_lng, term, count(*) AS tf,
         tf * ln(((SELECT count(DISTINCT (area_lat, area_lng)) FROM placed) + 1)
                 / (count(*) OVER (PARTITION BY term) + 1)) AS score
  FROM {sql.words("placed")} GROUP BY area_lat, area_lng, term)
SELECT area_lat, area_lng,
       row_number() OVER (PARTITION BY area_lat, area_lng
                          ORDER BY round(score, 9) DESC, term)::INTEGER AS rank,
       term, tf, score
FROM scored QUALIFY rank <= 5"""
