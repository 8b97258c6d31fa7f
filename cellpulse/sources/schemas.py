"""Explicit schemas for the input tables. Schema inference is never used."""

RAW_POSTS = (
    "id bigint, created_at timestamp, received_at timestamp, text string, "
    "geo struct<latitude: double, longitude: double>"
)
POST_LINES = "line_id bigint, received_at timestamp, payload string"
PLAIN_LINES = "payload string"
FEED_FILTERS = (
    "filter_id bigint, keywords array<string>, "
    "sw_lng double, sw_lat double, ne_lng double, ne_lat double"
)

TOPIC_LABELS = "label string, bias double"
TOPIC_WEIGHTS = "label string, term string, weight double"
TERM_IDF = "term string, idf double"
SENTIMENT_WEIGHTS = "term string, weight double"

TOPIC_EXAMPLES = "example_id bigint, label string, held_out boolean, text string"
SENTIMENT_EXAMPLES = (
    "example_id bigint, is_positive boolean, held_out boolean, text string"
)

SCHEMAS_BY_TABLE = {
    "raw_posts": RAW_POSTS,
    "later_posts": RAW_POSTS,
    "post_lines": POST_LINES,
    "feed_filters": FEED_FILTERS,
    "topic_labels": TOPIC_LABELS,
    "topic_weights": TOPIC_WEIGHTS,
    "term_idf": TERM_IDF,
    "sentiment_weights": SENTIMENT_WEIGHTS,
    "topic_examples": TOPIC_EXAMPLES,
    "sentiment_examples": SENTIMENT_EXAMPLES,
}
