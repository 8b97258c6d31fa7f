"""Classify texts by topic and sentiment.

Models small enough to broadcast are applied map-side, with no shuffle, to batch or streaming input.
Larger models are joined on term, which requires a batch DataFrame or a micro-batch.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    try_element_at,
)
from pyspark.sql.types import ArrayType

from cellpulse.functions.text import sentiment_from_margin, string_array, tokens
from cellpulse.models import Models, SentimentModel, TopicModel, packed
from cellpulse.models.alphabet import spark_alphabet
from cellpulse.operators.features import bag_of_words, ngram_tokens, word_occurrences
from cellpulse.operators.ordered import top_per_group, top_within_partitions
from cellpulse.sources.lookup import LookupTable
from cellpulse.sources.scratch import materialize


def score_texts(
    df: DataFrame,
    topics: TopicModel | None = None,
    sentiment: SentimentModel | None = None,
    text: str = "text",
) -> DataFrame:
    """Add model scores for the `text` column, a string or an array of strings scored as one text.

    `evidence` holds the summed word weights per topic label, in sorted label order and excluding
    biases. `margin` is the sum of the bigram effects. `first_token` and `last_token` are the only
    other values needed to derive the scores of concatenated texts; both are null for a text with
    no tokens.
    """
    is_array = isinstance(df.schema[text].dataType, ArrayType)
    texts = col(text) if is_array else array(text)
    if any(model and model.shipped is None for model in (topics, sentiment)):
        return _score_by_join(df, texts, topics, sentiment)
    return _score_in_task(
        df, texts, topics and topics.shipped, sentiment and sentiment.shipped
    )


def _score_in_task(
    df: DataFrame,
    texts: Column,
    topics_bc: Broadcast | None,
    bigrams_bc: Broadcast | None,
) -> DataFrame:
    alphabet = spark_alphabet(df.sparkSession)

    @arrow_udf(packed.SCORE_SCHEMA)
    def text_scores(batch: pa.Array) -> pa.Array:
        return packed.score(
            batch,
            alphabet,
            topics_bc and topics_bc.value,
            bigrams_bc and bigrams_bc.value,
        )

    return df.withColumn("_scores", text_scores(texts)).select(*df.columns, "_scores.*")


def _score_by_join(
    df: DataFrame,
    texts: Column,
    topics: TopicModel | None,
    sentiment: SentimentModel | None,
) -> DataFrame:
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()), "texts")
    full_text = array_join(texts, " ")
    documents = indexed.select("_row", full_text.alias("text"))
    scored = indexed
    evidence = array().cast("array<double>")
    margin = lit(0.0)
    if topics:
        vectors = LookupTable(materialize(topics.word_vectors(), "word-vectors"))
        join_vectors = vectors.shuffle_to if topics.shipped is None else vectors.join_to
        words = join_vectors(word_occurrences(documents, ["_row"]), ["term"])
        sums = [F.sum(col("weights")[i]) for i in range(len(topics.biases))]
        totals = words.groupBy("_row").agg(array(*sums).alias("_evidence"))
        scored = scored.join(totals, "_row", "left")
        evidence = coalesce("_evidence", array_repeat(lit(0.0), len(sums)))
    if sentiment:
        bigrams = sentiment.effects.join_to(ngram_tokens(documents, ["_row"]), ["term"])
        totals = bigrams.groupBy("_row").agg(F.sum("effect").alias("_margin"))
        scored = scored.join(totals, "_row", "left")
        margin = coalesce("_margin", lit(0.0))
    return scored.withColumn("_tokens", tokens(full_text)).select(
        *df.columns,
        evidence.alias("evidence"),
        margin.alias("margin"),
        try_element_at("_tokens", lit(1)).alias("first_token"),
        try_element_at("_tokens", lit(-1)).alias("last_token"),
    )


def _label_scores(topics: TopicModel) -> Column:
    scores = (
        f"evidence[{i}] + {bias!r}D" for i, bias in enumerate(topics.biases.values())
    )
    return expr(f"array({', '.join(scores)})")


def top_topic(scored: DataFrame, topics: TopicModel) -> DataFrame:
    """Add `topic` and its `score` from `evidence`. Ties go to the label that sorts first."""
    max_score = array_max("_totals")
    position = array_position("_totals", max_score).cast("int")
    prediction_cols = {
        "topic": element_at(string_array(topics.biases), position),
        "score": max_score,
    }
    return (
        scored.withColumn("_totals", _label_scores(topics))
        .withColumns(prediction_cols)
        .drop("_totals")
    )


def sentiment_labels(scored: DataFrame) -> DataFrame:
    """Add `sentiment` from the sign of `margin`: positive, negative, or unknown if exactly zero."""
    return scored.withColumn("sentiment", sentiment_from_margin(col("margin")))


def topic_scores(
    df: DataFrame, keep_cols: Sequence[str], topics: TopicModel, text: str = "text"
) -> DataFrame:
    """Return one row per input row and model label, with `keep_cols`, `label` and `score`."""
    scores = map_from_arrays(string_array(topics.biases), _label_scores(topics))
    return score_texts(df, topics, text=text).select(
        *keep_cols, explode(scores).alias("label", "score")
    )


def with_topic(df: DataFrame, topics: TopicModel, text: str = "text") -> DataFrame:
    """Add `topic` and `score` columns. A text with no known words is scored on the biases alone."""
    labelled = top_topic(score_texts(df, topics, text=text), topics)
    return labelled.select(*df.columns, "topic", "score")


def with_sentiment(
    df: DataFrame, sentiment: SentimentModel, text: str = "text"
) -> DataFrame:
    """Add `margin` and `sentiment` columns."""
    labelled = sentiment_labels(score_texts(df, sentiment=sentiment, text=text))
    return labelled.select(*df.columns, "margin", "sentiment")


def with_labels(df: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """Add `topic` and `sentiment` columns, reading the text once for both models."""
    labelled = sentiment_labels(
        top_topic(score_texts(df, *models, text), models.topics)
    )
    return labelled.select(*df.columns, "topic", "sentiment")


def classify_cells(summaries: DataFrame, models: Models) -> DataFrame:
    """Add `topic` and `sentiment` to each summary, treating its `texts` as a single document."""
    return with_labels(summaries, models, "texts")


def topic_evidence(
    df: DataFrame, keep_cols: Sequence[str], topics: TopicModel, top_n: int = 3
) -> DataFrame:
    """Return `keep_cols`, `topic` and the `top_n` terms contributing most to each row's score."""
    labelled = with_topic(df, topics).withColumn("_row", monotonically_increasing_id())
    term_counts = bag_of_words(labelled, ["_row", *keep_cols, "topic"])
    positive_weights = (
        topics.scoring_weights()
        .filter("weight > 0")
        .withColumnRenamed("label", "topic")
    )
    weighted = topics.weights.part(positive_weights).join_to(
        term_counts, ["topic", "term"]
    )
    contributions = weighted.withColumn("contribution", col("tf") * col("weight"))
    order_by = [desc("contribution"), "term"]
    if topics.weights.is_small:
        # A broadcast join preserves partitioning, so a text's terms stay in the same partition.
        top_terms = top_within_partitions(
            contributions.drop("tf", "weight"), "_row", order_by, top_n
        )
    else:
        top_terms = top_per_group(contributions, ["_row"], order_by, top_n)
    return top_terms.select(*keep_cols, "topic", "rank", "term", "contribution")
