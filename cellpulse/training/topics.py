"""Fit the topic model to labelled articles."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    rint,
    struct,
    zeroifnull,
)

from cellpulse.functions.text import string_array
from cellpulse.models import ModelError, TopicModel
from cellpulse.models.topics import MAX_LABELS
from cellpulse.operators.features import word_occurrences
from cellpulse.sources.scratch import materialize

# Weights are quantized to this step so that scores are exact regardless of summation order.
_WEIGHT_STEP = 1 / 1024


def train_topic_model(examples: DataFrame, smoothing: float = 1.0) -> TopicModel:
    """Fit multinomial naive Bayes to the labelled examples that are not held out, in one pass.

    All non-zero weights are kept. Most are small and can be dropped with `TopicModel.pruned`.
    """
    train_df = examples.filter(~col("held_out") & col("label").isNotNull())
    label_counts = dict(train_df.groupBy("label").count().take(MAX_LABELS + 1))
    if not 0 < len(label_counts) <= MAX_LABELS:
        raise ModelError(f"training needs examples of 1 to {MAX_LABELS} labels")
    term_counts = word_occurrences(train_df, ["label"]).groupBy("label", "term").count()
    weights = word_weights(
        materialize(term_counts, "word-counts"), list(label_counts), smoothing
    )
    weights = weights.filter(col("weight") != 0).drop("count")
    return TopicModel.of(label_biases(examples.sparkSession, label_counts), weights)


def label_biases(spark: SparkSession, label_counts: Mapping[str, int]) -> DataFrame:
    """Return (label, bias) rows, where the bias is the label's log prior."""
    total = sum(label_counts.values())
    biases = [
        math.log(n / total) // _WEIGHT_STEP * _WEIGHT_STEP
        for n in label_counts.values()
    ]
    schema = pa.schema({"label": "string", "bias": "double"})
    return spark.createDataFrame(
        pa.table([list(label_counts), biases], schema=schema)
    ).coalesce(1)


def word_weights(
    term_counts: DataFrame, labels: Sequence[str], smoothing: float
) -> DataFrame:
    """Return (label, term, count, weight) for every combination of label and term.

    `term_counts` holds materialized (label, term, count) rows. A weight is the log ratio of a
    term's observed count in a label to the count expected from the whole corpus, with `smoothing`
    added to both. Unlike plain additive smoothing, this does not penalize a small class for unseen
    terms.
    """
    label_totals = dict(term_counts.groupBy("label").sum("count").collect())
    corpus_total = max(sum(label_totals.values()), 1)
    shares = lit([label_totals.get(label, 0) / corpus_total for label in labels]).cast(
        "array<double>"
    )
    by_term = term_counts.groupBy("term").agg(
        F.sum("count").alias("total"),
        map_from_entries(collect_list(struct("label", "count"))).alias("by_label"),
    )
    label_shares = explode(map_from_arrays(string_array(labels), shares)).alias(
        "label", "share"
    )
    observed = zeroifnull(col("by_label")[col("label")])
    lift = (observed + smoothing) / (col("total") * col("share") + smoothing)
    weight = rint(log(lift) / _WEIGHT_STEP) * _WEIGHT_STEP
    return by_term.select("*", label_shares).select(
        "label", "term", observed.alias("count"), weight.alias("weight")
    )
