"""Model evaluation on labelled texts. Unlabelled examples are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from cellpulse.models import SentimentModel, TopicModel
from cellpulse.operators.classify import with_sentiment, with_topic
from cellpulse.operators.ordered import running_totals
from cellpulse.sources.scratch import materialize


def confusion_matrix(examples: DataFrame, model: TopicModel) -> DataFrame:
    """Return the example count `n` per `label` and `predicted` topic, also normalized by each.

    On the diagonal, `label_share` is the recall and `predicted_share` is the precision.
    """
    predictions = with_topic(examples.filter(col("label").isNotNull()), model)
    grouped = predictions.groupBy("label", col("topic").alias("predicted"))
    counts = grouped.agg(count("*").alias("n"))
    return counts.withColumns(
        {
            f"{column}_share": col("n") / F.sum("n").over(Window.partitionBy(column))
            for column in ("label", "predicted")
        }
    )


def threshold_curve(examples: DataFrame, model: SentimentModel) -> DataFrame:
    """Compute the precision-recall and ROC curves, using each distinct margin as a `threshold`.

    There can be as many thresholds as examples, so the cumulative counts are computed in parallel.
    """
    scored = with_sentiment(examples.filter(col("is_positive").isNotNull()), model)
    thresholds = scored.groupBy((col("margin") + 0.0).alias("threshold")).agg(
        count_if("is_positive").alias("true_positives"),
        count_if(~col("is_positive")).alias("false_positives"),
    )
    count_columns = ["true_positives", "false_positives"]
    thresholds = materialize(thresholds, "thresholds")
    n_positives, n_negatives = thresholds.groupBy().sum(*count_columns).first()
    with_sort_key = thresholds.selectExpr("*", "1 AS rank", "0 - threshold AS depth")
    curve = running_totals(with_sort_key, [], ["depth"], ["rank", *count_columns])
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return curve.select(
        "rank",
        "threshold",
        true_positives,
        false_positives,
        (true_positives / (true_positives + false_positives)).alias("precision"),
        try_divide(true_positives, lit(n_positives or 0)).alias("recall"),
        try_divide(false_positives, lit(n_negatives or 0)).alias("false_positive_rate"),
    )
