"""Validate incoming models and save their valid entries for the scoring jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, when, zeroifnull

from cellpulse.functions.text import STOP_WORDS, is_valid_ngram
from cellpulse.models import SentimentModel, TopicModel
from cellpulse.models.storage import require_unique, save_model_table
from cellpulse.sources.scratch import materialize


def install_topic_model(
    spark: SparkSession, source_path: str, target_path: str
) -> DataFrame:
    """Copy the labels and valid weights from `source_path` to the new directory `target_path`.

    Weights that can never affect a score are written to its `rejected_weights` table with a
    `reason`. Returns each label's `bias`, `n_weights`, `n_usable` and the L2 `norm` of its valid
    weights.
    """
    model = TopicModel.load(spark, source_path)
    require_unique(model.weights.rows, "topic_weights", "label", "term")
    rejection_reason = (
        when(~col("label").isin(list(model.biases)), "unknown_label")
        .when(col("term").isin(*STOP_WORDS), "stop_word")
        .when(~is_valid_ngram(col("term"), 1), "not_a_token")
    )
    checked_weights = model.weights.rows.withColumn("reason", rejection_reason)
    is_valid = col("reason").isNull()
    save_model_table(checked_weights.filter(~is_valid), target_path, "rejected_weights")
    model.with_weights(checked_weights.filter(is_valid).drop("reason")).save(
        target_path
    )

    label_stats = checked_weights.groupBy("label").agg(
        count("*").alias("n_weights"),
        count_if(is_valid).alias("n_usable"),
        sqrt(F.sum(when(is_valid, col("weight") * col("weight")))).alias("norm"),
    )
    return model.labels.rows.join(label_stats, "label", "full").select(
        "label",
        "bias",
        *(zeroifnull(name).alias(name) for name in label_stats.columns[1:])
    )


def install_sentiment_model(
    spark: SparkSession, source_path: str, target_path: str
) -> DataFrame:
    """Copy valid terms with both an IDF and a weight from `source_path` to the new `target_path`.

    Returns every term with its `idf`, `weight` and `status`: `bad_term` if the tokeniser cannot
    produce it, `no_idf`, `no_weight` or `ok`. For `ok` terms, `effect` is the contribution to the
    decision margin (idf * weight).
    """
    model = SentimentModel.load(spark, source_path)
    status = (
        when(~is_valid_ngram(col("term"), 2), "bad_term")
        .when(col("idf").isNull(), "no_idf")
        .when(col("weight").isNull(), "no_weight")
        .otherwise("ok")
    )
    terms = model.idf.rows.join(model.weights.rows, "term", "full").withColumn(
        "status", status
    )
    terms = materialize(terms, "sentiment-terms")
    require_unique(terms, "the sentiment model", "term")
    is_valid = col("status") == "ok"
    valid_terms = terms.filter(is_valid)
    SentimentModel.of(
        valid_terms.select("term", "idf"), valid_terms.select("term", "weight")
    ).save(target_path)
    return terms.withColumn("effect", when(is_valid, col("idf") * col("weight")))
