"""Fit the IDF weights and the passive-aggressive sentiment classifier.

The classifier is PA-I of Crammer et al., "Online Passive-Aggressive Algorithms" (2006). It is
sequential, so training is distributed with iterative parameter mixing (McDonald et al., 2010):
shards train in parallel from the same weights, and each term's updates are averaged over the
shards that contain it. Rare terms are therefore learned equally well regardless of shard count.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from cellpulse.models import SentimentModel
from cellpulse.operators.features import count_bigrams, tfidf_features
from cellpulse.sources import schemas
from cellpulse.sources.lookup import LookupTable
from cellpulse.sources.scratch import ScratchScope, materialize
from cellpulse.sources.tables import create_empty_df

_MIN_SHARDS = 8
_TEXT_BYTES_PER_SHARD = 16 << 20
# Pseudo-count of zero updates in each term's average, so one shard counts less than many agreeing.
_ZERO_UPDATE_VOTES = 7


def fit_idf(examples: DataFrame) -> DataFrame:
    """Return `term`, `df` and `idf` = ln((N + 1) / (df + 1)) per bigram in the training split."""
    documents = examples.where(~col("held_out"))
    n_documents = documents.agg(count("*")).scalar()
    frequencies = (
        count_bigrams(documents, []).groupBy("term").agg(count("*").alias("df"))
    )
    return frequencies.withColumn("idf", log((n_documents + 1) / (col("df") + 1)))


def train_sentiment_model(
    examples: DataFrame, passes: int = 2, aggressiveness: float = 1.0
) -> SentimentModel:
    """Fit a model to the examples that are not held out."""
    idf = LookupTable(materialize(fit_idf(examples).select("term", "idf"), "idf"))
    weights = create_empty_df(examples.sparkSession, schemas.SENTIMENT_WEIGHTS)
    with ScratchScope(examples.sparkSession) as scope:
        features, n_shards = _prepare_features(examples, idf)
        for _ in range(passes):
            updated_weights = _train_epoch(
                features, n_shards, LookupTable(weights), aggressiveness
            )
            weights = scope.keep(updated_weights, "weights")
    return SentimentModel(idf, LookupTable(weights.where(col("weight") != 0)))


def compute_updated_weights(
    examples: DataFrame, model: SentimentModel, aggressiveness: float = 1.0
) -> DataFrame:
    """Run one epoch on the labelled training split and return the new `weight` per `term` in it.

    The shard count scales to keep shards small, and each shard receives only the weights of its
    own terms, so neither the examples nor the model have to fit on one machine.
    """
    return _train_epoch(
        *_prepare_features(examples, model.idf), model.weights, aggressiveness
    )


def _prepare_features(examples: DataFrame, idf: LookupTable) -> tuple[DataFrame, int]:
    """Return the materialized TF-IDF features of the training examples and the shard count."""
    train_df = examples.where(~col("held_out") & col("is_positive").isNotNull())
    (text_bytes,) = train_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
    n_shards = max(_MIN_SHARDS, math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD))
    features = tfidf_features(train_df, ["example_id", "is_positive"], idf).drop("tf")
    return materialize(features, "features"), n_shards


def _train_epoch(
    features: DataFrame, n_shards: int, weights: LookupTable, aggressiveness: float
) -> DataFrame:
    shards = (
        weights.join_to(features, ["term"], "left")
        .fillna({"weight": 0.0})
        .withColumn("shard", pmod(xxhash64("example_id"), lit(n_shards)))
        .groupBy("shard")
    )

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        return _train_shard(shard, aggressiveness)

    updates = shards.applyInPandas(train, "term string, old double, change double")
    averaged_weight = F.max("old") + F.sum("change") / (count("*") + _ZERO_UPDATE_VOTES)
    return updates.groupBy("term").agg(averaged_weight.alias("weight"))


def _train_shard(features: pd.DataFrame, aggressiveness: float) -> pd.DataFrame:
    features = features.sort_values(["example_id", "term"])
    term_ids, terms = pd.factorize(features["term"])
    old_weights = np.zeros(len(terms))
    old_weights[term_ids] = features["weight"]
    signed_values = np.where(
        features["is_positive"], features["value"], -features["value"]
    )
    example_starts = np.flatnonzero(~features["example_id"].duplicated())[1:]

    weights = old_weights.copy()
    for idx, x in zip(
        np.split(term_ids, example_starts), np.split(signed_values, example_starts)
    ):
        loss, squared_norm = 1 - weights[idx] @ x, x @ x
        if loss > 0 and squared_norm > 0:
            weights[idx] += min(aggressiveness, loss / squared_norm) * x
    return pd.DataFrame(
        {"term": terms, "old": old_weights, "change": weights - old_weights}
    )
