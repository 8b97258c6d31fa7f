"""The topic model: a bias per label and a weight per (label, term) pair."""

from functools import cached_property
from typing import Self

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from cellpulse.functions.text import STOP_WORDS
from cellpulse.models import packed
from cellpulse.models.storage import ModelError, load_model_tables, save_model_table
from cellpulse.sources.lookup import MAX_BYTES, LookupTable

# Capped because each row holds the scores for all labels in a single array.
MAX_LABELS = 1_000
# Above this row count, weights are aggregated by term on the executors before being collected.
_MAX_LOOSE_WEIGHTS = 500_000


class TopicModel:
    """A linear classifier over word counts that predicts the highest-scoring label as the topic."""

    TABLES = ("topic_labels", "topic_weights")

    def __init__(self, labels: LookupTable, weights: LookupTable):
        self.labels = labels
        self.weights = weights
        self.biases = _sorted_biases(labels)

    @classmethod
    def of(cls, labels: DataFrame, weights: DataFrame) -> Self:
        """Create a model from (label, bias) and (label, term, weight) DataFrames."""
        return cls(LookupTable(labels), LookupTable(weights))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model from its `TABLES` in `folder`."""
        return cls(*load_model_tables(spark, dict.fromkeys(cls.TABLES, folder)))

    def save(self, folder: str, format: str = "parquet") -> None:
        """Write the model tables to `folder` in the layout that `load` expects."""
        save_model_table(self.weights.rows, folder, "topic_weights", format)
        save_model_table(self.labels.rows, folder, "topic_labels", format)

    def with_weights(self, weights: DataFrame) -> Self:
        """Return a new model with the same labels and the given `weights`."""
        return type(self)(self.labels, LookupTable(weights))

    def pruned(self, min_weight: float) -> Self:
        """Return a new model with only the weights of absolute value at least `min_weight`."""
        return self.with_weights(
            self.weights.rows.filter(F.abs("weight") >= min_weight)
        )

    def scoring_weights(self) -> DataFrame:
        """Return the weights used for scoring, excluding unknown labels and stop words."""
        is_known_label = col("label").isin(list(self.biases))
        return self.weights.rows.filter(is_known_label & ~col("term").isin(*STOP_WORDS))

    def word_vectors(self) -> DataFrame:
        """Pivot `scoring_weights` to one row per `term`, with a `weights` array in label order."""
        label, weight = col("label"), col("weight")
        sums = [
            F.sum(when(label == name, weight).otherwise(0.0)) for name in self.biases
        ]
        return self.scoring_weights().groupBy("term").agg(array(*sums).alias("weights"))

    @cached_property
    def shipped(self) -> Broadcast | None:
        """The packed weight matrix as a broadcast variable, or None if too large to broadcast."""
        if not self.weights.is_small:
            return None
        if self.weights.measure().rows <= _MAX_LOOSE_WEIGHTS:
            matrix = packed.pack_topics(
                self.weights.local, list(self.biases), MAX_BYTES
            )
        elif 8 * len(self.biases) * self.word_vectors().count() <= MAX_BYTES:
            matrix = packed.pack_vectors(
                self.word_vectors().toArrow(), len(self.biases)
            )
        else:
            return None
        return matrix and self.weights.rows.sparkSession.sparkContext.broadcast(matrix)


def _sorted_biases(labels: LookupTable) -> dict[str, float]:
    """Return each label's bias, sorted by label in code point order, which is used to break ties."""
    rows = (
        labels.local.to_pylist()
        if labels.is_small
        else labels.rows.take(MAX_LABELS + 1)
    )
    biases = dict(sorted((row["label"], row["bias"]) for row in rows))
    if not biases:
        raise ModelError("the topic model has no labels")
    if len(rows) > MAX_LABELS:
        raise ModelError(f"the topic model has more than {MAX_LABELS} labels")
    if len(biases) < len(rows):
        raise ModelError("the topic model lists a label twice")
    return biases
