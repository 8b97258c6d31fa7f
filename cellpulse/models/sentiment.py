"""The sentiment model: an inverse document frequency (IDF) and a weight per bigram."""

from functools import cached_property
from typing import Self

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cellpulse.models import packed
from cellpulse.models.storage import load_model_tables, save_model_table
from cellpulse.sources.lookup import LookupTable


def load_idf_model(spark: SparkSession, folder: str) -> LookupTable:
    """Load the fitted IDF values (term, idf) from the `term_idf` table in `folder`."""
    (idf,) = load_model_tables(spark, {"term_idf": folder})
    return idf


class SentimentModel:
    """A linear classifier over bigram TF-IDF features, with no intercept."""

    TABLES = ("term_idf", "sentiment_weights")

    def __init__(self, idf: LookupTable, weights: LookupTable):
        self.idf = idf
        self.weights = weights

    @classmethod
    def of(cls, idf: DataFrame, weights: DataFrame) -> Self:
        """Create a model from (term, idf) and (term, weight) DataFrames."""
        return cls(LookupTable(idf), LookupTable(weights))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model from its `TABLES` in `folder`."""
        return cls(*load_model_tables(spark, dict.fromkeys(cls.TABLES, folder)))

    def save(self, folder: str, format: str = "parquet") -> None:
        """Write the model tables to `folder` in the layout that `load` expects."""
        save_model_table(self.idf.rows, folder, "term_idf", format)
        save_model_table(self.weights.rows, folder, "sentiment_weights", format)

    @cached_property
    def effects(self) -> LookupTable:
        """A (term, effect) table of each bigram's contribution to the margin per occurrence."""
        joined = self.idf.rows.join(self.weights.rows, "term")
        return self.weights.part(joined.selectExpr("term", "idf * weight AS effect"))

    @cached_property
    def shipped(self) -> Broadcast | None:
        """The packed bigram effects as a broadcast variable, or None if too large to broadcast."""
        if not (self.idf.is_small and self.weights.is_small):
            return None
        bigrams = packed.pack_pairs(self.idf.local, self.weights.local)
        return self.idf.rows.sparkSession.sparkContext.broadcast(bigrams)
