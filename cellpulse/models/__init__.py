"""Topic and sentiment models, with support for persisting and broadcasting them."""

from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from cellpulse.models.sentiment import SentimentModel
from cellpulse.models.storage import ModelError, load_model_tables
from cellpulse.models.topics import TopicModel

__all__ = ["ModelError", "Models", "SentimentModel", "TopicModel"]


class Models(NamedTuple):
    """The topic and sentiment models used to classify text."""

    topics: TopicModel
    sentiment: SentimentModel

    @property
    def fit_in_tasks(self) -> bool:
        """Whether both models can be broadcast, so scoring needs no join and supports streaming."""
        return self.topics.shipped is not None and self.sentiment.shipped is not None

    @classmethod
    def load(
        cls, spark: SparkSession, topic_folder: str, sentiment_folder: str | None = None
    ) -> Self:
        """Load both models from shared or separate folders. Raises `ModelError` if invalid."""
        folders = dict.fromkeys(TopicModel.TABLES, topic_folder)
        folders |= dict.fromkeys(
            SentimentModel.TABLES, sentiment_folder or topic_folder
        )
        labels, topic_weights, idf, sentiment_weights = load_model_tables(
            spark, folders
        )
        return cls(
            TopicModel(labels, topic_weights), SentimentModel(idf, sentiment_weights)
        )
