"""Online training of the sentiment model on a stream of labelled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when

from cellpulse.models import SentimentModel
from cellpulse.operators.classify import with_sentiment
from cellpulse.sources import schemas
from cellpulse.sources.keyed_table import KeyedTable
from cellpulse.sources.lookup import LookupTable
from cellpulse.sources.tables import Source, read_output, write_batch
from cellpulse.streaming.job import StreamJob
from cellpulse.training.sentiment import compute_updated_weights

_TEST_RESULTS_SCHEMA = (
    "batch bigint, n_tested bigint, n_learned bigint, n_correct bigint, accuracy double, "
    "initial_accuracy double"
)


class OnlineSentiment:
    """Online learner that persists a version of the weights and evaluation metrics per batch.

    Training starts from the `initial` model's weights, and its IDF values stay fixed.
    """

    def __init__(self, spark: SparkSession, base_path: str, initial: SentimentModel):
        self._spark = spark
        self._initial = initial
        self._learned = KeyedTable(
            spark, f"{base_path}/weights", schemas.SENTIMENT_WEIGHTS, ["term"]
        )
        self._results = f"{base_path}/tests"

    def model(self) -> SentimentModel:
        """Return the model as of the last completed batch. Call `save` on it to deploy it."""
        if self._learned.version < 0:
            return self._initial
        updated = self._learned.read()
        unchanged = self._initial.weights.rows.join(updated, "term", "left_anti")
        return SentimentModel(
            self._initial.idf, LookupTable(unchanged.unionByName(updated))
        )

    def test_results(self) -> DataFrame:
        """Return the `accuracy` on each `batch` before training on it, and the initial model's."""
        return read_output(self._spark, self._results, _TEST_RESULTS_SCHEMA)

    def apply(self, examples: DataFrame, batch_id: int) -> None:
        """Evaluate on a batch's labelled examples, then train on those not held out.

        Batches that have already been applied are skipped.
        """
        if batch_id <= self._learned.version:
            return
        model = self.model()
        write_batch(self._test(examples, model), self._results, batch_id)
        self._learned.upsert(compute_updated_weights(examples, model), batch_id)

    def _test(self, examples: DataFrame, model: SentimentModel) -> DataFrame:
        correct = when(col("is_positive"), col("margin") > 0).otherwise(
            col("margin") < 0
        )
        eval_df = examples.filter(col("is_positive").isNotNull())
        for name, candidate in (("was_right", self._initial), ("is_right", model)):
            eval_df = with_sentiment(eval_df, candidate).select(
                *eval_df.columns, correct.alias(name)
            )
        return eval_df.agg(
            count("*").alias("n_tested"),
            count_if(~col("held_out")).alias("n_learned"),
            count_if("is_right").alias("n_correct"),
            avg(col("is_right").cast("int")).alias("accuracy"),
            avg(col("was_right").cast("int")).alias("initial_accuracy"),
        )


def build_online_learning_job(
    spark: SparkSession, source: Source, learner: OnlineSentiment, checkpoint: str
) -> StreamJob:
    """Build a streaming job that passes each micro-batch of labelled posts to `learner`."""
    job = StreamJob(spark, source, checkpoint, schemas.SENTIMENT_EXAMPLES)
    return job.for_each_batch("learning", job.input, learner.apply)
