"""Score and filter documents for toxicity with a classifier trained on labelled examples."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from cellpulse.llm.frames import share
from cellpulse.llm.subword_bag import SubwordClassifier, TrainingSettings

THRESHOLD = 0.7


def train(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
) -> SubwordClassifier:
    """Train a classifier on a random sample of the `docs` labelled 0 or 1 in `labels`.

    Documents are sampled by a hash of the id, up to `max_examples` untruncated texts and
    `max_bytes` in total. Only the sample is collected to the driver. Text is the only feature.

    Null ids and labels are ignored, and null text is treated as empty. Examples are deduplicated by
    id, keeping the text that sorts first, and then by text. An example is toxic if any of its
    duplicates is labelled toxic. With no examples, every text scores 0.5.
    """
    text = make_valid_utf8(coalesce(docs[text_column], lit("")))
    texts = docs.select(docs[id_column].alias("id"), text.alias("text"))
    doc_labels = labels.select(
        labels[id_column], labels[label_column].cast("int")
    ).toDF("id", "y")
    doc_labels = (
        doc_labels.filter(doc_labels.y.isin(0, 1))
        .groupBy("id")
        .agg(F.max("y").alias("y"))
    )
    sizes = texts.groupBy("id").agg(F.max(octet_length("text")).alias("size"))
    sampled_ids = doc_labels.join(sizes.filter(col("size") <= max_bytes), "id")
    sampled_ids = sampled_ids.orderBy(xxhash64(lit(settings.seed), "id"), "id")
    sampled_ids = sampled_ids.limit(max_examples).toArrow()
    sampled_ids = sampled_ids.filter(
        sampled_ids["size"].to_numpy().cumsum() <= max_bytes
    )

    sampled_ids_df = broadcast(docs.sparkSession.createDataFrame(sampled_ids))
    sample = (
        texts.join(sampled_ids_df, "id")
        .groupBy("id", "y")
        .agg(F.min("text").alias("text"))
    )
    sample = sample.groupBy("text").agg(F.max("y").alias("y")).toArrow().sort_by("text")
    is_toxic = sample["y"].to_numpy() == 1
    return SubwordClassifier.fit(sample["text"].combine_chunks(), is_toxic, settings)


def score(
    docs: DataFrame, model: SubwordClassifier, *, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column to `docs` with the probability, from 0 to 1, that the whole text is toxic.

    Null and empty texts score the same as a text with no in-vocabulary subwords, and identical
    texts get identical scores. An existing `score` column is overwritten and all other columns are
    preserved. Empty input gives an empty result.
    """
    return docs.withColumn("score", _toxicity_probability(docs, model, text_column))


def drop_toxic(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float = THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` with a toxicity score below `threshold`, preserving all columns."""
    return docs.filter(_toxicity_probability(docs, model, text_column) < threshold)


def _toxicity_probability(
    docs: DataFrame, model: SubwordClassifier, text_column: str
) -> Column:
    get_model = share(docs.sparkSession, model)

    @arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pa.array, get_model().probabilities(batches))

    return predict_probability(make_valid_utf8(docs[text_column]))
