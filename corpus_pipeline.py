"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the corpus directory. All but
the last preserve their input columns, whatever their names. Every stage processes untruncated
texts and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from cellpulse.llm import minhash, mixing, queries, toxicity
from cellpulse.session import with_session_defaults
from cellpulse.sources.scratch import ScratchScope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags.

    Only the text is scored, with null treated as empty, so duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, and deduplicate repeated rows.

    Rows with a null id or no words are not clustered and are always kept.
    """
    return minhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates, preserving all rows and null values."""
    return queries.with_surrogates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares of words.

    A null source or language forms its own group. Rows with the same id share a random value, and
    rows with a null id are sampled based on their column values.
    """
    return mixing.sample_mixture(docs, queries.training_mix())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to its text.

    Returns one row per input row. Null text gives null ids, and empty text gives an empty array.
    """
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


@with_session_defaults
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the `STAGES` on the documents in `sf_dir`, materializing each stage's output."""
    docs = queries.read(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchScope(spark) as pipeline_scope:
        for name, stage in upstream_stages:
            with ScratchScope(spark) as stage_scope:
                docs = stage_scope.keep(stage(spark, docs, sf_dir), name)
        return pipeline_scope.keep(last_stage(spark, docs, sf_dir), last_name)
