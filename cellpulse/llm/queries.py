"""Predefined queries over a corpus directory, each a function of (spark, data_dir).

The directory stores the `documents`, `labels`, `embeddings` and `pages` tables as `<name>.parquet`.
A `*_SQL` constant next to a query is the DuckDB reference implementation it is tested against.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    when,
    zeroifnull,
)

from cellpulse.llm import mixing, pieces, sharding, toxicity, warc, warc_records
from cellpulse.llm.embedding_dedup import near_duplicate_vectors
from cellpulse.llm.minhash import near_duplicates
from cellpulse.llm.piece_model import PieceModel
from cellpulse.llm.pii import pseudonymize
from cellpulse.llm.subword_bag import SubwordClassifier
from cellpulse.llm.suffix_dedup import remove_repeats
from cellpulse.llm.top_k import quantize, top_k
from cellpulse.session import with_session_defaults
from cellpulse.sources.scratch import materialize, scratch_path
from cellpulse.sources.tables import table_source

# Session config keys. Without a custom secret, surrogates are vulnerable to dictionary attacks.
SECRET_SETTING = "spark.cellpulse.llm.surrogateSecret"
PIECE_MODEL_SETTING = "spark.cellpulse.llm.pieceModel"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

N_SHARDS = 24

# Lowercase keywords used to infer a document's topic in corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("licensed under", "rights reserved", "copyright", "privacy policy"),
    "software": ("token =", "password", "spdx-", "#include"),
    "science": ("theorem", "hypothesis", "et al."),
    "commerce": ("add to cart", "free shipping", "discount"),
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the corpus directory."""
    return spark.read.parquet(table_source(data_dir, table).path)


@with_session_defaults
def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors (excluding self) of every 100th vector by integer inner product."""
    vectors = quantize(read(spark, data_dir, "embeddings"))
    neighbors = top_k(
        vectors, vectors.filter(vectors.id % 100 == 0), k=10, exclude_self=True
    )
    return neighbors.withColumnRenamed("id", "vec_id")


NEAREST_VECTORS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM (FROM components WHERE vec_id % 100 = 0) q JOIN components c USING (dimension)
    WHERE q.vec_id <> c.vec_id GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def with_surrogates(docs: DataFrame, count_column: str | None = None) -> DataFrame:
    """Run `pseudonymize` with the session's secret and recompute `n_chars` where it is not null."""
    secret = docs.sparkSession.conf.get(SECRET_SETTING, "").encode()
    n_chars = coalesce(when(isnotnull("n_chars"), length("text")), "n_chars")
    return pseudonymize(docs, secret, count_column=count_column).withColumn(
        "n_chars", n_chars
    )


@with_session_defaults
def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII and secrets replaced by surrogates."""
    return with_surrogates(read(spark, data_dir, "documents"), "n_replaced")


@with_session_defaults
def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return near_duplicates(read(spark, data_dir, "documents"))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Encode each document as token ids and verify that they round-trip.

    Uses the model file set in the session config, falling back to the default in `$TOKENIZER_DIR`.
    """
    model_path = docs.sparkSession.conf.get(PIECE_MODEL_SETTING, None)
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set {PIECE_MODEL_SETTING} to a model file, or set TOKENIZER_DIR"
        )
    model = PieceModel.load(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    )
    encoded = pieces.encode(docs, model, verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


@with_session_defaults
def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return tokenize_documents(read(spark, data_dir, "documents"))


@with_session_defaults
def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links within its label, and the resulting cluster."""
    return near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), 0.98, group_column="label"
    )


@with_session_defaults
def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes; `slot` is the position within the shard."""
    text_bytes = col("text").cast("binary")
    sizes = read(spark, data_dir, "documents").select(
        "doc_id",
        (zeroifnull(length(text_bytes)).cast("long") + 8).alias("size"),
        crc32(coalesce(text_bytes, lit(b""))).alias("text_crc32"),
    )
    sizes = materialize(sizes, "document-sizes")
    slot_map_dir = scratch_path(spark, "slot-map")
    columns = sharding.RecordColumns(key="doc_id", size="size", group="text_crc32")
    sharding.SlotMap.plan(sizes, columns, N_SHARDS).save(spark, slot_map_dir)
    slot_map = sharding.SlotMap.load(spark, slot_map_dir)
    return sharding.number_rows(
        sharding.assign_shards(sizes, columns, slot_map), columns
    ).select(
        *sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def document_topic() -> Column:
    """Return an expression that infers a document's topic from `TOPIC_KEYWORDS`."""
    return mixing.keyword_topic("text", TOPIC_KEYWORDS, other="general")


def training_mix() -> mixing.Recipe:
    """Build a sampling recipe with a budget of half the corpus word count.

    Large sources, languages and topics are downweighted, each dimension by its own exponent.
    """
    margins = [
        mixing.Margin(document_topic(), exponent=0.9),
        mixing.Margin("lang", exponent=0.7),
        mixing.Margin("source", exponent=0.5),
    ]
    return mixing.Recipe(margins, tokens=mixing.word_count("text"), budget=0.5)


@with_session_defaults
def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to `training_mix`, adding their sampling rate and topic."""
    docs = read(spark, data_dir, "documents")
    sampled = mixing.sample_mixture(docs, training_mix(), rate_column="sample_rate")
    return sampled.withColumn("topic", document_topic())


@with_session_defaults
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for the removal of all repeated 200-byte substrings."""
    deduplicated = remove_repeats(read(spark, data_dir, "documents"), length=200)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (deduplicated.n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout split excluded from training."""
    return crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(docs: DataFrame, data_dir: str) -> SubwordClassifier:
    """Train a toxicity classifier on the labeled `docs` that are not held out."""
    labels = read(docs.sparkSession, data_dir, "labels")
    return toxicity.train(docs, labels.filter(~is_held_out(labels.doc_id)))


@with_session_defaults
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, data_dir))
    predicted = (scored.score >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(scored.doc_id).alias("held_out"), "score", predicted
    )


@with_session_defaults
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and summarize each page's capture."""
    warc_dir = scratch_path(spark, "warc")
    warc_records.write_archives(
        read(spark, data_dir, "pages"), warc_dir, datetime.now(UTC)
    )
    records = warc_records.read_records(spark, warc_dir, payloads=False)
    captures = warc.with_originals(warc.assemble_captures(records))
    resolved_response = coalesce(captures.original.response, captures.response)
    return captures.select(
        warc.metadata_field(captures.metadata, "page-id").cast("long").alias("page_id"),
        resolved_response.payload_bytes.alias("payload_bytes"),
        resolved_response.payload_digest.alias("payload_digest"),
        captures.response.type.alias("record_type"),
        warc.metadata_field(captures.original.metadata, "page-id")
        .cast("long")
        .alias("refers_to"),
        captures.response.target_uri.alias("url"),
        (1 + size("requests") + size("metadata")).alias("n_records"),
    )
