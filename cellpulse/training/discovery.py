"""Unsupervised topic discovery from word co-occurrence within cells.

Most cells hold a single short post, on which iterative topic models need many passes and still
converge poorly. Instead, topics are estimated from the principal components of word co-occurrence.
Each cell is then assigned to its closest topic, and word weights are fitted to those assignments.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_min,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    format_string,
    lit,
    map_from_arrays,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    zeroifnull,
)

from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.functions.text import STOP_WORDS, string_array, tokens
from cellpulse.models import TopicModel
from cellpulse.operators.features import word_occurrences
from cellpulse.operators.ordered import top_per_group
from cellpulse.sources.lookup import LookupTable
from cellpulse.sources.scratch import ScratchScope, materialize
from cellpulse.sources.tables import create_empty_df
from cellpulse.training.factors import WordFactors, term_bucket
from cellpulse.training.topics import label_biases, word_weights

# Links and user names split into tokens that always co-occur but do not form a real topic.
_LINKS_AND_MENTIONS = r"https?://\S+|@[\p{L}\p{N}_]+"
_TOPIC_WORDS_SCHEMA = "label string, term string, count bigint, weight double"
_SMOOTHING = 3.0
# Maximum bytes of one cell's text to collect into a single row. Larger cells are treated as hot.
_CALM_CELL_BYTES = 1 << 20


@dataclass(frozen=True)
class DiscoveredTopics:
    """Cell counts per discovered topic, and (label, term, count, weight) rows for its words."""

    sizes: dict[str, int]
    words: DataFrame

    def model(self) -> TopicModel:
        """Convert the topics to a model that can be saved and used like a supervised one."""
        biases = label_biases(self.words.sparkSession, self.sizes)
        return TopicModel.of(biases, self.words.drop("count"))

    def top_terms(self, top_n: int = 10) -> DataFrame:
        """Return the `top_n` terms for each `topic`.

        `topic_cells` counts the topic's cells, and `term_cells` those of them containing the term.
        """
        order = [-col("count") * col("weight"), desc("count"), "term"]
        ranked = top_per_group(
            self.words.filter(col("count") > 0), ["label"], order, top_n
        )
        sizes = map_from_arrays(lit(list(self.sizes)), lit(list(self.sizes.values())))
        return ranked.select(
            col("label").alias("topic"),
            sizes.cast("map<string, bigint>")[col("label")].alias("topic_cells"),
            "rank",
            "term",
            col("count").alias("term_cells"),
            "weight",
        )

    def novelty(self, baseline: TopicModel, top_n: int = 10) -> DataFrame:
        """Measure how well a `baseline` model covers each topic's `top_n` terms.

        Each term maps to the label with its highest positive weight. `nearest_label` is the label
        with the most terms (`n_covered`), and a topic is `novel` if that is fewer than half.
        """
        positive = baseline.weights.rows.filter(col("weight") > 0)
        best_label = F.min(struct(-col("weight"), "label")).label.alias("label")
        term_labels = self.top_terms(top_n).join(
            positive.groupBy("term").agg(best_label), "term", "left"
        )
        topics = term_labels.groupBy("topic", "topic_cells").agg(
            sort_array(collect_list(struct("rank", "term"))).term.alias("terms"),
            collect_list("label").alias("owners"),
        )
        counts_sql = "transform(owners, a -> struct(-size(filter(owners, b -> a = b)) AS minus_n, a))"
        nearest = array_min(expr(counts_sql))
        n_covered = zeroifnull(-nearest.minus_n)
        return topics.select(
            substring_index("topic", "_", -1).cast("int").alias("topic_id"),
            col("topic_cells").alias("n_cells"),
            array_join("terms", " ").alias("terms"),
            nearest.a.alias("nearest_label"),
            n_covered.alias("n_covered"),
            (2 * n_covered < size(topics.terms)).alias("novel"),
        )


def discover_topics(
    cells: DataFrame,
    n_topics: int = 40,
    passes: int = 6,
    skip_links_and_mentions: bool = False,
) -> DiscoveredTopics:
    """Discover up to `n_topics` topics, treating all text in a cell as one document.

    The full vocabulary is used, and every cell with at least one word is assigned a topic. Words
    are deduplicated per cell so that a hot cell cannot dominate the result.
    """
    if skip_links_and_mentions:
        cells = cells.withColumn(
            "text", regexp_replace("text", _LINKS_AND_MENTIONS, " ")
        )
    with ScratchScope(cells.sparkSession) as scope:
        documents, hot_terms = _documents(cells)
        if documents.isEmpty():
            return DiscoveredTopics(
                {}, create_empty_df(cells.sparkSession, _TOPIC_WORDS_SCHEMA)
            )
        topic_id = WordFactors(documents, n_topics, passes).closest("buckets") + 1
        assigned = documents.withColumn("label", format_string("topic_%02d", topic_id))
        assigned = materialize(assigned.drop("buckets"), "cell-topics")

        sizes = dict(sorted(assigned.groupBy("label").count().collect()))
        hot_occurrences = hot_terms.join(
            assigned.filter("terms IS NULL"), list(CELL_COLUMNS)
        ).select("label", "term")
        occurrences = assigned.select("label", explode("terms").alias("term")).union(
            hot_occurrences
        )
        counts = scope.keep(occurrences.groupBy("label", "term").count(), "topic-words")
    return DiscoveredTopics(sizes, word_weights(counts, list(sizes), _SMOOTHING))


def _documents(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct `terms` and `buckets` of each cell with words, and the hot cells' terms.

    A normal cell is aggregated into a single row. A hot cell has too much text for that, so its
    `terms` is null and the second DataFrame holds one row per `term` instead.
    """
    text_sizes = cells.groupBy(*CELL_COLUMNS).agg(
        F.sum(octet_length("text") + 1).alias("bytes")
    )
    hot_cells = text_sizes.filter(col("bytes") > _CALM_CELL_BYTES).select(*CELL_COLUMNS)
    hot_cells = LookupTable(materialize(hot_cells, "busy-cells"))
    hot_terms = word_occurrences(
        hot_cells.join_to(cells, CELL_COLUMNS, "semi"), CELL_COLUMNS
    ).distinct()
    hot_terms = materialize(hot_terms, "cell-words")
    # The bucket count is fixed, so collect_set stays bounded even for hot cells.
    hot_docs = hot_terms.groupBy(*CELL_COLUMNS).agg(
        collect_set(term_bucket("term")).alias("buckets")
    )

    words = tokens(array_join(collect_list("text"), " "))
    normal_docs = (
        hot_cells.join_to(cells, CELL_COLUMNS, "anti")
        .repartition(*CELL_COLUMNS)
        .groupBy(*CELL_COLUMNS)
    )
    normal_docs = normal_docs.agg(
        array_except(words, string_array(STOP_WORDS)).alias("terms")
    )
    normal_docs = normal_docs.withColumn(
        "buckets", array_distinct(transform("terms", term_bucket))
    )
    documents = materialize(
        normal_docs.unionByName(hot_docs, allowMissingColumns=True), "documents"
    )
    return documents.filter(size("buckets") > 0), hot_terms
