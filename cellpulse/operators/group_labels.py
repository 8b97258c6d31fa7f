"""Classify each group's concatenated text without materializing the concatenation.

Both models are linear, so the topic evidence of a concatenated text is the sum over its parts. Its
margin is the sum of their margins plus the effects of the bigrams that cross part boundaries. A
group of any size can therefore be aggregated in two stages: within chunks, then across chunks.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cellpulse.defaults import WINDOW
from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.functions.text import SENTIMENTS, string_array
from cellpulse.functions.times import SlidingWindow, period_number
from cellpulse.models import Models, SentimentModel
from cellpulse.operators.classify import (
    classify_cells,
    score_texts,
    sentiment_labels,
    top_topic,
)
from cellpulse.operators.ordered import with_chunks
from cellpulse.operators.windows import (
    ARRIVAL_ORDER,
    explode_windows,
    summarize_windows,
)
from cellpulse.sources.lookup import LookupTable


def label_windows(
    cells: DataFrame,
    models: Models,
    window: SlidingWindow = WINDOW,
    busy_above: int = 2_000,
) -> DataFrame:
    """Return the `topic` and `sentiment` for each cell and `window_end`. Batch only.

    Collecting a window's texts is cheapest, and is safe for cells with at most `busy_above` posts
    per window-length period. Hot cells above that threshold use `label_groups` instead.
    """
    keys = ["window_end", *CELL_COLUMNS]
    label_cols = ["topic", "sentiment"]
    period_counts = cells.groupBy(
        *CELL_COLUMNS, period_number("received_at", window.length)
    ).count()
    hot_cells = LookupTable(
        period_counts.filter(col("count") > busy_above).select(*CELL_COLUMNS).distinct()
    )

    def summarize_and_classify(df: DataFrame) -> DataFrame:
        return classify_cells(summarize_windows(df, window), models).select(
            *keys, *label_cols
        )

    if not hot_cells.measure().rows:
        return summarize_and_classify(cells)
    scored = explode_windows(
        score_texts(hot_cells.join_to(cells, CELL_COLUMNS, "semi"), *models), window
    )
    hot_labels = label_groups(scored, keys, models).select(*keys, *label_cols)
    return summarize_and_classify(
        hot_cells.join_to(cells, CELL_COLUMNS, "anti")
    ).unionByName(hot_labels)


def label_groups(
    scored: DataFrame,
    keys: Sequence[str],
    models: Models,
    order_cols: Sequence[str] = ARRIVAL_ORDER,
    chunk_length: timedelta | None = None,
) -> DataFrame:
    """Classify each group's texts as if concatenated newest first.

    Expects batch output from `score_texts`. Returns `n`, `topic`, `score`, `margin` and
    `sentiment`, plus `same_topic` and `same_sentiment`: the number of rows whose individual label
    matches the group's.

    Fixed-duration chunks of `chunk_length` need no extra scan. If it is omitted, chunk boundaries
    are sampled, which takes two more scans but can also split rows that share a timestamp.
    """
    topic_labels = list(models.topics.biases)
    labels_by_kind = {"topic": topic_labels, "sentiment": SENTIMENTS}
    label_indices = {
        f"{kind}_number": array_position(string_array(labels), col(kind)).cast("int")
        for kind, labels in labels_by_kind.items()
    }
    indicator_exprs = {
        kind: {
            f"{kind}_{i}": f"int({kind}_number = {i})"
            for i in range(1, len(labels) + 1)
        }
        for kind, labels in labels_by_kind.items()
    }
    evidence_exprs = {
        f"evidence_{i}": f"evidence[{i}]" for i in range(len(topic_labels))
    }
    sum_exprs = {
        "n": "1",
        **evidence_exprs,
        **indicator_exprs["topic"],
        **indicator_exprs["sentiment"],
    }

    def add_labels(df: DataFrame) -> DataFrame:
        return sentiment_labels(top_topic(df, models.topics)).withColumns(label_indices)

    if chunk_length:
        posts = scored.withColumn("chunk", period_number(order_cols[0], chunk_length))
    else:
        # Use the input partition ID as a tiebreaker so duplicate rows can be split across chunks.
        with_partition_id = scored.withColumn("_read_in", spark_partition_id())
        posts = with_chunks(with_partition_id, keys, [*order_cols, "_read_in"])
    chunks = _merge_parts(
        add_labels(posts), [*keys, "chunk"], order_cols, sum_exprs, models.sentiment
    )
    subtotal_exprs = {name: name for name in sum_exprs}
    groups = _merge_parts(chunks, keys, ["chunk"], subtotal_exprs, models.sentiment)

    labelled = add_labels(
        groups.withColumn("evidence", F.expr(f"array({', '.join(evidence_exprs)})"))
    )
    agreement_exprs = (
        f"element_at(array({', '.join(count_cols)}), {kind}_number) AS same_{kind}"
        for kind, count_cols in indicator_exprs.items()
    )
    return labelled.selectExpr(
        *keys, "n", "topic", "score", "margin", "sentiment", *agreement_exprs
    )


def _merge_parts(
    parts: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, str],
    sentiment_model: SentimentModel,
) -> DataFrame:
    """Merge each group's partial aggregates, by descending `order_cols`, into one mergeable row."""
    preceding_window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_token = last("last_token", ignorenulls=True).over(preceding_window)
    boundary_bigrams = parts.withColumn(
        "term", concat(previous_token, lit(" "), "first_token")
    )
    sort_key = when(col("first_token").isNotNull(), struct(*order_cols))
    return (
        sentiment_model.effects.join_to(boundary_bigrams, ["term"], "left")
        .groupBy(*keys)
        .agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
            F.sum(col("margin") + zeroifnull("effect")).alias("margin"),
            max_by("first_token", sort_key).alias("first_token"),
            min_by("last_token", sort_key).alias("last_token"),
        )
    )
