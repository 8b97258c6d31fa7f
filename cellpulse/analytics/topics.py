"""Topic and sentiment reports by time and location."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    lag,
    lit,
    map_from_entries,
    map_values,
    struct,
    when,
)

from cellpulse.defaults import WINDOW
from cellpulse.functions.geo import AREA_COLUMNS, CELL_COLUMNS, area_of_cell
from cellpulse.functions.text import SENTIMENTS
from cellpulse.functions.times import (
    DAY,
    HOUR,
    SlidingWindow,
    period_start,
    shift_timestamp,
)
from cellpulse.models import Models
from cellpulse.operators.classify import score_texts, with_labels
from cellpulse.operators.group_labels import label_groups, label_windows
from cellpulse.sources.scratch import materialize


def label_cells_hourly(
    cells: DataFrame, models: Models, period: timedelta = HOUR
) -> DataFrame:
    """Label each cell's combined text per `period` and count the posts with matching labels."""
    hourly = cells.withColumn("hour_start", period_start("received_at", period))
    scored = score_texts(hourly, *models)
    return label_groups(
        scored, ["hour_start", *CELL_COLUMNS], models, chunk_length=period / 3_600
    )


def cell_label_changes(
    cells: DataFrame, models: Models, window: SlidingWindow = WINDOW
) -> DataFrame:
    """Return windows where a cell's topic or sentiment differs from the window one slide before."""
    labels = label_windows(cells, models, window)
    # Even a hot cell has only one row per slide here, which limits skew.
    previous_labels = lag(struct("window_end", "topic", "sentiment"))
    transitions = labels.withColumn(
        "old",
        previous_labels.over(Window.partitionBy(*CELL_COLUMNS).orderBy("window_end")),
    )
    is_consecutive = col("window_end") == shift_timestamp(
        "old.window_end", window.slide
    )
    has_changed = F.expr("old.topic != topic OR old.sentiment != sentiment")
    return transitions.filter(is_consecutive & has_changed).select(
        "window_end",
        *CELL_COLUMNS,
        col("old.topic").alias("old_topic"),
        "topic",
        col("old.sentiment").alias("old_sentiment"),
        "sentiment",
    )


def topic_sentiment_timeline(posts: DataFrame, models: Models) -> DataFrame:
    """Compute each topic's post counts by sentiment and `share` of all posts, per hour and day."""
    count_exprs = {
        f"n_{name}": count_if(col("sentiment") == name) for name in SENTIMENTS
    }
    count_exprs = {"n": count("*"), **count_exprs}
    hourly_counts = (
        with_labels(posts, models)
        .groupBy(period_start("received_at", HOUR).alias("hour"), "topic")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    period_starts = create_map(
        lit("hour"), "hour", lit("day"), period_start("hour", DAY)
    )
    period_counts = (
        hourly_counts.select(
            "*", explode(period_starts).alias("period", "period_start")
        )
        .groupBy("period", "period_start", "topic")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    period_total = F.sum("n").over(Window.partitionBy("period", "period_start"))
    return period_counts.withColumn("share", col("n") / period_total)


def area_topic_map(
    cells: DataFrame, models: Models, cells_per_side: int = 1_000
) -> DataFrame:
    """Return each area's top `topic`, `lift` over its global share, and `mood` score (-1 to 1)."""
    labelled = with_labels(cells.select(*area_of_cell(cells_per_side), "text"), models)
    counts = labelled.groupBy(*AREA_COLUMNS, "topic", "sentiment").agg(
        count("*").alias("n")
    )
    counts = materialize(counts, "area-topics")

    # The global counts fit in a single map value, with one entry per topic label.
    by_topic = counts.groupBy("topic").agg(F.sum("n").alias("n"))
    global_counts = by_topic.agg(
        map_from_entries(collect_list(struct("topic", "n")))
    ).scalar()

    polarity = when(col("sentiment") == "positive", 1).when(
        col("sentiment") == "negative", -1
    )
    top_topic = F.min(struct((-col("n")).alias("minus_n"), "topic"))
    areas = (
        counts.groupBy(*AREA_COLUMNS, "topic")
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("n") * polarity.otherwise(0)).alias("balance"),
        )
        .groupBy(*AREA_COLUMNS)
        .agg(
            F.sum("n").alias("n"),
            top_topic["topic"].alias("topic"),
            (-top_topic["minus_n"]).alias("topic_n"),
            F.sum("balance").alias("balance"),
        )
        .withColumn("overall", global_counts)
    )
    total_posts = aggregate(
        map_values("overall"), lit(0).cast("long"), lambda acc, x: acc + x
    )
    global_share = col("overall")[col("topic")] / total_posts
    return areas.select(
        *AREA_COLUMNS,
        "n",
        "topic",
        "topic_n",
        (col("topic_n") / col("n") / global_share).alias("lift"),
        (col("balance") / col("n")).alias("mood"),
    )
