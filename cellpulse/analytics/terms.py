"""Trending terms by hour and distinctive terms by area."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, log, timestamp_micros, zeroifnull

from cellpulse.defaults import CELLS_PER_DEGREE
from cellpulse.functions.geo import AREA_COLUMNS, area_of_cell
from cellpulse.functions.times import HOUR, to_micros, period_number
from cellpulse.operators.features import word_occurrences
from cellpulse.operators.ordered import top_per_group


def trending_terms(
    posts: DataFrame, top_n: int = 10, lookback_hours: int = 24, min_posts: int = 3
) -> DataFrame:
    """Return each hour's `top_n` terms by `growth`: post count over smoothed trailing hourly mean.

    Terms are counted before the shuffle, so even the most frequent term has only one row per hour.
    """
    hour = period_number("received_at", HOUR).alias("hour")
    occurrences = word_occurrences(
        posts.withColumn("hour", hour), ["hour"], once_per_row=True
    )
    counts = occurrences.groupBy("hour", "term").agg(count("*").alias("n"))
    lookback_window = (
        Window.partitionBy("term").orderBy("hour").rangeBetween(-lookback_hours, -1)
    )
    trending = (
        counts.withColumn("n_before", zeroifnull(F.sum("n").over(lookback_window)))
        .withColumn(
            "growth", lookback_hours * col("n") / (col("n_before") + lookback_hours)
        )
        .filter((col("n") >= min_posts) & (col("growth") > 1))
    )
    top_terms = top_per_group(
        trending, ["hour"], [desc("growth"), desc("n"), "term"], top_n
    )
    hour_start = timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start")
    return top_terms.select(hour_start, "rank", "term", "n", "n_before", "growth")


def area_signature_terms(
    cells: DataFrame, top_n: int = 5, cells_per_side: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return each area's `top_n` terms by TF-IDF `score`, treating each area as one document."""
    area_texts = cells.select(*area_of_cell(cells_per_side), "text")
    n_areas = area_texts.select(*AREA_COLUMNS).distinct().agg(count("*")).scalar()
    counts = (
        word_occurrences(area_texts, AREA_COLUMNS)
        .groupBy(*AREA_COLUMNS, "term")
        .agg(count("*").alias("tf"))
    )
    # After aggregation each term has at most one row per area, which limits skew in this window.
    frequencies = counts.withColumn(
        "areas_with_term", count("*").over(Window.partitionBy("term"))
    )
    idf = log((n_areas + 1) / (col("areas_with_term") + 1))
    scored = frequencies.withColumn("score", col("tf") * idf)
    # Scores that differ only by floating-point error count as ties.
    top_terms = top_per_group(
        scored, AREA_COLUMNS, [F.round("score", 9).desc(), "term"], top_n
    )
    return top_terms.select(*AREA_COLUMNS, "rank", "term", "tf", "score")
