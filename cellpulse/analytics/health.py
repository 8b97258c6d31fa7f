"""Data quality, ingestion latency and model vocabulary coverage metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from cellpulse.defaults import WINDOW
from cellpulse.functions.geo import WORLD_BOUNDS
from cellpulse.functions.numbers import floor_div
from cellpulse.functions.text import null_to_empty
from cellpulse.functions.times import (
    HOUR,
    SlidingWindow,
    to_micros,
    period_start,
    utc_day,
)
from cellpulse.models import Models
from cellpulse.operators.features import ngram_tokens, word_occurrences
from cellpulse.operators.posts import delay_micros, is_late
from cellpulse.sources.lookup import LookupTable

_SLOTS_PER_BUCKET = 4096


def post_quality_daily(raw_posts: DataFrame) -> DataFrame:
    """Count duplicate, late, early, empty and invalid-location raw rows per arrival `day`."""
    day = utc_day("received_at").alias("day")
    lat = col("geo.latitude")
    lng = col("geo.longitude")
    has_geo = col("geo").isNotNull()
    quality_checks = {
        "n_no_geo": ~has_geo,
        "n_bad_geo": has_geo & ~WORLD_BOUNDS.holds(lat, lng).eqNullSafe(True),
        "n_origin": (lat == 0) & (lng == 0),
        "n_no_text": null_to_empty("text") == "",
        "n_late": is_late(),
        "n_early": delay_micros() < 0,
    }
    counts = raw_posts.groupBy(day).agg(
        count("*").alias("n_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    first_arrivals = raw_posts.groupBy("id").agg(
        F.min("received_at").alias("received_at")
    )
    new_posts = first_arrivals.groupBy(day).agg(count("*").alias("n_new"))
    duplicate_count = (col("n_rows") - zeroifnull("n_new")).alias("n_repeats")
    return counts.join(new_posts, "day", "left").select(
        "day", "n_rows", duplicate_count, *quality_checks
    )


def receiver_gaps(
    posts: DataFrame,
    min_gap: timedelta = timedelta(seconds=30),
    window: SlidingWindow = WINDOW,
) -> DataFrame:
    """Find gaps of at least `min_gap` between arrivals and count the empty windows in each.

    No such gap fits inside a slot of `min_gap`, so only each slot's first and last arrival matter.
    Gaps are detected first within buckets of a few thousand slots, then between buckets.
    """
    arrival_micros = unix_micros("received_at")
    slots = posts.groupBy(
        floor_div(arrival_micros, to_micros(min_gap)).alias("slot")
    ).agg(F.min(arrival_micros).alias("first"), F.max(arrival_micros).alias("last"))
    spans = sort_array(collect_list(struct("first", "last"))).alias("spans")
    bucket_id = floor_div(col("slot"), _SLOTS_PER_BUCKET)
    buckets = slots.groupBy(bucket_id).agg(spans).select("spans")
    bucket_bounds = buckets.select(
        element_at("spans", 1)["first"].alias("first"),
        element_at("spans", -1)["last"].alias("last"),
    )

    def get_gap_after(span: Column, i: Column) -> Column:
        return struct(
            span["last"].alias("start"), get("spans", i + 1)["first"].alias("end")
        )

    def count_closed_windows(cutoff: Column) -> Column:
        return floor_div(cutoff - to_micros(window.phase), to_micros(window.slide))

    start, end = col("start"), col("end")
    gaps = buckets.union(bucket_bounds.agg(spans)).select(
        inline(transform("spans", get_gap_after))
    )
    return gaps.filter(end - start >= to_micros(min_gap)).select(
        timestamp_micros(start).alias("gap_start"),
        timestamp_micros(end).alias("gap_end"),
        ((end - start) / 1e6).alias("seconds"),
        greatest(
            count_closed_windows(end)
            - count_closed_windows(start + to_micros(window.length)),
            lit(0),
        ).alias("empty_windows"),
    )


def delay_quantiles(posts: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute the p50, p90, p99 and maximum delay in milliseconds per arrival hour.

    Percentiles are approximated with mergeable sketches. Each is an observed delay whose rank is
    off by at most `rank_error` times the hour's row count.
    """
    delay_ms = delay_micros() / 1000
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = percentile_approx(
        delay_ms, list(quantiles.values()), int(1 / rank_error)
    )
    return posts.groupBy(period_start("received_at", HOUR).alias("hour_start")).agg(
        count("*").alias("n"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        F.max(delay_ms).alias("max_ms"),
    )


def model_coverage_daily(posts: DataFrame, models: Models) -> DataFrame:
    """Report term coverage, rows with no known term and the top unknown term per day and model."""
    documents = posts.select(
        utc_day("received_at").alias("day"),
        monotonically_increasing_id().alias("row"),
        "text",
    )
    topic_model, sentiment_model = models
    vocabulary = topic_model.weights.part(
        topic_model.scoring_weights().select("term").distinct()
    )
    coverage = _daily_vocabulary_coverage(
        "topic", word_occurrences(documents, ["day", "row"]), vocabulary
    ).unionByName(
        _daily_vocabulary_coverage(
            "sentiment",
            ngram_tokens(documents, ["day", "row"]),
            sentiment_model.effects,
        )
    )
    daily_counts = documents.groupBy("day").agg(count("*").alias("n_rows"))
    counts_by_model = daily_counts.withColumn(
        "model", explode(lit(["topic", "sentiment"]))
    )
    return counts_by_model.join(coverage, ["day", "model"], "left").select(
        "day",
        "model",
        "n_rows",
        zeroifnull("n_terms").alias("n_terms"),
        zeroifnull("n_known").alias("n_known"),
        (col("n_rows") - zeroifnull("n_understood")).alias("n_blind"),
        "top_unknown",
    )


def _daily_vocabulary_coverage(
    model_name: str, occurrences: DataFrame, vocabulary: LookupTable
) -> DataFrame:
    known_terms = vocabulary.part(vocabulary.rows.selectExpr("term", "true AS hit"))
    flagged_terms = known_terms.join_to(occurrences, ["term"], "left")
    # Count known terms by row and out-of-vocabulary terms by term in a single pass.
    counts = flagged_terms.groupBy(
        "day",
        when(col("hit"), col("row")).alias("row"),
        when(col("hit").isNull(), col("term")).alias("term"),
    ).count()
    is_known = col("term").isNull()
    n = col("count")
    return counts.groupBy("day").agg(
        lit(model_name).alias("model"),
        F.sum(n).alias("n_terms"),
        F.sum(when(is_known, n)).alias("n_known"),
        count_if(is_known).alias("n_understood"),
        F.min(when(~is_known, struct(-n, "term")))["term"].alias("top_unknown"),
    )
