"""Subscriber-side reconstruction of map marker history, using only the summary channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    max_by,
    split,
    struct,
    substring,
    substring_index,
    unix_micros,
    when,
)

from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.operators.ordered import running_totals
from cellpulse.sources.lookup import LookupTable
from cellpulse.sources.scratch import materialize

MARKER_SCHEMA = (
    "cell_lat bigint, cell_lng bigint, shown_at timestamp, removed_at timestamp, "
    "n_messages bigint, n bigint, lat double, lng double, text string, topic string, "
    "sentiment string"
)
_DISPLAY_COLUMNS = ("n", "lat", "lng", "text", "topic", "sentiment")
_KEYS = [*CELL_COLUMNS, "emit_ts", "n"]
_LIFECYCLE_COLUMNS = ("shown_at", "removed_at", "n_messages")
# Maximum number of entries for a summary to be considered cheap to shuffle.
_SHORT_SUMMARY = 9


def decode_summaries(log: DataFrame) -> DataFrame:
    """Parse summary channel (emit_ts, message) rows into cell, centroid, count, text and labels.

    The text is not escaped, so it is read as everything between the first tab and the two labels.
    """
    header, labels = (
        substring_index("message", "\t", field_count) for field_count in (1, -2)
    )
    header_values = split(header, ":").cast("array<double>")
    text_length = length("message") - length(header) - length(labels) - 2
    return log.select(
        "emit_ts",
        *(
            header_values[i].cast("long").alias(name)
            for i, name in enumerate(CELL_COLUMNS)
        ),
        header_values[4].cast("long").alias("n"),
        header_values[2].alias("lat"),
        header_values[3].alias("lng"),
        substring("message", length(header) + 2, text_length).alias("text"),
        substring_index(labels, "\t", 1).alias("topic"),
        substring_index(labels, "\t", -1).alias("sentiment"),
    )


def marker_history(log: DataFrame) -> DataFrame:
    """Return each marker's lifetime and earliest peak-count summary as `MARKER_SCHEMA` rows.

    A cell's messages are sessionized into markers by a running count of prior removals, computed on
    rows pre-aggregated by timestamp and in chunks for skewed cells. Texts are joined back only at
    the end, so `log` is scanned several times and should be materialized.
    """
    messages = decode_summaries(log).withColumn("shows", col("n") > 0)
    events = messages.groupBy(*CELL_COLUMNS, "emit_ts", "shows").agg(
        count_if("shows").alias("n_messages"), F.max("n").alias("n")
    )
    removal_flag = (~col("shows")).cast("long")
    events = materialize(events, "marker-instants").withColumn("removals", removal_flag)
    running_counts = running_totals(
        events, CELL_COLUMNS, ["emit_ts", "shows"], ["removals"]
    )
    markers = running_counts.groupBy(*CELL_COLUMNS, col("removals") - removal_flag).agg(
        F.min("emit_ts").alias("shown_at"),
        F.max(when(~col("shows"), col("emit_ts"))).alias("removed_at"),
        F.sum("n_messages").alias("n_messages"),
        F.max("n").alias("n"),
        max_by("emit_ts", struct("n", -unix_micros("emit_ts"))).alias("emit_ts"),
    )
    shown_markers = materialize(
        markers.filter("n_messages > 0").select(*_KEYS, *_LIFECYCLE_COLUMNS),
        "marker-stays",
    )
    # Deduplicate, since several messages can share the same cell, timestamp and count.
    matches = (
        _filter_candidate_messages(messages, shown_markers)
        .join(shown_markers, _KEYS)
        .groupBy(*_KEYS, *_LIFECYCLE_COLUMNS)
    )
    peak_summaries = matches.agg(F.max(struct(*_DISPLAY_COLUMNS)).alias("fullest"))
    return peak_summaries.select(*CELL_COLUMNS, *_LIFECYCLE_COLUMNS, "fullest.*")


def _filter_candidate_messages(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Filter `messages` to candidate peak summaries to avoid shuffling other long messages.

    Hot cells produce most of the text but have few markers, so their keys can be broadcast.
    """
    is_long = col("n") > _SHORT_SUMMARY
    long_candidates = LookupTable(markers.filter(is_long).select(_KEYS)).join_to(
        messages.filter(is_long), _KEYS, "semi"
    )
    return messages.filter(col("n").between(1, _SHORT_SUMMARY)).unionByName(
        long_candidates
    )
