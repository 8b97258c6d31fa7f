"""Exact substring deduplication of a corpus using sharded suffix arrays.

A window is a substring of `length` bytes. It is a duplicate if and only if a neighbour in suffix
order starts with the same bytes, so only suffixes whose windows could be equal need to be sorted:

1. Key each window by its anchor (minimizer), the substring with the smallest hash. Equal windows
   have equal keys, and consecutive windows with the same key form a segment.
2. Deduplicate and count the segments whose key occurs more than once, then shuffle them by key.
   Each shard thus holds highly repetitive text, and prefix-free parsing builds its suffix array.
   Chance anchor matches grow with the corpus, so text that cannot match is pruned first.
3. Split skewed keys with too much text for one shard, such as a widely quoted passage, by rekeying
   their segments with longer anchors. The longest anchor is the window itself.

Hashes are only used to partition and prefilter the text. Removal is decided by comparing bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    inline_outer,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from cellpulse.llm import arrays
from cellpulse.llm.frames import fingerprint, let
from cellpulse.llm.prefix_free import rolling_hashes, suffix_array
from cellpulse.session import default_settings
from cellpulse.sources.lookup import LookupTable
from cellpulse.sources.scratch import ScratchScope, materialize

_TEXT_BYTES_PER_BATCH = 1 << 21
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
# Use a shuffled hash join to avoid sorting the texts when the other side's partitions are small.
_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove duplicate passages and return each row's id, `n_bytes`, `removed` spans and `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a window of `length` bytes that also occurs
    elsewhere in the input, in the same text or another, overlapping or not. All occurrences are
    removed. Spans are maximal, sorted and half-open: [`start`, `end`). `kept` is binary because a
    span boundary may split a character. Each task sorts about `shard_bytes` at a time; this does
    not affect the result.

    Null text is treated as empty, and texts are never truncated. Every row counts as a document
    regardless of its id, even null, so duplicate rows match each other. Other columns are ignored,
    and empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    content = coalesce(docs[text_column].cast("binary"), lit(b""))
    texts = docs.select(docs[id_column].alias("id"), content.alias("bytes"))
    texts = texts.withColumns({"text_id": fingerprint("id", "bytes"), "copies": lit(1)})
    anchor_lengths = sorted({max(1, length // 6), max(1, length * 5 // 6), length})

    spark = docs.sparkSession
    with ScratchScope(spark) as scope, default_settings(spark, _JOIN_SETTINGS):
        spans = _repeated_spans(texts.drop("id"), length, anchor_lengths, shard_bytes)
        spans = scope.keep(_group_spans_by_text(spans), "repeated-spans")
    joined = texts.join(spans, "text_id", "left").select("id", "bytes", "spans")
    schema = (
        f"id {joined.schema['id'].dataType.simpleString()}, n_bytes long, "
        "removed array<struct<start: long, end: long>>, kept binary"
    )
    return joined.mapInArrow(_remove_spans_in_batches, schema).withColumnRenamed(
        "id", id_column
    )


def _repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return (text_id, start, end) spans of duplicate windows in `texts` (text_id, bytes, copies)."""
    occurrences = _shared_segments(texts, length, anchor_lengths[0])
    segments = occurrences.groupBy(col("segment_id").alias("text_id"), "key", "bytes")
    segments = materialize(
        segments.agg(F.sum("copies").alias("copies")), "distinct-segments"
    )

    spans = _find_repeats_by_shard(segments, length, shard_bytes)
    if anchor_lengths[1:]:
        key_sizes = segments.groupBy("key").agg(F.sum(F.length("bytes")).alias("size"))
        skewed_keys = key_sizes.filter(col("size") > shard_bytes).select("key")
        skewed_keys = LookupTable(materialize(skewed_keys, "crowded-keys"))
        if skewed_keys.measure().rows:
            non_skewed, skewed = (
                skewed_keys.join_to(segments, ["key"], how) for how in ("anti", "semi")
            )
            skewed_spans = _repeated_spans(
                skewed.drop("key"), length, anchor_lengths[1:], shard_bytes
            )
            spans = _find_repeats_by_shard(non_skewed, length, shard_bytes).unionByName(
                _merge_overlapping_spans(skewed_spans)
            )
    spans = materialize(
        spans.withColumnRenamed("text_id", "segment_id"), "segment-spans"
    )
    shifted_bounds = (
        (col("offset") + col(bound)).alias(bound) for bound in ("start", "end")
    )
    return occurrences.join(spans, "segment_id").select("text_id", *shifted_bounds)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each segment's overlapping `spans` to limit fan-out when joining to its occurrences."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended_last = last.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, F.size(acc) - 1), extended_last)
        return when(span.start <= last.end, merged).otherwise(array_append(acc, span))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    return _group_spans_by_text(spans).select(
        "text_id", inline_outer(aggregate("spans", empty_spans, merge_span))
    )


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return spans.groupBy("text_id").agg(sorted_spans.alias("spans"))


def _shared_segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return segments with a repeated anchor as (text_id, copies, offset, key, bytes, segment_id)."""

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.text_chunks(batch["bytes"], _TEXT_BYTES_PER_BATCH):
                rows = batch[chunk]
                if segment_batches := list(
                    _segments(
                        *arrays.flatten_bytes(rows["bytes"]), length, anchor_length
                    )
                ):
                    text_idx, offset, size, key, anchor_counts = map(
                        np.concatenate, zip(*segment_batches)
                    )
                    count = anchor_counts * rows["copies"].to_numpy()[text_idx]
                    columns = [rows["text_id"].take(text_idx), offset, size, key, count]
                    yield pa.record_batch(
                        columns, ["text_id", "offset", "size", "key", "count"]
                    )

    def extract_segments(content: Column) -> Column:
        def extract_segment(location: Column) -> Column:
            segment_bytes = substring(
                content, location.offset.cast("int") + 1, location["size"].cast("int")
            )
            return location.dropFields("size").withField("bytes", segment_bytes)

        return transform("places", extract_segment)

    with ScratchScope(texts.sparkSession) as scope:
        schema = "text_id binary, offset long, size long, key long, count long"
        locations = materialize(texts.mapInArrow(locate_segments, schema), "anchors")
        counts = locations.groupBy("key").agg(F.sum("count").alias("total"))
        shared_keys = materialize(
            counts.filter(counts.total > 1).select("key"), "shared-anchors"
        )
        candidates = locations.join(shared_keys, "key", "left_semi").groupBy("text_id")
        candidates = candidates.agg(
            sort_array(collect_set(struct("offset", "size", "key")))
        )
        candidates = materialize(candidates.toDF("text_id", "places"), "segment-places")
        segments = texts.join(candidates, "text_id")
        segments = segments.select(
            "text_id", "copies", inline(let(col("bytes"), extract_segments))
        )
        return scope.keep(
            segments.withColumn("segment_id", fingerprint("bytes")), "segments"
        )


def _segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of each segment's text index, offset in that text, size, key and anchor count."""
    anchors_per_window = length - anchor_length + 1
    boundaries = np.union1d(offsets, offsets - length + 1)
    positions = np.arange(_WINDOWS_PER_BATCH + length, dtype=np.uint64)
    for begin in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = rolling_hashes(
            data[begin : begin + _WINDOWS_PER_BATCH + length - 1], anchor_length
        )
        minimizers = hashes & ~_POSITION_MASK | positions[: len(hashes)]
        covered = 1
        while covered < anchors_per_window:
            step = min(covered, anchors_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        is_start = arrays.changes(minimizers)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [begin, begin + len(minimizers)]))
            ]
            - begin
        ] = True
        starts = np.flatnonzero(is_start)
        keys = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
        text_idx = np.searchsorted(offsets, begin + starts, "right") - 1
        in_bounds = begin + starts + length <= offsets[text_idx + 1]

        first_idx = np.flatnonzero(arrays.changes(keys, text_idx, in_bounds))
        sizes = np.diff(starts[first_idx], append=len(minimizers)) + length - 1
        offset = begin + starts[first_idx] - offsets[text_idx[first_idx]]
        columns = (
            text_idx[first_idx],
            offset,
            sizes,
            keys[first_idx],
            np.diff(first_idx, append=len(starts)),
        )
        yield tuple(column[in_bounds[first_idx]] for column in columns)


def _find_repeats_by_shard(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return (text_id, start, end) spans of duplicate windows among `segments` with the same key."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in arrays.rebatch_by_group(batches, ["key"]):
            bounds = np.append(
                np.flatnonzero(arrays.changes(rows["key"].to_numpy())), len(rows)
            )
            sizes = np.add.reduceat(
                pc.binary_length(rows["bytes"]).to_numpy(), bounds[:-1]
            )
            for key_range in arrays.chunks(sizes, shard_bytes // 2):
                shard = rows[bounds[key_range.start] : bounds[key_range.stop]]
                yield _shard_spans(shard.combine_chunks().to_batches()[0], length)

    sorted_segments = segments.repartition("key").sortWithinPartitions("key")
    return sorted_segments.mapInArrow(
        process_partition, "text_id binary, start long, end long"
    )


def _shard_spans(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return spans covering whole segments with multiple copies and duplicate windows in the rest."""
    data, offsets = arrays.flatten_bytes(shard["bytes"])
    is_unique = shard["copies"].to_numpy() == 1
    keys = shard["key"].to_numpy()
    window_counts = (np.diff(offsets) - length + 1) * np.isin(keys, keys[is_unique])
    segment_idx = arrays.lengths_to_parent_indices(window_counts)
    starts = arrays.ranges(offsets[:-1], window_counts)
    is_candidate = _mark_candidate_windows(
        rolling_hashes(data, length)[starts], is_unique[segment_idx]
    )
    segment_idx = segment_idx[is_candidate]
    starts = starts[is_candidate]
    is_duplicate = (
        _mark_duplicate_windows(data, segment_idx, starts, length)
        & is_unique[segment_idx]
    )
    segment_idx, starts = (
        segment_idx[is_duplicate],
        (starts - offsets[segment_idx])[is_duplicate],
    )

    is_first = arrays.changes(segment_idx) | (np.diff(starts, prepend=0) > length)
    duplicate_segments = np.flatnonzero(~is_unique)
    columns = [
        shard["text_id"].take(np.append(segment_idx[is_first], duplicate_segments)),
        np.append(starts[is_first], np.zeros_like(duplicate_segments)),
        np.append(
            starts[np.roll(is_first, -1)] + length, np.diff(offsets)[duplicate_segments]
        ),
    ]
    return pa.record_batch(columns, ["text_id", "start", "end"])


def _mark_candidate_windows(hashes: np.ndarray, needs_check: np.ndarray) -> np.ndarray:
    """Mark windows that share a hash, if at least one window with that hash has `needs_check` set."""
    sorted_hashes = np.sort(
        hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    )
    window_idx = (sorted_hashes & _POSITION_MASK).view(np.int64)
    group_idx = np.cumsum(arrays.changes(sorted_hashes & ~_POSITION_MASK))
    is_candidate_group = (np.bincount(group_idx) > 1) & (
        np.bincount(group_idx, needs_check[window_idx]) > 0
    )
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[window_idx] = is_candidate_group[group_idx]
    return is_candidate


def _mark_duplicate_windows(
    data: np.ndarray, segment_idx: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Mark windows that equal a neighbour in suffix order. `starts` must be in ascending order."""
    if not len(starts):
        return np.zeros(0, bool)
    is_first = arrays.changes(segment_idx)
    sizes = starts[np.roll(is_first, -1)] + length - starts[is_first]
    data = data[arrays.ranges(starts[is_first], sizes)]
    offsets = arrays.lengths_to_offsets(sizes)
    starts = starts + (offsets[:-1] - starts[is_first])[np.cumsum(is_first) - 1]
    order = suffix_array(data, offsets, starts)

    is_duplicate = np.zeros(len(data), bool)
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    batch_size = 1 + _TEXT_BYTES_PER_BATCH // (4 * length)
    for begin in range(0, len(order), batch_size):
        neighbours = windows[order[begin : begin + batch_size + 1]]
        match_idx = begin + np.flatnonzero(neighbours[:-1] == neighbours[1:])
        is_duplicate[order[match_idx]] = is_duplicate[order[match_idx + 1]] = True
    return is_duplicate[starts]


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.text_chunks(batch["bytes"], _TEXT_BYTES_PER_BATCH):
            yield _remove_spans(batch[chunk])


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's sorted spans where they overlap or are adjacent, then remove those bytes."""
    data, offsets = arrays.flatten_bytes(rows["bytes"])
    spans, text_idx = (
        rows["spans"].flatten(),
        pc.list_parent_indices(rows["spans"]).to_numpy(),
    )
    starts, ends = (
        spans.field(bound).to_numpy() + offsets[text_idx] for bound in ("start", "end")
    )
    max_ends = np.maximum.accumulate(ends)
    is_first = arrays.changes(text_idx) | (starts > np.roll(max_ends, 1))
    text_idx, starts, ends = (
        text_idx[is_first],
        starts[is_first],
        max_ends[np.roll(is_first, -1)],
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_lengths = np.diff(offsets) - np.bincount(
        text_idx, ends - starts, len(rows)
    ).astype(np.int64)
    kept_bytes = arrays.binary_array(
        data[keep_mask], arrays.lengths_to_offsets(kept_lengths)
    ).cast(rows["bytes"].type)

    merged = [starts - offsets[text_idx], ends - offsets[text_idx]]
    merged = pa.StructArray.from_arrays(merged, fields=_SPAN_LIST_TYPE.value_type)
    removed_spans = arrays.list_array(
        merged, np.bincount(text_idx, minlength=len(rows))
    )
    columns = [rows["id"], np.diff(offsets), removed_spans, kept_bytes]
    return pa.record_batch(columns, ["id", "n_bytes", "removed", "kept"])
