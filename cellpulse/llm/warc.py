"""Group WARC records into captures: one nested row per request/response exchange.

The records of a capture may appear in any order and span multiple files. Crawlers also differ in
which record carries the `WARC-Concurrent-To` field, so links are treated as undirected edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    lit,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cellpulse.llm.frames import broadcast_if_small
from cellpulse.sources.scratch import ScratchScope, materialize

# Record types that contain or reference a server response.
RESPONSE_TYPES = ["response", "revisit", "resource"]


def assemble_captures(records: DataFrame, *, records_per_row: int = 1_000) -> DataFrame:
    """Group the output of `warc_records.read_records` into captures.

    Each row has a `capture_id`, a `response`, and the arrays `requests` and `metadata`, sorted by
    record id. Records of any other type go into `metadata`.

    Each record is assigned to the response that is the fewest links away, with ties broken by the
    lowest id. A record with no reachable response, such as a file's `warcinfo`, gets its own row
    with a null response. Records are deduplicated by id, and a missing id is derived from the file
    and offset. A capture with more than `records_per_row` records is split into rows of roughly
    that size, numbered by `part`, with the response in part 0. Extra columns are preserved in the
    nested records. Empty input produces empty output.
    """
    fallback_id = concat(lit("<"), concat_ws("#", "file", "offset"), lit(">"))
    records = records.withColumn("record_id", coalesce("record_id", fallback_id))
    with ScratchScope(records.sparkSession) as scope:
        records = materialize(records, "records")
        capture_ids = _resolve_capture_ids(records)
        num_parts = ceil(count("*") / records_per_row).alias("parts")
        sizes = capture_ids.groupBy("capture_id").agg(num_parts)
        oversized = broadcast_if_small(
            materialize(sizes.filter(sizes.parts > 1), "large-captures")
        )

        nested = records.select("record_id", struct("*").alias("record"))
        nested = nested.dropDuplicates(["record_id"]).join(
            capture_ids, "record_id", "left"
        )
        nested = nested.withColumn("capture_id", coalesce("capture_id", "record_id"))
        is_response = _is_response(col("record.type"))
        part = zeroifnull(when(~is_response, pmod(xxhash64("record_id"), "parts")))
        grouped = nested.join(oversized, "capture_id", "left").groupBy(
            "capture_id", part.alias("part")
        )
        members = sort_array(collect_list(struct("record_id", "record"))).record
        captures = grouped.agg(members.alias("members")).select(
            "capture_id",
            "part",
            get(F.filter("members", lambda r: _is_response(r.type)), 0).alias(
                "response"
            ),
            F.filter("members", _is_request).alias("requests"),
            F.filter(
                "members", lambda r: ~_is_response(r.type) & ~_is_request(r)
            ).alias("metadata"),
        )
        return scope.keep(captures, "captures")


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the capture each revisit refers to, or null if not found."""
    is_revisit = col("response.type").eqNullSafe("revisit")
    originals = captures.filter(~is_revisit & col("response").isNotNull())
    originals = originals.select(struct("*").alias("original"))
    join_condition = col("response.refers_to") == col("original.capture_id")
    revisits = captures.filter(is_revisit).join(originals, join_condition, "left")
    return revisits.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)


def metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of the field `name` in a capture's `metadata` records, or null."""
    blocks = array_join(transform(metadata, lambda r: r.payload.cast("string")), "\n")
    return nullif(regexp_extract(blocks, rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1), lit(""))


def _is_response(record_type: Column) -> Column:
    return coalesce(record_type.isin(RESPONSE_TYPES), lit(False))


def _is_request(record: Column) -> Column:
    return record.type.eqNullSafe("request")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Return (record_id, capture_id) for each non-response record reachable from a response."""
    responses = records.filter(_is_response(records.type))
    edges = records.select("record_id", explode("concurrent_to").alias("neighbour"))
    edges = edges.union(edges.select("neighbour", "record_id"))
    unresolved_edges = edges.join(responses, "record_id", "left_anti")
    frontier = responses.select(
        "record_id", col("record_id").alias("capture_id")
    ).distinct()
    capture_ids = None
    while True:
        candidates = unresolved_edges.join(
            frontier.toDF("neighbour", "capture_id"), "neighbour", "left"
        )
        candidates = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        candidates = materialize(candidates, "owners")
        frontier = candidates.filter(col("capture_id").isNotNull())
        capture_ids = frontier if capture_ids is None else capture_ids.union(frontier)
        num_candidates, num_resolved = candidates.agg(
            count("*"), count("capture_id")
        ).first()
        if num_resolved in (0, num_candidates):
            return capture_ids
        unresolved_edges = edges.join(
            candidates.filter(isnull("capture_id")), "record_id", "left_semi"
        )
