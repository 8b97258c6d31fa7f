"""Read and write the records of WARC 1.1 files (ISO 28500)."""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnull,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cellpulse.llm.frames import broadcast_if_small, fingerprint, let
from cellpulse.llm.warc_parsing import parse_file
from cellpulse.sources.scratch import ScratchScope, materialize

_CRLF = "\r\n"
_BYTES_PER_BATCH = 1 << 22
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "file string, offset long, type string, record_id string, concurrent_to array<string>, "
    "refers_to string, target_uri string, date string, declared_digest string, http_head string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    revisit_from_bytes: int = 0,
    pages_per_file: int = 5_000,
) -> None:
    """Write `pages` (page_id, url, html) as gzipped WARC files to the new directory `output_dir`.

    Each page produces a request, a response, and a metadata record with its `page-id`. Payloads of
    at least `revisit_from_bytes` are deduplicated: the page with the lowest id gets the response,
    and the others get a revisit record referring to it. Files are committed by Spark's built-in
    writer, so a failed task leaves no partial files.

    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. A null id
    sorts last and is omitted from the metadata. Whitespace in urls is percent-encoded. Duplicate
    rows produce duplicate records with the same id. Extra columns are ignored, and empty input
    produces an archive with no records.
    """
    url = coalesce(nullif(pages.url, lit("")), lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    df = pages.select(
        "page_id", url.alias("url"), coalesce("html", lit("")).alias("html")
    )
    df = df.withColumn("sha1", F.sha1("html"))
    df = df.withColumn("capture", fingerprint("page_id", "url", "sha1"))

    with ScratchScope(pages.sparkSession):
        revisits = broadcast_if_small(_find_revisits(df, revisit_from_bytes))
        date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
        serialized = df.join(revisits, "capture", "left").select(
            _format_capture_records(date)
        )
        options = {
            "maxRecordsPerFile": pages_per_file,
            "zlib.compress.level": "BEST_SPEED",
        }
        serialized.write.options(**options).text(
            output_dir, compression="gzip", lineSep=2 * _CRLF
        )


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return (capture, original) for each page that duplicates an earlier page's payload."""
    page = struct(isnull("page_id").alias("unnumbered"), "page_id", "capture", "url")
    payloads = df.where(octet_length("html") >= min_bytes).select(
        struct("sha1", xxhash64("html").alias("check")).alias("payload"),
        page.alias("page"),
    )
    payloads = materialize(payloads, "payloads")
    first_page = F.min("page").alias("original")
    groups = payloads.groupBy("payload").agg(first_page, count("*").alias("n"))
    duplicates = payloads.join(
        materialize(groups.where(groups.n > 1), "originals"), "payload"
    )
    duplicates = duplicates.where(col("page.capture") != col("original.capture"))
    return materialize(
        duplicates.select("page.capture", "original").distinct(), "revisits"
    )


def _format_capture_records(date: Column) -> Column:
    """Serialize a page's request, response and metadata records, without the trailing separator."""
    url = col("url")
    html = col("html")
    original = col("original")
    is_revisit = original.isNotNull()
    response_id = _record_id(col("capture"), "response")

    def format_record(
        record_type: Column,
        role: str,
        content_type: str,
        block: Column,
        extra_fields: Mapping,
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(col("capture"), role),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            **extra_fields,
            "Content-Type": lit(content_type),
            "Content-Length": octet_length(block),
        }
        return concat(_format_header(lit("WARC/1.1"), fields), block)

    host, path = (
        regexp_extract(url, r"^[^:/]+://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = _format_header(
        concat(lit("GET /"), path, lit(" HTTP/1.1")), {"Host": host}
    )
    html_content_type = lit("text/html; charset=utf-8")
    response = {"Content-Type": html_content_type, "Content-Length": octet_length(html)}
    response = concat_ws(
        "", _format_header(lit("HTTP/1.1 200 OK"), response), when(~is_revisit, html)
    )
    metadata = concat_ws("", concat(lit("page-id: "), col("page_id"), lit(_CRLF)))
    payload_fields = {
        "WARC-Payload-Digest": concat(lit("sha1:"), let(col("sha1"), _base32)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original.capture, "response"),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    response_type = when(is_revisit, "revisit").otherwise("response")
    link_fields = {"WARC-Concurrent-To": response_id}
    return concat_ws(
        2 * _CRLF,
        format_record(
            lit("request"),
            "request",
            "application/http; msgtype=request",
            request,
            link_fields,
        ),
        format_record(
            response_type,
            "response",
            "application/http; msgtype=response",
            response,
            payload_fields,
        ),
        format_record(
            lit("metadata"),
            "metadata",
            "application/warc-fields",
            metadata,
            link_fields,
        ),
    )


def _format_header(first_line: Column, fields: Mapping[str, Column]) -> Column:
    """Build a header from `first_line`, one line per non-null field, and a final blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, first_line, *lines, lit(_CRLF))


def _record_id(capture: Column, role: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    digest = md5(concat(capture, lit(role.encode())))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    groups = (conv(substring(sha1, start, 10), 16, 32) for start in range(1, 40, 10))
    return translate(concat(*(lpad(group, 8, "0") for group in groups)), *_BASE32)


def read_records(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read the WARC files at `path` into a DataFrame with `RECORD_SCHEMA`.

    Files may be uncompressed, gzipped as a whole, or gzipped per record.

    HTTP blocks are split into `http_head` and `payload`; other blocks go entirely into `payload`.
    The payload size and base32 SHA-1 are computed on read, while `declared_digest` comes from the
    record header. With `payloads=False`, only metadata records keep their payload, which greatly
    reduces the data volume downstream.

    Each unparseable byte range produces one row of type `damaged`, and parsing resumes at the next
    record. This includes corrupt gzip members and records with an incorrect `Content-Length`. Each
    task loads one raw file into memory at a time, so files must be under 2 GB on disk.
    """
    schema = to_arrow_schema(DataType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in parse_file(file_path, content.as_py()):
                    keep_payload = payloads or record.type == "metadata"
                    buffer.append(
                        record if keep_payload else record._replace(payload=None)
                    )
                    buffered_bytes += 512 + len(buffer[-1].payload or b"")
                    if buffered_bytes > _BYTES_PER_BATCH:
                        yield pa.record_batch(list(zip(*buffer)), schema)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_batches, RECORD_SCHEMA)
