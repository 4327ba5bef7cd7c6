"""WARC 1.1 archives as seekable Zstandard bundles, with an index from record id to frame and offset."""

import base64
import hashlib
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.llm.rows import num_partitions_for
from calima.llm.seekable import FrameReader, FrameWriter
from calima.llm.tasks import Rows, map_rows
from calima.operators.frames import broadcast_if_small, with_group_aggregates
from calima.runtime import checkpoint_to_parquet
from calima.sources.folders import Location

_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

# Each read task is assigned runs of this many consecutive frames, up to about this many bytes of records.
_FRAMES_PER_RUN = 16
_BYTES_PER_TASK = 256 * 2**20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 * 2**10,
    bundle_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new archive in ``folder`` and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the rest become revisit records. Each task streams its pages to ``bundles/*.warc.zst``,
    which any Zstandard reader can also read sequentially. The folder must be accessible to both Spark and PyArrow.
    Every task attempt uses new file names and only the successful one is indexed, so retries create no duplicates.

    Null html becomes an empty payload. A null id sorts last, and a null or empty URL is written as ``about:blank``.
    A row with the same id, URL and html as a response is written as that response again. Other columns are ignored.
    """
    archive = Location(pages.sparkSession, folder)
    (archive / "bundles").make_folder()
    bundles_uri = (archive / "bundles").uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Rows) -> Rows:
        fs, path = FileSystem.from_uri(bundles_uri)
        for first_row in rows:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(
                f"{path}/{bundle_name}", compression=None
            ) as file:
                writer = FrameWriter(file, frame_bytes)
                for record_id, page_id, url, payload, original in chain(
                    [first_row], rows
                ):
                    record = _format_record(
                        record_id, page_id, url, date, payload, original
                    )
                    yield record_id, page_id, bundle_name, *writer.add(record), len(
                        record
                    )
                    if file.tell() >= bundle_bytes:
                        break
                writer.finish()

    map_rows(
        _mark_revisits(pages, min_revisit_bytes), write_partition, _INDEX_SCHEMA
    ).write.parquet((archive / "index").path)
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's ``bundle`` and ``frame``, and its ``offset`` and ``length`` within the frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        (Location(spark, folder) / "index").path
    )


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index ``entries``, loading only the frames that contain them.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. A response includes its
    ``payload``, verified against the digest; a revisit has no payload and the response's page id in ``refers_to``.
    """
    spark = entries.sparkSession
    bundles_uri = (Location(spark, folder) / "bundles").uri()

    def read_partition(rows: Rows) -> Rows:
        fs, path = FileSystem.from_uri(bundles_uri)
        for bundle_name, bundle_entries in groupby(rows, itemgetter(0)):
            with fs.open_input_file(f"{path}/{bundle_name}") as file:
                reader = FrameReader(file)
                for frame_number, frame_entries in groupby(
                    bundle_entries, itemgetter(1)
                ):
                    frame = reader.frame(frame_number)
                    for _, _, offset, length in frame_entries:
                        yield _parse_record(frame[offset : offset + length])

    num_partitions = num_partitions_for(
        entries.agg(F.sum("length")).first()[0] or 0, _BYTES_PER_TASK
    )
    partitioned = entries.select("bundle", "frame", "offset", "length").repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        "bundle",
        F.floor(F.col("frame") / _FRAMES_PER_RUN),
    )
    return map_rows(
        partitioned.sortWithinPartitions("bundle", "frame", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's record id and, for revisits, its ``original``. Duplicates are detected by digest only."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    records = records.withColumn("content", F.sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    digests = checkpoint_to_parquet(
        records.filter(F.length("payload") >= min_revisit_bytes).select(
            "record_id", "page_id", "content"
        )
    )
    original = F.min(
        F.struct(F.isnull("page_id").alias("no_id"), "page_id", "record_id")
    ).alias("original")
    grouped = with_group_aggregates(digests, ["content"], [original], ["record_id"])
    revisits = checkpoint_to_parquet(
        grouped.filter("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )
    joined = records.join(broadcast_if_small(revisits), "record_id", "left")
    return joined.select("record_id", "page_id", "url", "payload", "original")


def _record_id() -> Column:
    """Build a name-based UUID, so record ids are stable across reruns."""
    hex_digest = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", r"urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _format_record(
    record_id: str,
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        [
            ("Content-Type", "text/html; charset=utf-8"),
            ("Content-Length", len(payload)),
        ],
    )
    block = http_headers if original else http_headers + payload
    fields = [
        ("WARC-Type", "revisit" if original else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "about:blank", safe=punctuation)),
        ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
        ("Page-ID", page_id),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if original:
        fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            ("WARC-Refers-To", f"<{original['record_id']}>"),
            ("Refers-To-Page-ID", original["page_id"]),
        ]
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    fields, rest = _split_headers_and_body(record)
    http_headers, body = _split_headers_and_body(rest[: int(fields["Content-Length"])])
    record_id = fields["WARC-Record-ID"].strip("<>")
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "response" and _digest(body) != digest:
        raise ValueError(f"the payload of {record_id} doesn't match its digest")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    payload = body if record_type == "response" else None
    return (
        record_id,
        record_type,
        page_id,
        fields["WARC-Target-URI"],
        int(http_headers["Content-Length"]),
        digest,
        refers_to,
        payload,
    )


def _format_headers(first_line: str, fields: Iterable[tuple[str, object]]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
