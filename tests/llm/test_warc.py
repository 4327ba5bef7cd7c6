"""Round-trip tests for WARC archives, covering random access and sequential reads."""

import base64
import hashlib
import io

import pytest
import zstandard
from pyspark.errors import PythonException

from calima.llm import jobs
from calima.llm.__main__ import main
from calima.llm.seekable import FrameReader
from calima.llm.warc import read_records, write_archive
from calima.runtime import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path, many_partitions):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = random_text(0, 100_000)
    rows = [
        (7, "a", warc_like_html),
        (3, "b\r\nX: é", warc_like_html),
        (None, "c", warc_like_html),
        (4, None, None),
        (5, "", ""),
    ]
    pages = with_conflicting_columns(
        create_local_df(
            spark, [*rows, (6, "d", long_html), (6, "d", long_html)], PAGES_SCHEMA
        )
    )
    records = read_records(
        write_archive(pages, str(tmp_path / "an archive")), str(tmp_path / "an archive")
    )
    size = len(warc_like_html.encode())
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert collect_sorted_rows(records, *columns) == [
        (None, "c", "revisit", 3, size, digest(warc_like_html), None),
        (
            3,
            "b%0D%0AX:%20%C3%A9",
            "response",
            None,
            size,
            digest(warc_like_html),
            warc_like_html.encode(),
        ),
        (4, "about:blank", "response", None, 0, digest(""), b""),
        (5, "about:blank", "revisit", 4, 0, digest(""), None),
        *[
            (
                6,
                "d",
                "response",
                None,
                len(long_html.encode()),
                digest(long_html),
                long_html.encode(),
            )
        ]
        * 2,
        (7, "a", "revisit", 3, size, digest(warc_like_html), None),
    ]


def test_lookup_reads_only_its_frame_and_standard_reader_reads_all_records(
    spark, tmp_path
):
    pages = create_local_df(
        spark, [(n, "u", random_text(n % 150, 100)) for n in range(200)], PAGES_SCHEMA
    ).coalesce(1)
    index = write_archive(
        pages,
        str(tmp_path),
        min_revisit_bytes=10**6,
        frame_bytes=4000,
        bundle_bytes=30_000,
    )
    bundles = {
        file.name: file.read_bytes() for file in tmp_path.glob("bundles/*.warc.zst")
    }
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(b"".join(bundles.values()), read_across_frames=True)
        .read()
    )
    assert len(bundles) > 1
    assert decompressed.count(b"WARC-Type: response") == 200

    entry = index.filter("page_id = 9").first()
    assert entry.frame > 0
    # Corrupt the first frame to verify that the lookup does not read it.
    (tmp_path / "bundles" / entry.bundle).write_bytes(
        bytes(50) + bundles[entry.bundle][50:]
    )
    filtered_index = index.filter(index.record_id == entry.record_id)
    assert collect_sorted_rows(
        read_records(filtered_index, str(tmp_path)), "payload"
    ) == [(random_text(9, 100).encode(),)]
    with pytest.raises(PythonException, match="Zstd"):
        read_records(index, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(bundles[entry.bundle][:-1]))


def test_cli_job_round_trips_every_page(spark, corpus_dir, tmp_path):
    main(["archived_pages", f"--data={corpus_dir}", f"--out={tmp_path}"])
    assert list(tmp_path.glob("archive/bundles/*.warc.zst"))
    pages = collect_sorted_rows(
        jobs.read_table(spark, corpus_dir, "pages"), "page_id", "html"
    )
    records = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert records == [
        (page_id, len(html.encode()), digest(html)) for page_id, html in pages
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert read_records(
        write_archive(create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path)),
        str(tmp_path),
    ).isEmpty()
