"""Tests for WARC archives and the capture index, using synthetic pages and URLs."""

import base64
import gzip
import hashlib
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rowtally.llm import queries
from rowtally.llm.capture_index import build_capture_histories, merge_runs, url_key
from rowtally.llm.warc import WebArchives, read_archive
from tests.llm.samples import read_parquet_rows
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_records(pages, min_revisit_bytes=0):
    payloads = [(html or "").encode() for *_, html in pages]
    sorted_indices = sorted(
        range(len(pages)), key=lambda i: (pages[i][0] is not None, pages[i][0] or 0)
    )
    response_index = {
        payloads[i]: i for i in sorted_indices if len(payloads[i]) >= min_revisit_bytes
    }
    for i, payload in enumerate(payloads):
        type_and_ref = (
            ("response", None)
            if response_index.get(payload, i) == i
            else ("revisit", pages[response_index[payload]][0])
        )
        yield pages[i][0], len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_merge_runs_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.com/a/?y&x#top": "com,example)/a?x&y",
        "http://user@blog.example.org:80": "org,example,blog)/",
        "http://example.org:8080/A/b.html?": "org,example:8080)/a/b.html",
        "example.org/a b\n": "org,example)/ab",
        "": ")/",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert_same_rows(urls_df.select("url", url_key(col("url"))), expected_keys.items())


def test_record_is_readable_at_offset_and_corruption_is_reported(
    spark, configure, tmp_path
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    pages_df = spark.createDataFrame(
        [(1, "http://example.org/", "<p>"), (2, "http://example.net/", "<p>")],
        PAGE_SCHEMA,
    )
    archives = WebArchives.write(
        pages_df.coalesce(1), str(tmp_path), lit("2024-05-06 09:00:00.25")
    )
    revisit, response = archives.records().sort("page_id").collect()
    data = Path(urlparse(archives.folder_uri).path, revisit.file).read_bytes()
    lines = (
        gzip.decompress(data[revisit.offset : revisit.offset + revisit.length])
        .decode()
        .split("\r\n")
    )
    assert lines[0] == "WARC/1.1"
    assert {
        f"WARC-Refers-To: {response.record_id}",
        "WARC-Date: 2024-05-06T00:00:00.250000Z",
    } < set(lines)

    # Deliberately corrupt the archive: first truncate it, then alter a payload.
    with pytest.raises(ValueError, match=f"byte {response.offset} of cut is damaged"):
        list(read_archive(pa.BufferReader(data[:-5]), "cut"))
    altered = gzip.compress(
        gzip.decompress(data[response.offset :]).replace(b"<p>", b"<b>")
    )
    with pytest.raises(ValueError, match="does not match its digest"):
        list(read_archive(pa.BufferReader(altered), "altered"))


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = WebArchives.write(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert (
        archives.listing.isEmpty()
        and build_capture_histories(archives.records()).isEmpty()
    )


def test_archived_captures_round_trips_every_page(spark, folder):
    pages = [tuple(page.values()) for page in read_parquet_rows(folder, "pages")]
    assert_same_rows(
        queries.archived_captures(spark, folder).select(RECORD_COLUMNS),
        expected_records(pages),
    )
