"""Read and write web pages as WARC 1.1 archives, with one gzip member per record.

Payloads are deduplicated: each is stored once in a `response` record, and its other captures become `revisit` records
that hold the HTTP headers and reference the response. Two extension fields store the page ID and the referenced page ID.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    lit,
    octet_length,
    timestamp_add,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowtally.llm import storage
from rowtally.llm.corpus import assign_row_ids, settle
from rowtally.llm.text import iter_text_slices, to_valid_utf8
from rowtally.operators.lookup import lookup_join
from rowtally.sources.editions import SnapshotStore

# Roll over to a new archive once the current one reaches this size.
ARCHIVE_BYTES = 256 << 20
# Constants defined by the WARC standard, and the URI characters that need no percent-encoding.
VERSION_LINE = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
# Placeholders for a missing URL or capture timestamp.
UNKNOWN_URI = "about:invalid"
UNKNOWN_DATE = "1970-01-01T00:00:00.000000Z"

_CAPTURE = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_READ_BYTES = 16 << 10


class WebArchives:
    """The latest complete snapshot of WARC archives under a path."""

    def __init__(self, spark: SparkSession, path: str):
        snapshot = SnapshotStore(spark, path).current()
        self.listing = spark.read.parquet((snapshot.folder / "listing").path)
        self.folder_uri = (snapshot.folder / "files").uri()

    @classmethod
    def write(
        cls,
        pages_df: DataFrame,
        path: str,
        captured_at: Column | None = None,
        min_revisit_bytes: int = 0,
        level: int = 4,
    ) -> "WebArchives":
        """Write one record per row (`page_id`, `url`, `html`), with the full UTF-8 HTML as its payload.

        Among duplicate payloads of at least `min_revisit_bytes`, the row with the highest `page_id` becomes the
        response. Null IDs sort lowest, and ties are resolved in favor of the last row. Null HTML is treated as empty.
        Invalid URI characters are percent-encoded, a null URL round-trips as null, and a missing timestamp defaults
        to the Unix epoch. Empty input produces no archives.
        """
        spark = pages_df.sparkSession
        archive_bytes = ARCHIVE_BYTES
        timestamp = (lit(None) if captured_at is None else captured_at).cast(
            "timestamp"
        )
        utc_timestamp = timestamp_add(
            "MICROSECOND",
            unix_micros(timestamp),
            expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
        )
        captures_df = pages_df.select(
            col("page_id").cast("long"),
            to_valid_utf8("url").alias("url"),
            coalesce(
                date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
                lit(UNKNOWN_DATE),
            ).alias("date"),
            coalesce("html", lit("")).cast("binary").alias("payload"),
        )
        records_df = assign_row_ids(captures_df).df.selectExpr(
            "struct(row.page_id AS page_id, row_id, row.url AS url, row.date AS date) AS capture",
            "row.payload",
            "unhex(sha1(row.payload)) AS digest",
        )
        duplicates = settle(
            records_df.where(octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("capture").alias("original"), F.count("*").alias("count"))
            .where("count > 1")
        )
        records_df = lookup_join(
            records_df, duplicates, "digest", "left", key_counts=duplicates.df
        ).drop("count")

        with SnapshotStore(spark, path).publishing() as snapshot:
            folder_uri = (snapshot.folder / "files").uri()

            def write_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                rows = (
                    row
                    for batch in batches
                    for span in iter_text_slices(batch["payload"])
                    for row in batch[span].to_pylist()
                )
                members = (
                    gzip.compress(_serialize_record(**row), level, mtime=0)
                    for row in rows
                )
                return _write_archives(members, folder_uri, archive_bytes)

            listing_df = records_df.mapInArrow(
                write_partition, "file string, records long, bytes long"
            )
            listing_df.write.parquet((snapshot.folder / "listing").path)
        return cls(spark, path)

    def records(self, include_payloads: bool = False) -> DataFrame:
        """Return one row per record with its page, record type, payload size, SHA-1 digest and file location.

        Size and digest describe the full payload, even for revisits. `include_payloads` adds a `payload` column, which
        is null for revisits. A truncated record or digest mismatch raises an error that reports the file and offset.
        """
        folder_uri = self.folder_uri
        schema = (
            _CAPTURE.append(pa.field("payload", pa.binary()))
            if include_payloads
            else _CAPTURE
        )

        def read_file(file: dict) -> Iterator[pa.RecordBatch]:
            with storage.open_file(folder_uri, file["file"]) as stream:
                records = read_archive(
                    pa.BufferedInputStream(stream, 1 << 20), file["file"]
                )
                rows = (
                    {name: record[name] for name in schema.names} for record in records
                )
                for batch in batched(rows, 64 if include_payloads else 4096):
                    yield pa.RecordBatch.from_pylist(batch, schema)

        records_df = storage.map_files(
            self.listing, read_file, from_arrow_schema(schema)
        )
        return records_df.withColumn(
            "captured_at", col("captured_at").cast("timestamp")
        )


def read_archive(stream: pa.NativeFile, name: str) -> Iterator[dict]:
    """Yield the response and revisit records of an archive."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        try:
            while not decompressor.eof:
                if not buffer:
                    raise ValueError("The archive ends within it")
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
            record = _parse_record(b"".join(chunks))
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(
                f"The record at byte {offset} of {name} is damaged: {error}"
            ) from error
        if record:
            yield record | {"file": name, "offset": offset, "length": length}
        offset += length


def _write_archives(
    members: Iterator[bytes], folder_uri: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file_index, first_member in zip(count(), members):
        name = storage.new_file_name(file_index, ".warc.gz")
        num_records = 0
        size = 0
        with storage.create(folder_uri, name) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                num_records, size = num_records + 1, size + len(member)
                if size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"file": [name], "records": [num_records], "bytes": [size]}
        )


def _serialize_record(
    capture: dict, original: dict | None, payload: bytes, digest: bytes
) -> bytes:
    is_revisit = original is not None and original["row_id"] != capture["row_id"]
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Page-ID": capture["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers(VERSION_LINE, fields) + block + b"\r\n\r\n"


def _record_id(capture: dict, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, [*capture.values(), digest.hex()]))).urn}>"


def _encode_uri(url: str | None) -> str:
    return UNKNOWN_URI if url is None else quote(url, _URI_PUNCTUATION)


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_record(record: bytes) -> dict | None:
    fields, body = _parse_headers(record)
    record_type = fields["warc-type"]
    content_length = int(fields["content-length"])
    if body[content_length:] != b"\r\n\r\n":
        raise ValueError("Its length is not the stated one")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_headers(body[:content_length])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    url = fields["warc-target-uri"]
    if (
        record_type == "response"
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError("Its payload does not match its digest")
    page_id, refers_to = (
        fields.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": None if url == UNKNOWN_URI else url,
        "captured_at": fields["warc-date"],
        "record_id": fields["warc-record-id"],
        "record_type": record_type,
        "payload_bytes": (
            len(payload)
            if record_type == "response"
            else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "payload": payload if record_type == "response" else None,
    }
