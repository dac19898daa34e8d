"""Read and write WARC 1.1 archives, deduplicating repeated payloads with revisit records.

Each record is a separate gzip member, so it can be indexed by offset. Tasks write through Arrow file systems
(local, HDFS, S3, GCS), using unique file names for each attempt. The manifest, which Spark commits, is the source
of truth; orphaned files from a lost executor are never listed in it.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unix_seconds,
    when,
)

from tillroll.llm.frames import ddl_to_arrow_schema, checkpoint_to_parquet
from tillroll.sources.folders import qualify_path

ARCHIVE_BYTES = 2**30
MIN_REVISIT_BYTES = 100

_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
_CAPTURE_SCHEMA = """
    page_id long, url string, fetched_at timestamp, record_id string, record_type string, refers_to long,
    payload_bytes long, payload_digest string, archive string, offset long, length long
"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_RECORDS_PER_BATCH = 1000


def _build_records(pages: DataFrame, fetched_at: Column) -> DataFrame:
    """Build the record fields for each page. For revisits, `original` identifies the capture being referenced."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    epoch_seconds = coalesce(unix_seconds(fetched_at.cast("timestamp")), lit(0))
    url = make_valid_utf8(col("url").cast("string"))
    records = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        epoch_seconds.alias("seconds"),
        payload.alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    capture = struct(isnull("page_id").alias("unnumbered"), "page_id", "url", "seconds")
    originals = (
        records.filter(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(capture).alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return records.join(
        checkpoint_to_parquet(originals, "originals"), "digest", "left"
    ).withColumn("original", when(is_revisit, col("original")))


def _record_identifiers(capture: dict, digest: str) -> tuple[str, str | None, str]:
    """Return a capture's record id, target URI and date."""
    record_key = repr((capture["page_id"], capture["url"], capture["seconds"], digest))
    uri = None if capture["url"] is None else quote(capture["url"], _URI_SAFE_CHARS)
    date = (
        datetime.fromtimestamp(capture["seconds"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", uri, date


def _serialize_record(record: dict) -> bytes:
    original = record["original"]
    payload = record["payload"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original else http_header + payload
    fields = {"WARC-Type": "revisit" if original else "response"}
    fields |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
        _record_identifiers(record, record["digest"]),
        strict=True,
    )
    fields |= {
        "WARC-Payload-Digest": f"sha256:{record['digest']}",
        "Page-ID": record["page_id"],
    }
    if original:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= zip(
            refers_to_fields,
            _record_identifiers(original, record["digest"]),
            strict=True,
        )
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP_WBITS
    )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), "/:@"))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: Column | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory, and return its manifest.

    Among rows with an identical payload of at least 100 bytes, the one with the lowest `page_id` is written as a
    response and the rest as revisits. Null ids sort last, and rows tied for the lowest id are all responses. Null
    html becomes an empty payload, a null URL or id omits that header, and a missing `fetched_at` defaults to the
    Unix epoch. URLs are percent-encoded where required. Duplicate rows are all written with the same record id,
    and pages are never truncated. Other columns are ignored, and empty input produces no archives. Fails if the
    directory already has a manifest.
    """
    output_dir, schema = qualify_path(
        pages.sparkSession, output_dir
    ), ddl_to_arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = (
            _serialize_record(row) for batch in batches for row in batch.to_pylist()
        )
        for first_member in gzip_members:
            archive_uri = f"{output_dir}/archives/{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            fs, path = _resolve_file_system(archive_uri)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as stream:
                for member in chain([first_member], gzip_members):
                    stream.write(member)
                    n_records += 1
                    if stream.tell() >= archive_bytes:
                        break
                n_bytes = stream.tell()
            file_name = archive_uri.rpartition("/")[2]
            yield pa.RecordBatch.from_pylist(
                [{"archive": file_name, "n_records": n_records, "n_bytes": n_bytes}],
                schema,
            )

    records = _build_records(pages, lit(None) if fetched_at is None else fetched_at)
    records.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return read_manifest(pages.sparkSession, output_dir)


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read a directory's manifest, returning the full path of each `archive` with its `n_records` and `n_bytes`."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{base_dir}/manifest")
    return manifest.withColumn(
        "archive", concat(lit(f"{qualify_path(spark, base_dir)}/archives/"), "archive")
    )


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_capture(record: bytes) -> dict | None:
    """Parse a response or revisit record, or return None for other record types.

    For responses, the size and digest are computed from the payload, and any SHA-256 digest in the header is verified.
    """
    fields, body = _split_header(record)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "response":
        payload_bytes = len(payload)
        expected_digest = digest
        digest = hashlib.sha256(payload).hexdigest()
        if (
            algorithm == "sha256"
            and len(expected_digest) == len(digest)
            and expected_digest != digest
        ):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    else:
        payload_bytes = int(http_headers.get("content-length", 0))
        payload = None
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields.get("warc-target-uri"),
        "fetched_at": datetime.fromisoformat(fields["warc-date"]),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "payload_bytes": payload_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def read_archives(manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """Return one row per response or revisit record, with its `archive`, `offset` and `length`.

    `payload_bytes` and `payload_digest` describe the full payload, even for revisits, and `refers_to` is the id of
    the page a revisit references. `with_payload` adds the `payload` of responses. A corrupt archive fails the job.
    """
    schema_ddl = _CAPTURE_SCHEMA + ", payload binary" * with_payload
    schema = ddl_to_arrow_schema(schema_ddl)

    def iter_captures(archive: str) -> Iterator[dict]:
        fs, path = _resolve_file_system(archive)
        with fs.open_input_stream(path, compression=None, buffer_size=2**20) as stream:
            for offset, length, record in _iter_gzip_members(stream):
                if capture := _parse_capture(record):
                    payload_override = {} if with_payload else {"payload": None}
                    yield capture | {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    } | payload_override

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        )
        for rows in batched(
            chain.from_iterable(map(iter_captures, archives)), _RECORDS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    return (
        manifest.select("archive")
        .repartition(max(manifest.count(), 1))
        .mapInArrow(read_partition, schema_ddl)
    )
