"""Write web archives (WARC, ISO 28500), make them splittable, and read them in parallel.

An archive compressed as a single gzip stream can only be read sequentially. :func:`normalise_archives` decompresses
it once, rewrites each record as a separate gzip member and writes a sidecar index of offsets. Using that index,
:func:`read_archives` can split one archive across many tasks or fetch individual records.

Tasks open archives through ``pyarrow.fs``, so they can be stored on a shared mount, HDFS, S3 or GCS.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from itertools import groupby
from string import ascii_uppercase, digits
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    left,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    transform,
    translate,
    unhex,
    url_decode,
    when,
)

from barwright.functions.clock import Instant, to_instant
from barwright.llm.corpus import text_or_empty
from barwright.operators.joins import lookup_join
from barwright.session import checkpoint
from barwright.sources.folders import Location

_CRLF = "\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SUFFIX = ".idx"
_INDEX_SCHEMA = (
    "offset long, length long, record_id string, record_type string, url string"
)
_MANIFEST_SCHEMA = (
    "source string, archive string, records long, bytes long, error string"
)
_RECORD_SCHEMA = (
    f"archive string, {_INDEX_SCHEMA}, refers_to string, payload_digest string,"
    " warc_headers string, http_headers string, payload binary"
)
_CHUNK_BYTES = 1024 * 1024
_BATCH_BYTES = 8 * _CHUNK_BYTES
_TASK_BYTES = 64 * _CHUNK_BYTES
# A header that reaches this size is treated as corrupt.
_MAX_HEADER_BYTES = 64 * _CHUNK_BYTES


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        base32_digits, (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the ``page_id`` from a record id generated by :func:`write_archives`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    captured_at: Instant | None = None,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record in a new folder, one gzip stream per task.

    Payloads of at least ``revisit_bytes`` are deduplicated: the smallest id (nulls first) gets a response record and
    the rest get revisit records with HTTP headers but no payload. Null html is an empty payload. Spaces and control
    characters in a URL become ``%20``, and a null URL becomes ``about:blank``. Duplicate rows yield identical records.
    """
    payload = text_or_empty("html")
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    eligible = hashed.where(octet_length("payload") >= revisit_bytes)
    canonical = eligible.groupBy("content").agg(
        F.min(struct("page_id")).alias("first"), count("*").alias("copies")
    )
    joined = lookup_join(
        hashed, canonical.where("copies > 1").drop("copies"), "content", "left"
    )
    records = joined.withColumn("digest", payload_digest(col("payload"))).select(
        _record(captured_at)
    )
    # These archives are only read once, for normalisation, so favour speed over compression ratio.
    options = {
        "compression": "gzip",
        "lineSep": _HEADER_TERMINATOR.decode(),
        "zlib.compress.level": "BEST_SPEED",
    }
    records.write.options(**options).text(str(folder))


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each archive under ``source`` to ``target`` with one gzip member per record and a sidecar index.

    Input may be single-member gzip, multi-member gzip or uncompressed. Records are preserved byte for byte and
    streamed in chunks, so a task holds only one compressed record at a time. The index has one JSON line per record.
    Files are renamed to deterministic names only once complete, so executor failures leave no partial archive.

    Returns one row per archive: ``source``, ``archive``, ``records``, ``bytes`` and ``error``. For a corrupt archive,
    the complete records before the corruption are kept and the failure is reported in ``error``.
    """
    folder = Location(spark, str(target))
    folder.make_folder()
    target_uri = folder.uri

    def normalise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield pd.DataFrame(
                    [_normalise_archive(unquote(path), target_uri, level)]
                )

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(source))
    )
    return checkpoint(
        files.select(col("_metadata.file_path").alias("path")).mapInPandas(
            normalise_partition, _MANIFEST_SCHEMA
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, member ``offset`` and ``length``, ``record_id``, ``record_type`` and ``url``."""
    entries = (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST")
        .json(str(folder))
    )
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return entries.select(
        left(path, F.length(path) - len(_INDEX_SUFFIX)).alias("archive"), "*"
    )


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records referenced by rows from :func:`read_index`, decompressing each independently.

    The result has the index columns plus ``refers_to``, the declared ``payload_digest``, ``warc_headers``,
    ``http_headers`` (null unless the block is an HTTP message) and ``payload`` (the rest of the block).
    """
    compressed_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        compressed_bytes // _TASK_BYTES,
    )
    members = index.select("archive", "offset", "length").repartitionByRange(
        num_partitions, "archive", "offset"
    )
    return members.sortWithinPartitions("archive", "offset").mapInPandas(
        _fetch_records, _RECORD_SCHEMA
    )


def _record(captured_at: Instant | None) -> Column:
    def format_line(*parts: Column | str) -> Column:
        return concat(
            *(
                lit(part) if isinstance(part, str) else part.cast("string")
                for part in (*parts, _CRLF)
            )
        )

    def format_record_id(page_id: str) -> Column:
        return format_string("<urn:page:%s:%s>", page_id, "digest")

    is_revisit = col("first") != struct("page_id")
    block = concat(
        format_line(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8"),
        format_line("Content-Length: ", octet_length("payload"), _CRLF),
        when(is_revisit, "").otherwise(col("payload")),
    )
    revisit_headers = concat(
        format_line("WARC-Profile: ", _REVISIT_PROFILE),
        format_line("WARC-Refers-To: ", format_record_id("first.page_id")),
    )
    return concat(
        format_line("WARC/1.1"),
        format_line("WARC-Type: ", when(is_revisit, "revisit").otherwise("response")),
        format_line("WARC-Record-ID: ", format_record_id("page_id")),
        format_line(f"WARC-Date: {to_instant(captured_at):%Y-%m-%dT%H:%M:%SZ}"),
        format_line(
            "WARC-Target-URI: ",
            coalesce(
                regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), lit("about:blank")
            ),
        ),
        format_line("WARC-Payload-Digest: sha1:", col("digest")),
        when(is_revisit, revisit_headers).otherwise(""),
        format_line("Content-Type: application/http;msgtype=response"),
        format_line("Content-Length: ", octet_length(block), _CRLF),
        block,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[BinaryIO]:
    """Open a unique hidden temporary file for writing and rename it to ``name`` on success."""
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = re.sub(r"(\.(warc|txt|gz))+$", "", source.rpartition("/")[2])
    name = f"{stem}-{sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    fs, path = _resolve_filesystem(source)
    record_count, error = 0, None
    with (
        io.BufferedReader(
            fs.open_input_stream(path, compression=None), _CHUNK_BYTES
        ) as raw,
        _atomic_write(folder, name + _INDEX_SUFFIX) as index,
        _atomic_write(folder, name) as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(_GZIP_MAGIC)
            else raw
        )
        try:
            while header := _read_header(stream):
                fields, offset = _parse_header_fields(header), archive.tell()
                archive.writelines(
                    list(
                        _compress_member(
                            header, stream, int(fields.get("content-length", "")), level
                        )
                    )
                )
                entry = {
                    "offset": offset,
                    "length": archive.tell() - offset,
                    **_extract_record_identity(fields),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                record_count += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            error = f"Record {record_count + 1}: {exc}"
        size = archive.tell()
    return {
        "source": source,
        "archive": f"{folder}/{name}",
        "records": record_count,
        "bytes": size,
        "error": error,
    }


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        if header or line.strip():
            header += line
            if not header.startswith(b"WARC/") or len(header) >= _MAX_HEADER_BYTES:
                raise ValueError("not a WARC header")
            if not line.strip():
                return bytes(header)
    if header:
        raise EOFError("the header is cut off")
    return b""


def _compress_member(
    header: bytes, stream: BinaryIO, length: int, level: int
) -> Iterator[bytes]:
    """Compress a header and the ``length`` bytes of its block into one gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    yield compressor.compress(header)
    while length > 0 and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        yield compressor.compress(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("the block does not have its stated length")
    yield compressor.compress(_HEADER_TERMINATOR) + compressor.flush()


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _extract_record_identity(fields: dict[str, str]) -> dict[str, str | None]:
    header_names = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return {column: fields.get(name) for column, name in header_names.items()}


def _fetch_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    records, buffered_bytes = [], 0
    entries = (entry for batch in batches for entry in batch.to_dict("records"))
    for archive, members in groupby(entries, key=lambda entry: entry["archive"]):
        fs, path = _resolve_filesystem(archive)
        with io.BufferedReader(fs.open_input_file(path), _CHUNK_BYTES) as file:
            for member in members:
                file.seek(member["offset"])
                content = zlib.decompress(file.read(member["length"]), _GZIP_WBITS)
                records.append(member | _parse_record(content))
                buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pd.DataFrame(records)
                    records, buffered_bytes = [], 0
    if records:
        yield pd.DataFrame(records)


def _parse_record(record: bytes) -> dict:
    header = _read_header(io.BytesIO(record))
    fields = _parse_header_fields(header)
    payload = record[len(header) : -len(_HEADER_TERMINATOR)]
    http_headers = None
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(_HEADER_TERMINATOR)
        http_headers = raw_http_headers.decode("latin-1")
    return {
        **_extract_record_identity(fields),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "warc_headers": header.decode(errors="replace"),
        "http_headers": http_headers,
        "payload": payload,
    }
