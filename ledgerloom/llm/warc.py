"""Read and write WARC 1.1 archives as a table of chunks, so that no task has to hold a whole record in memory.

A record consists of the rows that share a ``record_id``, numbered by ``chunk`` from 0. Every row repeats the record's
header fields and holds one chunk of its payload in ``data``. A record without a payload has one empty chunk.

Tasks open archives through Arrow's file systems (local or mounted, HDFS, S3 and GCS), and need no local disk.
"""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import bind_once
from ledgerloom.llm.batches import Batches, map_batches, slices
from ledgerloom.llm.corpus import materialize_and_cleanup, text_or_empty
from ledgerloom.scaling.joins import skew_join
from ledgerloom.sources import files

CHUNK_BYTES = 2**16

# Maps column names to WARC header fields. WARC-Page-ID is an extension field.
_WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page": "WARC-Page-ID",
    "declared_digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MAX_HEADER_BYTES = 2**20
_BATCH_BYTES = 2**22
_READ_SCHEMA = (
    f"archive string, {', '.join(f'{name} string' for name in _WARC_HEADER_FIELDS)}, chunk int, is_last boolean, data binary,"
    " bytes_so_far bigint, digest_so_far string, error string"
)


def chunk_pages(
    pages: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row into a chunked WARC record whose payload is the UTF-8 encoded HTML.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` becomes a response, and the
    others become revisits of it with no payload. A null html is treated as empty, a null url is written as
    ``about:blank`` and a null id sorts last. Exact duplicate rows produce identical records. Other columns are
    ignored, and empty input produces no chunks.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    records = payloads.selectExpr(
        "*", "bigint(length(payload)) AS payload_bytes", "sha2(payload, 256) AS digest"
    )
    records = records.withColumn(
        "record_id", _name_based_uuid(F.to_json(F.struct("page_id", "url", "digest")))
    )

    original_id = F.expr(
        "min(struct(page_id IS NULL, page_id, record_id)).record_id AS original_id"
    )
    digest_groups = (
        records.filter(f"payload_bytes >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(original_id, F.expr("count(*) AS n"))
    )
    joined = skew_join(
        records,
        materialize_and_cleanup(digest_groups.filter("n > 1").drop("n")),
        ["digest"],
        "left",
    )
    joined = joined.withColumn("original_id", F.expr("nullif(original_id, record_id)"))
    is_revisit = F.col("original_id").isNotNull()

    def split_payload(payload: Column) -> Column:
        last_position = F.when(is_revisit, 1).otherwise(
            F.greatest(F.col("payload_bytes").cast("int"), F.lit(1))
        )
        starts = F.sequence(F.lit(1), last_position, F.lit(chunk_bytes))
        return F.transform(
            starts, lambda start: F.substring(payload, start, chunk_bytes)
        )

    return joined.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        ).alias("date"),
        "url",
        F.col("page_id").cast("string").alias("page"),
        F.concat(F.lit("sha256:"), "digest").alias("declared_digest"),
        "original_id",
        "payload_bytes",
        F.posexplode(
            bind_once(
                F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
                split_payload,
            )
        ).alias("chunk", "data"),
    )


def write_archives(
    chunks: DataFrame, output_dir: str, compression_level: int = 3
) -> DataFrame:
    """Stream each partition into one archive in a new or empty directory, with one gzip member per record.

    A record's chunks must be contiguous and in order within a partition, as ``chunk_pages`` produces them. Each archive
    is written to a temporary file and renamed when complete, so a retried task overwrites its earlier output.
    Returns ``(archive, records)``.
    """
    spark = chunks.sparkSession
    if files.list_directory(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    files.make_directory(spark, output_dir)
    output_uri = files.qualify_path(spark, output_dir)

    def write_partition(batches: Batches) -> Iterator[list[dict]]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slices(batches, "data")
        )
        if first_row := next(rows, None):
            filesystem, path = _resolve_filesystem(output_uri)
            filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
            temp_path = f"{path}/_open-{uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                record_count = _write_records(
                    chain([first_row], rows), stream, compression_level
                )
            filesystem.move(temp_path, f"{path}/{filename}")
            yield [{"archive": f"{output_uri}/{filename}", "records": record_count}]

    return materialize_and_cleanup(
        map_batches(chunks, write_partition, "archive string, records bigint")
    )


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream the ``.warc`` and ``.warc.gz`` files in a directory into chunks. Payloads exclude the HTTP headers.

    ``bytes_so_far`` and ``digest_so_far`` (SHA-256) are cumulative, so on the ``is_last`` chunk they cover the whole
    payload. ``error`` is set on that chunk if the declared digest does not match. A truncated or corrupt archive
    yields its earlier records, followed by a row with only an ``error``.
    """

    def read_partition(batches: Batches) -> Iterator[list[dict]]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for row in _read_archive(archive, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"]) + 1024
                if buffered_bytes > _BATCH_BYTES:
                    yield rows
                    rows, buffered_bytes = [], 0
        yield rows

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return map_batches(
        reader.load(input_dir).selectExpr("_metadata.file_path AS archive"),
        read_partition,
        _READ_SCHEMA,
    )


def build_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of its full payload. Fails on a corrupt archive.

    A revisit inherits both from the response it ``refers_to``; they are null if that response is not in ``chunks``.
    """
    archive_error = F.raise_error(F.concat_ws(": ", "archive", "error"))
    last_chunks = chunks.filter(
        F.when(F.col("error").isNull(), F.col("is_last")).otherwise(archive_error)
    )
    records = materialize_and_cleanup(
        last_chunks.selectExpr(
            "try_cast(page AS bigint) AS page_id",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
            "record_type",
            "record_id",
            "original_id",
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id original_id", "page_id refers_to", "payload_bytes", "payload_digest"
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    referenced_originals = materialize_and_cleanup(
        originals.join(
            revisits.select("original_id").distinct(), "original_id", "left_semi"
        ).distinct()
    )
    resolved_revisits = skew_join(
        revisits, referenced_originals, ["original_id"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _name_based_uuid(name: Column) -> Column:
    """Build a name-based (version 3) UUID, so that record ids are stable across task retries."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(parts.scheme, parts.scheme) + uri[len(parts.scheme) :]
    )


def _write_records(
    rows: Iterable[dict], stream: BinaryIO, compression_level: int
) -> int:
    record_count = 0
    remaining_bytes = 0
    expected_chunk = None
    for row in rows:
        if (row["record_id"], row["chunk"]) != (
            expected_chunk or (row["record_id"], 0)
        ):
            raise ValueError(
                f"Chunk {row['chunk']} of {row['record_id']} is out of order."
            )
        if not expected_chunk:
            remaining_bytes = (
                0 if row["record_type"] == "revisit" else row["payload_bytes"]
            )
            compressor = zlib.compressobj(compression_level, wbits=31)
            stream.write(compressor.compress(_build_headers(row, remaining_bytes)))
        stream.write(compressor.compress(row["data"]))
        remaining_bytes -= len(row["data"])
        expected_chunk = (
            (row["record_id"], row["chunk"] + 1) if remaining_bytes else None
        )
        if not remaining_bytes:
            stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            record_count += 1
    if expected_chunk:
        raise ValueError(
            f"The chunks of {expected_chunk[0]} do not add up to its payload."
        )
    return record_count


def _build_headers(row: dict, stored_bytes: int) -> bytes:
    """Serialize the WARC and HTTP headers that precede a payload."""
    http_header = _HTTP_HEADER_TEMPLATE.format(row["payload_bytes"])
    values = {**row, "url": quote(row["url"] or "about:blank", _URL_SAFE_CHARS)}
    fields = {
        field: values[column]
        for column, field in _WARC_HEADER_FIELDS.items()
        if values[column] is not None
    }
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + stored_bytes,
    }
    lines = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def _read_archive(archive: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(archive)
    with filesystem.open_input_stream(path, compression=None, buffer_size=2**20) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, archive, chunk_bytes)
                elif line.strip():
                    raise ValueError("a record does not begin with a WARC version")
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            yield {"archive": archive, "data": b"", "error": str(exc)}


def _read_record(stream: BinaryIO, archive: str, chunk_bytes: int) -> Iterator[dict]:
    fields, _ = _read_headers(stream, _MAX_HEADER_BYTES)
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    payload_bytes = int(fields["content-length"])
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload_bytes -= _read_headers(stream, min(payload_bytes, _MAX_HEADER_BYTES))[1]

    record = {"archive": archive} | {
        column: fields.get(field.lower())
        for column, field in _WARC_HEADER_FIELDS.items()
    }
    algorithm, _, declared_digest = (
        (record["declared_digest"] or "").lower().replace("-", "").partition(":")
    )
    has_full_payload = (
        record["record_type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    )
    should_verify = has_full_payload and algorithm in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    )
    hashers = {
        name: hashlib.new(name) for name in ["sha256", *[algorithm] * should_verify]
    }
    for chunk_index, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        if len(data := stream.read(end - start)) < end - start:
            raise EOFError("the archive ends inside a record")
        for hasher in hashers.values():
            hasher.update(data)
        is_mismatch = (
            should_verify
            and end == payload_bytes
            and not _digest_matches(declared_digest, hashers[algorithm].digest())
        )
        yield record | {
            "chunk": chunk_index,
            "is_last": end == payload_bytes,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": hashers["sha256"].hexdigest(),
            "error": (
                "a payload does not have its declared digest" if is_mismatch else None
            ),
        }


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next blank line. Return the fields by lowercase name, and the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            raw_name, _, value = text.partition(":")
            fields[name := raw_name.strip().lower()] = value.strip()
    return fields, bytes_read


def _digest_matches(declared_digest: str, digest: bytes) -> bool:
    return declared_digest.rstrip("=") in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )
