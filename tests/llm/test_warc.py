"""Test reading and writing WARC archives as chunk tables. The pages and corrupt archives are synthetic."""

import gzip
import re
from base64 import b32encode
from hashlib import sha1, sha256
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ledgerloom.llm import warc
from tests.comparing import assert_same_rows
from tests.llm.texts import pages, text

LONG = text(1, 60_000)
EDGE = "é" * 50
SMALL = "x" * 99
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def test_edge_case_rows_round_trip(spark, extract, tmp_path, as_if_huge):
    cases = [
        (1, LONG, None),
        (2, LONG, 1),
        (None, LONG, 1),
        (4, EDGE, 3),
        (3, EDGE, None),
        (3, EDGE, None),
    ]
    cases += [
        (5, SMALL, None),
        (6, SMALL, None),
        (7, None, None),
        (8, "", None),
        (9, WARC_LIKE_PAYLOAD, None),
    ]
    rows = [
        (page_id, "http://é.test/a b\r\nX: 1" if page_id == 9 else None, html)
        for page_id, html, _ in cases
    ]
    archive_dir = str(tmp_path / "the archives")
    archives_df = warc.write_archives(
        warc.chunk_pages(pages(extract, rows), chunk_bytes=4099), archive_dir
    )
    assert sum(row.records for row in archives_df.collect()) == len(rows)

    chunks_df = warc.read_chunks(spark, archive_dir, chunk_bytes=10_001)
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, html, original_id in cases
    ]
    expected = [
        (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, payload, original_id in payloads
    ]
    assert_same_rows(warc.build_page_records(chunks_df).collect(), expected)

    reassembled = b""
    for chunk in chunks_df.filter("page = '1'").orderBy("chunk").collect():
        reassembled += chunk.data
        assert len(chunk.data) <= 10_001
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(reassembled),
            sha256(reassembled).hexdigest(),
        )
    assert reassembled == LONG.encode()
    with pytest.raises(FileExistsError):
        warc.write_archives(warc.chunk_pages(pages(extract, rows)), archive_dir)


def test_records_conform_to_warc_spec(extract, tmp_path):
    pages_df = pages(
        extract, [(1, "http://a.test/", EDGE), (2, "http://b.test/", EDGE)]
    )
    warc.write_archives(warc.chunk_pages(pages_df), str(tmp_path / "out"))
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").iterdir()
    )
    records = {}
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
        assert re.fullmatch(
            "<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"]
        ) and fields["WARC-Date"].endswith("Z")
        records[fields["WARC-Type"]], remaining = (
            fields | {"block": remaining[:length]},
            remaining[length + 4 :],
        )
    response = records["response"]
    revisit = records["revisit"]
    assert response["block"] == revisit["block"] + EDGE.encode()
    assert (
        revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
        and "WARC-Profile" in revisit
    )


def test_reads_third_party_archives_and_flags_corruption(spark, tmp_path):
    def make_record(payload):
        digest = b32encode(sha1(b"hello").digest())
        return (
            b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: 5\r\n\r\n%s"
            % (
                digest,
                payload,
            )
        )

    valid_record = make_record(b"hello\r\n\r\n")
    (tmp_path / "plain.warc").write_bytes(
        valid_record + make_record(b"jello\r\n\r\n") + make_record(b"he")
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    chunks_df = warc.read_chunks(spark, str(tmp_path))
    expected = (
        [("resource", b"hello", False)] * 2
        + [("resource", b"jello", True)]
        + [(None, b"", True)] * 2
    )
    assert_same_rows(
        chunks_df.selectExpr("record_type", "data", "error IS NOT NULL").collect(),
        expected,
    )
    with pytest.raises(PySparkException, match=r"\.warc"):
        warc.build_page_records(chunks_df)


def test_write_fails_on_missing_chunks(extract, tmp_path):
    chunks_df = warc.chunk_pages(
        pages(extract, [(1, "u", SMALL)]), chunk_bytes=10
    ).filter("chunk != 4")
    with pytest.raises(PySparkException, match="out of order"):
        warc.write_archives(chunks_df, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/*.warc.gz"))


@pytest.mark.parametrize(
    "scheme, in_arrow", [("s3a", "s3"), ("s3", "s3"), ("hdfs", "hdfs"), ("gs", "gs")]
)
def test_maps_remote_uri_schemes_to_arrow_schemes(monkeypatch, scheme, in_arrow):
    monkeypatch.setattr(
        warc, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=str))
    )
    assert (
        warc._resolve_filesystem(f"{scheme}://store/archives")
        == f"{in_arrow}://store/archives"
    )


def test_handles_empty_input(spark, extract, tmp_path):
    warc.write_archives(warc.chunk_pages(pages(extract, [])), str(tmp_path / "out"))
    assert (
        warc.build_page_records(
            warc.read_chunks(spark, str(tmp_path / "out"))
        ).collect()
        == []
    )
