"""Round-trip tests for WARC archives, including intentionally corrupted files."""

import gzip
import zlib
from collections import Counter
from pathlib import Path

from barwright.llm import warc
from tests.llm.support import generate_text
from tests.support import make_df, records, collect_tuples

EMBEDDED_HEADER_TEXT = "<p>é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
LONG_TEXT = generate_text(0, 400_000)


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_through_archives(spark, tmp_path):
    pages = [
        (3, "http://a.example/", EMBEDDED_HEADER_TEXT),
        (2, "http://a.example/x y\r\nWARC-Type: forged", EMBEDDED_HEADER_TEXT),
        *[
            (4, None, None),
            (5, None, ""),
            (None, "http://b.example/", LONG_TEXT),
            *[(-6, None, "twice")] * 2,
        ],
    ]
    pages_df = make_df(
        spark, "page_id bigint, url string, html string, payload int, first int", pages
    )
    warc.write_archives(pages_df, tmp_path / "whole", revisit_bytes=1)
    warc.normalise_archives(spark, tmp_path / "whole", tmp_path / "a+b 100%")
    records_df = warc.read_archives(warc.read_index(spark, tmp_path / "a+b 100%"))

    columns = (
        warc.extract_page_id("record_id").alias("id"),
        "url",
        "payload",
        warc.extract_page_id("refers_to").alias("first"),
    )
    assert Counter(collect_tuples(records_df, *columns, "record_type")) == {
        (
            2,
            "http://a.example/x%20y%20%20WARC-Type:%20forged",
            EMBEDDED_HEADER_TEXT.encode(),
            None,
            "response",
        ): 1,
        (3, "http://a.example/", b"", 2, "revisit"): 1,
        (4, "about:blank", b"", None, "response"): 1,
        (5, "about:blank", b"", None, "response"): 1,
        (None, "http://b.example/", LONG_TEXT.encode(), None, "response"): 1,
        (-6, "about:blank", b"twice", None, "response"): 2,
    }


def test_normalise_writes_one_indexed_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    source_records = [
        make_warc_record(0, b""),
        make_warc_record(1, bytes(range(256))),
        make_warc_record(2, generate_text(1, 5000).encode()),
    ]
    archives = {
        "whole": gzip.compress(b"".join(source_records)),
        "members": b"".join(map(gzip.compress, source_records)),
        "plain": b"".join(source_records),
        "cut": gzip.compress(b"".join(source_records))[:-200],
        "junk": gzip.compress(source_records[0] + b"this is no record"),
    }
    source_dir = tmp_path / "in put"
    source_dir.mkdir()
    for name, content in archives.items():
        (source_dir / f"{name}.warc.gz").write_bytes(content)

    for _ in range(2):
        manifest = records(warc.normalise_archives(spark, source_dir, tmp_path / "out"))
    results = {
        Path(row["source"]).name.split(".")[0]: (row["records"], bool(row["error"]))
        for row in manifest
    }
    assert results == dict.fromkeys(["whole", "members", "plain"], (3, False)) | {
        "cut": (2, True),
        "junk": (1, True),
    }

    index = records(warc.read_index(spark, tmp_path / "out"))
    assert len(index) == 12
    for entry in index:
        content = Path(entry["archive"].removeprefix("file:")).read_bytes()
        decompressor = zlib.decompressobj(31)
        member = decompressor.decompress(content[entry["offset"] :][: entry["length"]])
        assert (member, decompressor.eof, decompressor.unused_data) == (
            source_records[int(entry["record_id"][-2])],
            True,
            b"",
        )
