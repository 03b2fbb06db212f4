"""Test that WARC archives round-trip losslessly for arbitrary payloads. All pages are synthetic."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime
from hashlib import sha256

import pytest

from cupel.llm.warc import resolve_page_payloads, read_warc, write_warc
from cupel.session import create_local_dataframe
from tests.llm.corpus import SCHEMAS
from tests.support import to_multiset

FETCHED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, compress):
    embedded_warc = record(b"quoted").decode() * 40
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "s" * 99,
        "s" * 99,
        embedded_warc,
        "long " * 100_000,
        "é" * 50,
        embedded_warc,
    ]
    urls = [None, "https://example.org/a b\r\nContent-Length: 1"] * 5
    rows = [*zip(range(10), urls, htmls), (None, None, "é" * 50), (2, None, "é" * 50)]
    files = write_warc(
        create_local_dataframe(spark, rows, SCHEMAS["pages"]),
        str(tmp_path),
        FETCHED_AT,
        compress,
        file_bytes=2000,
    )
    assert files.count() > 1

    original_ids = {3: 2, 8: 2, 9: 6, None: 2}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = [
        (
            page_id,
            len(data),
            sha256(data).hexdigest(),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, data in payloads
    ]
    assert to_multiset(
        resolve_page_payloads(
            read_warc(spark, str(tmp_path), 700 if compress else 200_000)
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("compress", [True, False])
def test_ignores_records_embedded_in_a_payload(spark, tmp_path, compress):
    # Level 0 keeps embedded gzip members verbatim. The last one ends with its outer record, so it links into the real chain.
    encode = (lambda data: gzip.compress(data, 0)) if compress else bytes
    embedded_record = encode(record(b"decoy"))
    bad_length_header = b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n"
    blocks = [
        b"first",
        embedded_record * 30,
        b"",
        embedded_record * 3 + embedded_record[:-4],
        bad_length_header,
        b"last",
    ]
    (tmp_path / ("a b.warc" + ".gz" * compress)).write_bytes(
        b"".join(encode(record(block)) for block in blocks)
    )
    actual = (
        read_warc(spark, str(tmp_path), split_bytes=250).orderBy("offset").collect()
    )
    assert [row.payload for row in actual] == blocks


def test_truncated_record_is_reported_at_its_offset(spark, tmp_path):
    full_record = record(b"x" * 100)
    (tmp_path / "cut.warc").write_bytes(full_record + full_record[:-10])
    (tmp_path / "empty.warc").write_bytes(b"")
    actual = read_warc(spark, str(tmp_path), split_bytes=100).select(
        "offset", "payload"
    )
    assert to_multiset(actual) == to_multiset(
        [(0, b"x" * 100), (len(full_record), None)]
    )


def test_write_rejects_directory_with_existing_archives(spark, tmp_path):
    (tmp_path / "earlier.warc").write_bytes(record(b""))
    with pytest.raises(FileExistsError):
        write_warc(
            create_local_dataframe(spark, [], SCHEMAS["pages"]),
            str(tmp_path),
            FETCHED_AT,
        )
