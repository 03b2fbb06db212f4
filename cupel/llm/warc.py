"""Read and write web archives (WARC 1.1), either uncompressed or with one gzip member per record.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a payload. Tasks
therefore only report candidate offsets, each with the offset of its successor. Pointer jumping from the start of
the file then selects exactly the candidates that a sequential reader would reach.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.steps import arrow_storage, store, add_group_aggregates
from cupel.storage.files import Folder

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1 << 30
SPLIT_BYTES = 4 << 20

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 4 << 10
_MAX_HEADER_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 20
_CANDIDATE_SCHEMA = "path string, offset long, successor long"
_RECORD_SCHEMA = "path string, offset long, headers map<string, string>, payload binary"


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to an empty folder and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as
    a ``response`` and the rest as ``revisit`` records. Rows tied for the lowest id are all responses, and null ids
    sort last. Null html becomes an empty payload, and a null url becomes ``about:blank``. Files are moved to their
    final name only once complete, and task retries are idempotent.
    """
    target = Folder(pages.sparkSession, folder).create()
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    df = add_group_aggregates(df, ["digest"], "page_id", original=(F.min, "page_id"))
    is_revisit = expr(
        f"octet_length(payload) >= {min_revisit_bytes} AND page_id IS DISTINCT FROM original"
    )
    sorted_df = df.sortWithinPartitions("page_id", "digest", "url")
    records = sorted_df.select(
        _serialize_record(is_revisit, fetched_at).alias("record")
    )
    return store(
        records.mapInArrow(
            partial(_write_partition, target.location, compress, file_bytes),
            "path string, length long",
        )
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files in a folder, in splits of ``split_bytes``.

    Each row has the file ``path``, the record ``offset``, the ``headers`` keyed by lowercase name, and the
    ``payload``, which for an HTTP message is the raw body. At the first corrupt record in a file, one row with null
    headers and payload marks the offset, and the rest of the file is skipped.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    files = files.where("length > 0").select("path", "length")
    splits = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS offset"
    )
    jumps = store(
        _read_splits(splits, _find_candidate_offsets, split_bytes, _CANDIDATE_SCHEMA)
    )

    # Every jump crosses a split boundary and each step doubles the jump length, so log2(splits) steps suffice.
    start_offsets = files.selectExpr("path", "0L AS offset")
    max_length = files.agg(F.max("length")).first()[0] or 1
    for step in range(((max_length - 1) // split_bytes).bit_length()):
        if step:
            next_jumps = jumps.selectExpr(
                "path", "offset AS successor", "successor AS onward"
            )
            jumps = store(
                jumps.join(next_jumps, ["path", "successor"]).selectExpr(
                    "path", "offset", "onward AS successor"
                )
            )
        next_offsets = start_offsets.join(jumps, ["path", "offset"]).selectExpr(
            "path", "successor AS offset"
        )
        start_offsets = store(start_offsets.union(next_offsets))
    return _read_splits(start_offsets, _iter_records, split_bytes, _RECORD_SCHEMA)


def resolve_page_payloads(records: DataFrame) -> DataFrame:
    """Return payload metadata for each response and revisit, resolving revisits to their original response.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type`` and ``refers_to``,
    the page id of the response that a revisit references. The resolved columns are null if that response is missing.
    """
    metadata = records.selectExpr(
        "try_cast(headers['warc-page-id'] AS long) AS page_id",
        "CAST(octet_length(payload) AS long) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "headers[IF(record_type = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response",
    )
    metadata = store(metadata)
    responses = metadata.where("record_type = 'response'")
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    original = F.min(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("full")
    resolved = revisits.join(
        store(responses.groupBy("response").agg(original)), "response", "left"
    )
    resolved = resolved.select("page_id", "record_type", "full.*")
    return responses.drop("response").unionByName(resolved, allowMissingColumns=True)


def _serialize_record(is_revisit: Column, fetched_at: datetime) -> Column:
    """Serialize a page as a binary WARC record."""

    def build_record_id(id_col: str) -> Column:
        id_hash = md5(concat_ws(" ", col(id_col).cast("string"), "digest"))
        return regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    http_header = format_string(_HTTP_HEADER_TEMPLATE, octet_length("payload"))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    for unsafe_char in "\r\n\t ":
        url = replace(url, lit(unsafe_char), lit(quote(unsafe_char)))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    header_text = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)
    return concat(header_text.cast("binary"), body, lit(_BLANK_LINE))


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return arrow_storage(quote(location, safe=":/@"))


def _write_partition(
    folder: str, compress: bool, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def assign_file_indexes() -> Iterator[tuple[int, bytes]]:
        bytes_written = 0
        for record in (value.as_py() for batch in batches for value in batch["record"]):
            record = zlib.compress(record, 1, _GZIP_FORMAT) if compress else record
            yield bytes_written // file_bytes, record
            bytes_written += len(record)

    fs, path = _resolve_filesystem(folder)
    for file_index, records in groupby(
        assign_file_indexes(), key=lambda entry: entry[0]
    ):
        name = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc"
            + ".gz" * compress
        )
        temp_path = f"{path}/_{uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            length = sum(file.write(record) for _, record in records)
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"], "length": [length]})


class _WarcReader(io.BufferedReader):
    """Random-access WARC file reader that can try to parse a record at any offset."""

    def __init__(self, location: str):
        fs, path = _resolve_filesystem(location)
        file = fs.open_input_file(path)
        super().__init__(file, _BUFFER_BYTES)
        self.length = file.size()
        self.compressed = location.endswith(".gz")

    def read_at(self, offset: int, size: int) -> bytes:
        self.seek(min(offset, self.length))
        return self.read(size)

    def magic_offsets(self, start: int, end: int) -> list[int]:
        magic = _GZIP_MAGIC if self.compressed else _MAGIC
        data = self.read_at(start, end - start + len(magic) - 1)
        return [start + match.start() for match in re.finditer(re.escape(magic), data)]

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at ``offset``, or None if no well-formed record starts there."""
        if self.compressed:
            return self._inflate(offset)[1]
        prefix = self.read_at(offset, _READ_BYTES)
        length = _parse_record_length(
            prefix if _BLANK_LINE in prefix else self.read_at(offset, _MAX_HEADER_BYTES)
        )
        return (
            offset + length
            if length and self.read_at(offset + length - 4, 4) == _BLANK_LINE
            else None
        )

    def record(self, offset: int) -> tuple[bytes | None, int | None]:
        """Return the record at ``offset`` and its end offset."""
        if self.compressed:
            return self._inflate(offset)
        end = self.successor(offset)
        return end and self.read_at(offset, end - offset), end

    def _inflate(self, offset: int) -> tuple[bytes | None, int | None]:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        chunks = []
        self.seek(offset)
        try:
            while not decompressor.eof and (data := self.read(_READ_BYTES)):
                chunks.append(decompressor.decompress(data))
        except zlib.error:
            return None, None
        record = b"".join(chunks)
        is_complete = decompressor.eof and _parse_record_length(record) == len(record)
        return (
            (record, self.tell() - len(decompressor.unused_data))
            if is_complete
            else (None, None)
        )


def _parse_record_length(data: bytes) -> int | None:
    header_end = data.find(_BLANK_LINE) + len(_BLANK_LINE)
    length_match = data.startswith(_MAGIC) and _CONTENT_LENGTH.search(
        data, 0, header_end
    )
    return (
        header_end + int(length_match[1]) + len(_BLANK_LINE) if length_match else None
    )


def _read_splits(
    start_offsets: DataFrame, read_fn: Callable, split_bytes: int, schema_ddl: str
) -> DataFrame:
    """Apply ``read_fn`` from each ``path`` and ``offset`` to the end of its split, prepending the path to each row."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, offset in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with _WarcReader(path) as archive:
                end = min((offset // split_bytes + 1) * split_bytes, archive.length)
                rows = [(path, *row) for row in read_fn(archive, offset, end)]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    num_partitions = int(
        start_offsets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        start_offsets.select("path", "offset")
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema_ddl)
    )


def _find_candidate_offsets(
    archive: _WarcReader, start: int, end: int
) -> list[tuple[int, int]]:
    """Map each candidate offset to the first offset that its record chain reaches in a later split, if any."""
    successors = {
        offset: record_end
        for offset in archive.magic_offsets(start, end)
        if (record_end := archive.successor(offset))
    }
    for offset, successor in reversed(successors.items()):
        successors[offset] = successors.get(successor, successor)
    return [
        (offset, successor)
        for offset, successor in successors.items()
        if end <= successor < archive.length
    ]


def _iter_records(archive: _WarcReader, offset: int, end: int) -> Iterator[tuple]:
    """Yield parsed records from a verified offset to the end of its split."""
    while offset < end:
        record, successor = archive.record(offset)
        if record is None:
            yield offset, None, None
            return
        raw_header, _, block = record[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
        unfolded_header = re.sub(
            r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
        )
        fields = (line.partition(":") for line in unfolded_header.split("\r\n"))
        headers = {
            name.lower(): value.strip(" \t") for name, colon, value in fields if colon
        }
        is_http = headers.get("content-type", "").startswith("application/http")
        yield offset, headers, block.partition(_BLANK_LINE)[2] if is_http else block
        offset = successor
