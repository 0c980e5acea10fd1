"""Convert legacy ARC files to WARC 1.1 and read WARC files.

Fields that ARC lacks are synthesised: a record ID from the record's location and header, a
timestamp from its date digits, a record type from its content, and SHA-1 digests. Payloads are
deduplicated across the whole collection: each is stored once, and its other captures become
revisit records that refer to the original.

Tasks stream one record at a time, and only digests and IDs are shuffled, never payloads.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.errors import JobError
from tillroll.llm.arc import ArcReader, ArcRecord
from tillroll.llm.archive_files import opened, read_up_to, write_gzip_members
from tillroll.operators.skew import salted_join
from tillroll.sources.files import HadoopFileSystem, child, escape_glob
from tillroll.sources.scratch import materialize, materialize_and_count

_BATCH_BYTES = 2**22
_BYTES_PER_ROW = 512
_HEADERS_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Placeholders for missing ARC values, and the mapping from ARC fields to WARC headers.
_MISSING_VALUES = (None, "-", "0.0.0.0")
_ARC_TO_WARC_FIELDS = {
    "ip": "WARC-IP-Address",
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}

_CAPTURES_SCHEMA = """path string, offset long, record_id string, url string, date string,
    http_headers string, payload_digest string, payload_bytes long"""
_REPORT_SCHEMA = "source string, target string, records long, revisits long, truncated long, faults long"
_RECORDS_SCHEMA = """path string, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, http_headers string, payload binary, intact boolean"""


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    preference: Column | None = None,
    fewest_revisit_bytes: int = 1,
) -> DataFrame:
    """Convert each ARC file under `source` to a WARC file in the new directory `target`.

    HTTP captures become response records, other content becomes resource records, and the ARC file
    header becomes a warcinfo record. Responses with identical payloads of at least
    `fewest_revisit_bytes` are deduplicated: the one with the highest `preference` is kept and the
    rest become revisit records. `preference` may reference `url`, `date` and `http_header`. By
    default the earliest capture is kept, and ties are broken by record ID.

    Returns a report with one row per file: the number of `records`, how many are `revisits` or
    `truncated`, and the `faults` that `ArcReader` skipped. The report is empty if `source` contains
    no archives.
    """
    fs = HadoopFileSystem(spark, target)
    if fs.names(target):
        raise JobError(f"{target} already holds files")
    fs.make_folder(target)
    source, target = HadoopFileSystem(spark, source).qualified(source), fs.qualified(
        target
    )

    arc_files = _listed(spark, source, "*.{arc,arc.gz}")
    captures = _flat_map_files(
        arc_files, partial(_read_captures, source=source), _CAPTURES_SCHEMA
    )
    captures = captures.where(col("payload_bytes") >= fewest_revisit_bytes)
    if preference is None:
        preference = -regexp_replace("date", r"\D", "").cast("long")
    captures = materialize(
        captures.withColumn("preference", preference).drop("http_headers")
    )
    original = F.max(struct("preference", "record_id", "url", "date")).alias("original")
    originals = captures.groupBy("payload_digest").agg(
        original, count("*").alias("copies")
    )
    duplicates = salted_join(
        captures, originals.where(col("copies") > 1), "payload_digest"
    )
    revisits = duplicates.where(col("record_id") != col("original.record_id")).select(
        "path", "offset", "original.record_id", "original.url", "original.date"
    )

    def convert(file: pa.Table, revisits: pa.Table) -> pa.Table:
        originals = {row["offset"]: row for row in revisits.to_pylist()}
        return pa.Table.from_pylist(
            [_convert_file(file["path"][0].as_py(), source, target, originals)]
        )

    # Set the partition count explicitly, or Spark would coalesce these few small rows into one task.
    paths, num_files = materialize_and_count(arc_files)
    paths, revisits = (
        df.repartition(max(1, num_files), "path") for df in (paths, revisits)
    )
    by_file = paths.groupBy("path").cogroup(revisits.groupBy("path"))
    return materialize(by_file.applyInArrow(convert, _REPORT_SCHEMA))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plain or gzipped WARC files under `folder`, returning one row per record.

    `http_headers` is empty unless the record contains an HTTP message, and revisit records have an
    empty `payload`. `intact` is true if the record matches its declared length and SHA-1 digests.
    Missing headers are null, and text between records is skipped.
    """
    return _flat_map_files(
        _listed(spark, folder, "*.{warc,warc.gz}"), _read_warc_rows, _RECORDS_SCHEMA
    )


def http_header(name: str) -> Column:
    """Extract a header value from the `http_headers` column, or null if it is missing."""
    value = regexp_extract(
        "http_headers", rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*$", 1
    )
    return nullif(value, lit(""))


def _listed(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the `path` of each matching file, partitioned by file size, without reading contents."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return (
        reader.option("pathGlobFilter", pattern)
        .load(escape_glob(folder))
        .select("path")
    )


def _flat_map_files(
    paths: DataFrame, read_rows: Callable[[str], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `read_rows(path)` to each file and emit the rows in batches of bounded size."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for rows in _batched(read_rows(path)):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return paths.mapInArrow(read_partition, schema)


def _batched(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _BYTES_PER_ROW + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _read_captures(path: str, source: str) -> Iterator[tuple]:
    """Yield an ARC file's complete HTTP captures, the only records eligible for deduplication."""
    with opened(path) as stream:
        for record in ArcReader(stream):
            headers, payload = _split_http_response(record.content)
            if headers and not record.is_truncated:
                identifiers = _record_identifiers(record, path.removeprefix(source))
                header_text = headers.decode("latin-1")
                yield path, record.offset, *identifiers, header_text, _digest(
                    payload
                ), len(payload)


def _convert_file(
    path: str, source: str, target: str, originals: dict[int, dict]
) -> dict:
    relative_path = path.removeprefix(source)
    stem = re.sub(r"\.arc(\.gz)?$", "", path.rpartition("/")[2])
    file_name = (
        f"{stem}-{hashlib.sha1(relative_path.encode()).hexdigest()[:12]}.warc.gz"
    )
    counts = Counter(records=0, revisits=len(originals), truncated=0)

    def convert_records(reader: ArcReader) -> Iterator[bytes]:
        for record in reader:
            counts.update(records=1, truncated=int(record.is_truncated))
            yield _build_warc_record(
                record, relative_path, file_name, originals.get(record.offset)
            )

    with opened(path) as stream:
        reader = ArcReader(stream)
        write_gzip_members(child(target, file_name), convert_records(reader))
    return {
        "source": path,
        "target": child(target, file_name),
        **counts,
        "faults": reader.faults,
    }


def _build_warc_record(
    record: ArcRecord, relative_path: str, file_name: str, original: dict | None
) -> bytes:
    record_id, url, date = _record_identifiers(record, relative_path)
    http_headers, payload = _split_http_response(record.content)
    block = record.content
    content_type = " ".join(record.fields["content_type"].split())
    fields = {"WARC-Type": "resource", "WARC-Record-ID": record_id, "WARC-Date": date}
    if record.describes_file:
        fields |= {"WARC-Type": "warcinfo", "WARC-Filename": file_name}
    else:
        fields |= {"WARC-Target-URI": url, "WARC-Payload-Digest": _digest(payload)}
        arc_fields = {
            header: record.fields.get(name)
            for name, header in _ARC_TO_WARC_FIELDS.items()
        }
        fields |= {
            header: _escape_header_value(v)
            for header, v in arc_fields.items()
            if v not in _MISSING_VALUES
        }
    if http_headers:
        fields["WARC-Type"], content_type = (
            "response",
            "application/http;msgtype=response",
        )
    if original:
        block = http_headers
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    if record.is_truncated:
        fields["WARC-Truncated"] = "unspecified"
    fields |= {
        "WARC-Block-Digest": _digest(block),
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def _record_identifiers(record: ArcRecord, relative_path: str) -> tuple[str, str, str]:
    """Return the record ID, URI and date. The ID is deterministic across conversion runs."""
    url = _escape_header_value(record.fields["url"])
    date = f"{record.time.isoformat()}Z"
    return (
        f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{relative_path} {record.offset} {date} {url}')}>",
        url,
        date,
    )


def _escape_header_value(value: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), value)


def _split_http_response(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Any other content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = match.end() if (match := _HEADERS_END.search(content)) else len(content)
    return content[:end], content[end:]


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_warc_rows(path: str) -> Iterator[tuple]:
    with opened(path) as stream:
        for fields, block in _parse_warc_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            headers, payload = _split_http_response(block) if is_http else (b"", block)
            digest_inputs = {"warc-block-digest": block}
            if fields.get("warc-type") != "revisit":
                digest_inputs["warc-payload-digest"] = payload
            is_intact = fields.get("content-length") == str(len(block)) and all(
                fields[name] == _digest(content)
                for name, content in digest_inputs.items()
                if fields.get(name, "").startswith("sha1:")
            )
            names = (
                "record-id",
                "type",
                "target-uri",
                "date",
                "refers-to",
                "payload-digest",
            )
            values = (fields.get(f"warc-{name}") for name in names)
            yield path, *values, headers.decode("latin-1"), payload, is_intact


def _parse_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            length = fields.get("content-length", "")
            yield fields, read_up_to(stream, int(length) if length.isdecimal() else 0)
