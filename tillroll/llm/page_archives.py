"""Write tables of web pages to web archives and read them back.

Pages are written in the legacy ARC format, which only requires a header line per record.
`warc.convert_arc_to_warc` converts it to WARC, adding record ids, digests and revisit records. The
page id is stored in an HTTP header.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    substring_index,
    when,
)

from tillroll.llm.archive_files import write_gzip_members
from tillroll.llm.warc import http_header, read_warc
from tillroll.operators.skew import salted_join
from tillroll.sources.files import HadoopFileSystem, child
from tillroll.sources.scratch import materialize

PAGE_ID_HEADER = "X-Page-Id"

# Placeholders used when the pages table does not provide a URL, host or timestamp.
_DEFAULT_URL = "http://unknown.invalid/"
_DEFAULT_HOST = "0.0.0.0"
_DEFAULT_TIMESTAMP = "19700101000000"

# Header line fields by ARC version.
_FIELD_NAMES = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
    "Archive-length",
}


def page_id() -> Column:
    """Extract the page id from a record's HTTP headers."""
    return http_header(PAGE_ID_HEADER).cast("long")


def write_pages_as_arc(
    pages: DataFrame, folder: str, versions: Sequence[int] = (1,)
) -> None:
    """Write one ARC file per partition, with a record for each row's `page_id`, `url` and `html`.

    Files are assigned `versions` round-robin. Null html is written as empty, and a null or non-HTTP
    URL is replaced with a placeholder. Duplicate rows produce duplicate records, pages are never
    truncated, and other columns are ignored. A retried task overwrites its own file.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    fs.make_folder(folder)
    url = regexp_replace(make_valid_utf8("url"), r"[\x00-\x20\x7f]", "%20")
    url = when(url.rlike("^https?://"), url).otherwise(_DEFAULT_URL)
    http_headers = concat_ws(
        "\r\n",
        lit("HTTP/1.0 200 OK\r\nContent-Type: text/html; charset=utf-8"),
        concat(lit(f"{PAGE_ID_HEADER}: "), col("page_id").cast("string")),
        lit("\r\n"),
    )
    content = concat(http_headers, coalesce("html", lit(""))).cast("binary")
    records = pages.select(url.alias("url"), content.alias("content"))
    write_partition = partial(
        _write_arc, folder=fs.qualified(folder), versions=versions
    )
    records.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "overwrite"
    ).save()


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read page metadata from WARC records, resolving each revisit to its original response.

    Returns `page_id`, `payload_bytes`, `payload_digest` (base32, or null if the record is corrupt),
    `record_type` and, for revisit records, the original page's id in `refers_to`.
    """
    records = read_warc(spark, folder).where(col("record_type") != "warcinfo")
    digest = when(col("intact"), substring_index("payload_digest", ":", -1))
    records = materialize(
        records.select(
            page_id().alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id").alias("holder"),
        )
    )
    is_response = col("record_type") == "response"
    responses = records.where(is_response).select(
        "holder", "payload_bytes", col("page_id").alias("refers_to")
    )
    return salted_join(
        records.drop("payload_bytes"), responses, "holder", "left"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(~is_response, col("refers_to")).alias("refers_to"),
    )


def _write_arc(
    batches: Iterator[pa.RecordBatch], folder: str, versions: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    version = versions[partition_id % len(versions)]
    filename = f"pages-{partition_id:05}.arc"

    def iter_records() -> Iterator[bytes]:
        version_block = f"{version} 0 tillroll\n{_FIELD_NAMES[version]}\n".encode()
        pages = (
            (url.as_py(), "text/html", content.as_py())
            for batch in batches
            for url, content in zip(batch["url"], batch["content"])
        )
        offset = 0
        for url, mime_type, content in chain(
            [(f"filedesc://{filename}", "text/plain", version_block)], pages
        ):
            v2_fields = f" 200 - - {offset} {filename}" if version == 2 else ""
            header = f"{url} {_DEFAULT_HOST} {_DEFAULT_TIMESTAMP} {mime_type}{v2_fields} {len(content)}\n".encode()
            offset += len(header) + len(content) + 1
            yield header + content + b"\n"

    write_gzip_members(child(folder, f"{filename}.gz"), iter_records())
    yield pa.record_batch({"name": [filename]})
