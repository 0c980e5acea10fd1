"""Parser for ARC files, the web archive format that preceded WARC.

A record consists of a header line, ending with the content length, followed by the content. The
first record, `filedesc://`, declares the format version, which determines the header fields.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from tillroll.llm.archive_files import read_up_to

_FILE_RECORD_PREFIX = "filedesc:"
_MAX_LINE_BYTES = 2**22
_FALLBACK_TIMESTAMP = datetime(1970, 1, 1)

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the other fields.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>\S.*?) (?P<ip>\S++) (?P<date>\d{8,17}) (?P<content_type>.*)"
)
_V2_FIELDS_PATTERN = (
    r"(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ (?P<filename>\S+)"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS_PATTERN} (?P<length>\d{{1,18}})", re.A),
    2: re.compile(
        rf"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} (?P<length>\d{{1,18}})", re.A
    ),
}


@dataclass(frozen=True)
class ArcRecord:
    """A record's header `fields` and `content`, with its `offset` in the decompressed file."""

    offset: int
    fields: dict[str, str]
    time: datetime
    content: bytes

    @property
    def describes_file(self) -> bool:
        return self.fields["url"].startswith(_FILE_RECORD_PREFIX)

    @property
    def is_truncated(self) -> bool:
        return len(self.content) < int(self.fields["length"])


class ArcReader:
    """Streaming record reader for an ARC file or several concatenated ARC files.

    Corrupt input is tolerated. Malformed header lines and the remainder of a corrupt gzip stream
    are skipped, and both are counted in `faults`. A record truncated by the end of the file is
    kept, and an invalid timestamp falls back to that of the previous record.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.faults = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self.faults += 1

    def _records(self) -> Iterator[ArcRecord]:
        version = 1
        position = 0
        timestamp = _FALLBACK_TIMESTAMP
        while raw_line := self._stream.readline(_MAX_LINE_BYTES):
            offset = position
            position = position + len(raw_line)
            line = raw_line.rstrip(b"\r\n").decode(errors="replace")
            # The version is in the filedesc content, so parse its header as v1; length is always last.
            is_filedesc = line.startswith(_FILE_RECORD_PREFIX)
            header = _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(line)
            if not header:
                self.faults += bool(line)
                continue
            content = read_up_to(self._stream, int(header["length"]))
            position += len(content)
            if is_filedesc:
                version = 2 if content.startswith(b"2 ") else 1
                header = _HEADER_PATTERNS[version].fullmatch(line) or header
            timestamp = _parse_timestamp(header["date"]) or timestamp
            yield ArcRecord(offset, header.groupdict(), timestamp, content)


def _parse_timestamp(digits: str) -> datetime | None:
    digits = digits.ljust(14, "0")
    try:
        return datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return None
