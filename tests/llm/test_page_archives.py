"""Round-trip tests that write pages as ARC, convert them to WARC and read them back."""

import base64
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillroll.llm.queries import page_archive_round_trip

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (-3, "http://a.example/ b\nc", "same"),
    (9, "ftp://ü.example/", "same"),
    (
        5,
        "http://a.example/",
        "HTTP/1.0 404 x\r\nX-Page-Id: 77\r\n\r\nWARC/1.1\r\n\x00é",
    ),
    (2**40, "http://a.example/", "long " * 1_000_000),
]


@pytest.mark.parametrize("case", ["generated", "odd", "empty"])
def test_round_trip(spark, generated, tmp_path, case):
    generated_columns = pq.read_table(generated / "pages.parquet").to_pydict().values()
    pages = {
        "generated": list(zip(*generated_columns)),
        "odd": EDGE_CASE_PAGES,
        "empty": [],
    }[case]
    (tmp_path / "pages.parquet").mkdir()
    for file_index in (0, 1):
        rows = [dict(zip(SCHEMA.names, page)) for page in pages[file_index::2]]
        path = tmp_path / "pages.parquet" / f"{file_index}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, SCHEMA), path)

    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    canonical_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if canonical_ids[payload] == page_id
                else ("revisit", canonical_ids[payload])
            ),
        )
        for page_id, payload in sorted(payloads.items())
    ]
    actual = page_archive_round_trip(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == expected


def test_handles_duplicates_null_ids_and_column_name_collisions(spark, tmp_path):
    pages = {
        "page_id": [4, 4, None],
        "url": ["http://a.example/"] * 3,
        "html": ["same"] * 3,
    }
    pq.write_table(
        pa.table(pages | {"content": ["clash"] * 3}), tmp_path / "pages.parquet"
    )
    actual = [
        (row[0], *row[3:]) for row in page_archive_round_trip(spark, tmp_path).collect()
    ]
    actual.sort(key=str)
    assert actual == [(4, "response", None), (4, "revisit", 4), (None, "revisit", 4)]
