import base64
import gzip
import hashlib
import json
from collections import defaultdict

import pytest

from roadflow.llm import queries, warc
from tests.llm.support import (
    PAGES_SCHEMA,
    write_data_dir,
    sort_rows,
    generate_text,
    stored,
    table,
    collect_sorted_tuples,
)
from tests.support import read_folder_contents

pytestmark = pytest.mark.overlap

# Synthetic test data, including pages that look like WARC records and URLs that attempt header injection.
EDGE_CASE_PAGES = [
    (5000, None, None),
    (5001, "", ""),
    (
        5002,
        "http://a.test/\r\n\r\nContent-Length: 0",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (5003, "http://é.test/ a", "é\U0001f600\x00"),
    (5003, "http://é.test/ a", "é\U0001f600\x00"),
    (None, "http://b.test/", "é\U0001f600\x00"),
    (None, "http://b.test/", "alone"),
    (5004, "http://c.test/", generate_text(0, 400_000)),
    *((6000 + i, f"http://hot.test/{i}", "same") for i in range(300)),
]


def make_warc_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: one\r\n\ttwo\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def expected(rows):
    ids_by_payload = defaultdict(list)
    for page_id, _, html in rows:
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        max_id = max((page_id for page_id in ids if page_id is not None), default=None)
        for page_id in ids:
            yield page_id, len(payload), digest, *(
                ("response", None) if page_id == max_id else ("revisit", max_id)
            )


def test_all_pages_round_trip(spark, sample_dir, tmp_path):
    rows = stored(sample_dir, "pages", *PAGES_SCHEMA.names) + EDGE_CASE_PAGES
    result = queries.archived_pages(
        spark, write_data_dir(table(spark, PAGES_SCHEMA, rows), tmp_path, "pages")
    )
    assert collect_sorted_tuples(result, "*") == sort_rows(expected(rows))


def test_each_indexed_gzip_member_holds_one_unchanged_record(spark, tmp_path):
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record("resource", bytes(range(256)) * 9000),
        make_warc_record("request", b"\r\n"),
    ]
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    (source / "nested").mkdir(parents=True)
    (source / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (source / "nested/a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    manifest = collect_sorted_tuples(
        warc.normalise(spark, str(source), str(target)), "source", "records", "archive"
    )

    assert [row[:2] for row in manifest] == [("a.warc.gz", 3), ("nested/a.warc.gz", 3)]
    output_files = read_folder_contents(target)
    for *_, name in manifest:
        index = [
            json.loads(line)
            for line in output_files[name + warc.INDEX_SUFFIX].splitlines()
        ]
        members = [
            output_files[name][entry["offset"] :][: entry["length"]] for entry in index
        ]
        assert (
            b"".join(members) == output_files[name]
            and list(map(gzip.decompress, members)) == records
        )
    request_index_df = warc.read_index(spark, str(target)).filter("type = 'request'")
    assert (
        collect_sorted_tuples(
            warc.read_records(request_index_df, str(target)), "headers.note", "payload"
        )
        == [("one two", b"\r\n")] * 2
    )
    assert (
        collect_sorted_tuples(
            warc.normalise(spark, str(source), str(target)),
            "source",
            "records",
            "archive",
        )
        == manifest
    )
    assert read_folder_contents(target) == output_files


def test_corrupt_archives_are_reported_and_not_published(spark, tmp_path):
    # Deliberately corrupted for the test.
    record = make_warc_record("resource", b"content")
    corrupt_archives = [
        gzip.compress(record)[:-9],
        gzip.compress(record[:-6]),
        gzip.compress(b"text"),
        b"not gzip",
    ]
    corrupt_archives.append(gzip.compress(record.replace(b"\r", b"") + record))
    (tmp_path / "in").mkdir()
    for i, content in enumerate(corrupt_archives):
        (tmp_path / f"in/{i}.gz").write_bytes(content)
    manifest = warc.normalise(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert manifest.filter("error IS NOT NULL AND archive IS NULL").count() == len(
        corrupt_archives
    )
    assert not read_folder_contents(tmp_path / "out")


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abé"), (4, "d", "abé")],
    )
    warc.write_pages(pages, f"{tmp_path}/in", min_revisit_bytes=4)
    warc.normalise(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    records = warc.read_records(
        warc.read_index(spark, f"{tmp_path}/out"), f"{tmp_path}/out"
    ).collect()
    by_uri = {row.headers["warc-target-uri"]: row for row in records}
    assert [by_uri[uri].payload.decode() for uri in "abcd"] == ["abc", "abc", "", "abé"]
    assert (
        by_uri["c"].headers["warc-refers-to"] == by_uri["d"].headers["warc-record-id"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.archived_pages(
        spark, write_data_dir(table(spark, PAGES_SCHEMA, []), tmp_path, "pages")
    ).isEmpty()
