import gzip
from datetime import datetime, timezone

import pytest

from parcelake import catalog
from parcelake.llm import queries, warc
from tests.llm.corpus import EDGE_CASE_TEXTS, PAGES, make_df
from tests.support import query_duckdb, assert_same_rows, assert_same_table


def test_archived_pages_match_equivalent_sql(spark, medium_dir, tmp_path):
    expected = query_duckdb(medium_dir, catalog.equivalent_sql(queries.archived_pages))
    assert_same_table(
        queries.archived_pages(spark, medium_dir, str(tmp_path)), expected
    )


def test_edge_case_pages_round_trip_through_archives(spark, tmp_path, scalable_plans):
    # The last text mimics a WARC record boundary.
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "e" * 999,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ] * 2
    urls = [None, "", "http://é.test/a b\r\n"]
    rows = [(i, urls[i % 3], text) for i, text in enumerate(texts)]
    rows += [rows[6], rows[18], (None, None, "é" * 500), (None, None, "n" * 2000)]
    archive_dir = tmp_path / "an archive é"
    index = warc.write_archives(
        make_df(spark, PAGES, rows, ["payload", "digest", "offset"]),
        str(archive_dir),
        max_file_bytes=600,
        captured_at=datetime(2025, 1, 2, tzinfo=timezone.utc),
    )

    def expected_row(page_id, _, html):
        payload = (html or "").encode()
        latest_id = max(
            (i for i, text in enumerate(texts) if text == html), default=None
        )
        if len(payload) >= 1000 and latest_id != page_id:
            return page_id, "revisit", latest_id, payload
        return page_id, "response", None, payload

    def read_resolved(index_entries):
        records = warc.resolve_revisits(warc.read_records(index_entries))
        return records.select("page_id", "record_type", "refers_to", "payload")

    assert_same_rows(index.select("page_id", "url"), [row[:2] for row in rows])
    assert_same_rows(read_resolved(index), [expected_row(*row) for row in rows])
    index_subset = warc.with_responses(index.filter("page_id IN (3, 9)"), index)
    assert_same_rows(
        read_resolved(index_subset), [expected_row(*rows[i]) for i in (3, 9, 21)]
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n") == len(rows)
    # Four rows share this payload, but only the two with the highest page_id store it.
    assert decompressed.count(b"x" * 20_000) == 2


def test_only_selected_byte_ranges_are_decoded(spark, tmp_path):
    pages = make_df(spark, PAGES, [(i, "http://a.test", f"page {i}") for i in range(3)])
    index = warc.write_archives(pages.coalesce(1), str(tmp_path))
    # Deliberately corrupt the middle record.
    with next(tmp_path.glob("*/*.warc.gz")).open("r+b") as archive:
        archive.seek(index.filter("page_id = 1").first().offset + 30)
        archive.write(b"damage")
    valid_records = warc.read_records(index.filter("page_id != 1")).select("payload")
    assert_same_rows(valid_records, [(b"page 0",), (b"page 2",)])
    with pytest.raises(Exception, match="zlib|gzip"):
        warc.read_records(index).collect()


def test_nearby_ranges_are_coalesced_up_to_max_read_size():
    ranges = [(0, 10), (12, 20), (23, 30), (30, 48), (48, 49), (49, 200)]
    groups = list(warc.coalesce_ranges(ranges, max_gap=2, max_read=25))
    assert groups == [ranges[:2], ranges[2:4], ranges[4:5], ranges[5:]]
