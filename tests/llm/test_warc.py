"""Tests for deduplicated WARC archives. All pages and corrupt records are synthetic."""

import gzip
import io
import zlib
from datetime import UTC, datetime

import pytest

from idlewatch.llm import warc, warc_records
from idlewatch.operators import joins
from tests.llm import corpus

PAGES_SCHEMA = "page_id bigint, url string, html string"


def members(archive: bytes):
    while archive:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(archive)
        archive = decompressor.unused_data


def test_round_trip_restores_all_payloads_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    htmls = [*corpus.make_edge_case_texts(), fake_header] * 2 + ["<p>hot</p>"] * 40
    urls = [None, "", "http://example.org/ä\r\nWARC-Type: forged"]
    pages = spark.createDataFrame(
        [(n, urls[n % 3], h) for n, h in enumerate(htmls)], PAGES_SCHEMA
    )
    archives = warc.write_archives(pages, f"{tmp_path}/a b")
    records = warc.resolve_revisits(warc.read_archives(archives, with_payloads=True))
    rows = corpus.collect_by_id(records, "page_id")

    payloads = [(html or "").encode() for html in htmls]
    canonical_ids = {payload: n for n, payload in enumerate(payloads)}
    assert len(rows) == len(htmls) == sum(row.records for row in archives.collect())
    for n, payload in enumerate(payloads):
        assert (rows[n]["payload"], rows[n]["payload_bytes"]) == (payload, len(payload))
        assert rows[n]["refers_to"] == (
            None if canonical_ids[payload] == n else canonical_ids[payload]
        )
    assert rows[0]["url"] == "urn:page:0"
    assert rows[2]["url"] == "http://example.org/%C3%A4%0D%0AWARC-Type:%20forged"


def test_archives_conform_to_warc_format(spark, tmp_path):
    rows = [
        (1, "http://a/", "same"),
        (2, "http://b/", "same"),
        (3, None, "x"),
        (4, None, "x"),
    ]
    date = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
    warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1), str(tmp_path), 2, date
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    warcinfo, *records = (
        next(warc_records.read_records(io.BytesIO(member)))
        for member in members(archive.read_bytes())
    )
    revisit, response, *small_records = sorted(
        records, key=lambda r: r.field(warc_records.PAGE_FIELD)
    )

    assert warcinfo.field("WARC-Filename") == archive.name
    assert [record.field("WARC-Type") for record in small_records] == [
        "response",
        "response",
    ]
    assert (
        response.block.startswith(b"HTTP/1.1 200 OK\r\n")
        and response.payload == b"same"
    )
    assert revisit.payload == b""
    assert revisit.field("WARC-Profile") == warc_records.REVISIT_PROFILE
    assert revisit.field("WARC-Refers-To") == response.field("WARC-Record-ID")
    assert revisit.field("WARC-Refers-To-Target-URI") == "http://b/"
    assert revisit.field("WARC-Refers-To-Date") == "2026-01-02T03:04:05Z"
    assert len({record.field("WARC-Record-ID") for record in records}) == 4
    assert warc_records.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_revisit_with_missing_original_stays_unresolved(spark, tmp_path):
    record = warc_records.build_page_record(
        1, None, b"lost", {"page_id": 2, "url": None}, "2026-01-01"
    )
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(record))
    files = spark.createDataFrame(
        [((tmp_path / "plain.warc").as_uri(),)], "path string"
    )
    (row,) = warc.resolve_revisits(warc.read_archives(files)).collect()
    assert (row.record_type, row.refers_to, row.payload_bytes) == (
        "revisit",
        None,
        None,
    )


@pytest.mark.parametrize(
    "damage", [lambda r: r[:-9], lambda r: b"junk" + r, lambda r: r[:30]]
)
def test_corrupt_record_raises_value_error(damage):
    record = gzip.decompress(
        warc_records.build_page_record(1, None, b"payload", None, "2026-01-01")
    )
    with pytest.raises(ValueError):
        list(warc_records.read_records(io.BytesIO(damage(record))))


def test_handles_edge_case_rows_and_columns(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (2, None, "a"),
        (2, None, "a"),
        (None, None, None),
    ]
    pages = corpus.add_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))

    def round_trip(pages, subdir):
        archives = warc.write_archives(pages, f"{tmp_path}/{subdir}")
        records = warc.resolve_revisits(warc.read_archives(archives))
        return records.select("page_id", "refers_to").sort("page_id").collect()

    assert round_trip(pages, "all") == [(1, 2), (1, 2), (2, None), (2, None)]
    assert round_trip(pages.limit(0), "none") == []


def test_duplicate_rows_get_unique_ids_and_revisits_reference_stored_records(
    spark, tmp_path
):
    rows = [(1, None, "a")] * 30 + [
        (2, url, "a") for url in (None, "", "None", "http://z/") * 3
    ]
    warc.write_archives(
        spark.createDataFrame([*rows, (3, None, "b")], PAGES_SCHEMA), str(tmp_path)
    )
    streams = (
        io.BytesIO(gzip.decompress(file.read_bytes())) for file in tmp_path.glob("*.gz")
    )
    records = [
        record for stream in streams for record in warc_records.read_records(stream)
    ]
    records_by_id = {record.field("WARC-Record-ID"): record for record in records}
    revisits = [record for record in records if record.field("WARC-Type") == "revisit"]

    assert len(records_by_id) == len(records) and len(revisits) == 30
    assert sum(record.field("WARC-Type") == "response" for record in records) == 13
    for revisit in revisits:
        original = records_by_id[revisit.field("WARC-Refers-To")]
        assert original.payload == b"a"
        assert original.field("WARC-Target-URI") == revisit.field(
            "WARC-Refers-To-Target-URI"
        )
