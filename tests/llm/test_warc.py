"""All pages, URLs and corrupt archives in this module are synthetic test data."""

import gzip
import hashlib
import io
import json
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from lotbook.llm.files import whole_file
from lotbook.llm.warc import (
    normalise_archives,
    read_archives,
    run_web_archive,
    write_archives,
)
from lotbook.llm.warc_records import (
    MalformedArchiveError,
    described,
    build_page_record,
    stream_records,
)
from lotbook.operators import joins
from tests.llm.corpus import LONG_TEXT, run_corpus_sql, with_conflicting_columns
from tests.support import Stop, assert_tables_equal, collect_tuples


def build_external_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Target-URI: http://a.example/\r\n folded\r\n"
    return b"%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def round_trip(spark, rows, output_dir):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3)
    )
    assert write_archives(pages_df, f"{output_dir}/streams") == len(rows)
    assert normalise_archives(
        spark, f"{output_dir}/streams", f"{output_dir}/indexed"
    ) == len(rows)
    return read_archives(spark, f"{output_dir}/indexed")


@pytest.mark.parametrize("measured_bytes", [0, 1 << 40])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    cluster, tmp_path, monkeypatch, measured_bytes
):
    monkeypatch.setattr(joins, "_measured_bytes", lambda _: measured_bytes)
    url = "http://a.example/?q=%20"
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    # Each tuple is (page_id, html, ID of the original page if this is a revisit).
    pages = [
        (7, at_threshold, 2),
        (2, at_threshold, None),
        (2, at_threshold, None),
        (None, at_threshold, 2),
        (3, below_threshold, None),
    ]
    pages += [
        (4, below_threshold, None),
        (5, None, None),
        (6, "", None),
        (8, LONG_TEXT * 6, None),
        (9, LONG_TEXT * 6, 8),
    ]
    pages += [
        (0, build_external_record("response", b"forged" * 9).decode(), None),
        (-1, "\r\n\r\n", None),
    ]

    def build_expected_row(page_id, html, original_id) -> tuple:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
            url,
            stored_payload,
        )

    result_df = round_trip(
        cluster, [(page_id, url, html) for page_id, html, _ in pages], tmp_path
    )
    assert Counter(collect_tuples(result_df)) == Counter(
        build_expected_row(*page) for page in pages
    )


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    result_df = round_trip(
        spark, [(1, "http://é/\r\nWARC-Type: revisit", "a"), (2, None, "a")], tmp_path
    )
    expected = [
        ("about:blank", "response"),
        ("http://%C3%A9/%0D%0AWARC-Type:%20revisit", "response"),
    ]
    assert sorted(collect_tuples(result_df.select("url", "record_type"))) == expected


def test_writes_are_atomic_under_task_failure_and_concurrent_retry(tmp_path):
    with pytest.raises(Stop), whole_file(f"{tmp_path}/part") as failed_writer:
        failed_writer.write(b"half")
        raise Stop
    assert not (tmp_path / "part").exists()
    with whole_file(f"{tmp_path}/part") as slow_writer, whole_file(
        f"{tmp_path}/part"
    ) as retry_writer:
        slow_writer.write(b"whole")
        retry_writer.write(b"whole, reordered")
    assert (tmp_path / "part").read_bytes() == b"whole"


def test_empty_input_yields_no_records(spark, tmp_path):
    assert round_trip(spark, [], tmp_path).isEmpty()


def test_each_external_record_is_preserved_as_one_gzip_member(spark, tmp_path):
    records = [
        build_external_record("warcinfo", b""),
        build_external_record("resource", bytes(range(256)) * 9000),
    ]
    archive = b"".join(records)
    source_dir = tmp_path / "old crawl"
    indexed_dir = tmp_path / "new crawl"
    source_dir.mkdir()
    (source_dir / "one stream.warc.gz").write_bytes(gzip.compress(archive))
    (source_dir / "odd-members.warc.gz").write_bytes(
        gzip.compress(archive[:33]) + gzip.compress(archive[33:])
    )
    assert normalise_archives(spark, str(source_dir), str(indexed_dir)) == 4
    for name in ("one stream.warc.gz", "odd-members.warc.gz"):
        content, index_lines = (indexed_dir / name).read_bytes(), (
            indexed_dir / f"{name}.index.jsonl"
        ).read_text().splitlines()
        members = [
            content[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, index_lines)
        ]
        assert (
            list(map(gzip.decompress, members)) == records
            and b"".join(members) == content
        )
    result_df = read_archives(
        spark, str(indexed_dir), col("record_type") == "resource"
    ).select("payload_bytes", "url")
    assert collect_tuples(result_df) == [(256 * 9000, "http://a.example/ folded")] * 2

    (source_dir / "cut.warc.gz").write_bytes(gzip.compress(archive)[:-20])
    with pytest.raises(PythonException, match="cut.warc.gz"):
        normalise_archives(spark, str(source_dir), str(tmp_path / "again"))
    assert not [
        *(tmp_path / "again").glob("cut*"),
        *(tmp_path / "again").glob("_SUCCESS"),
    ]


@pytest.mark.parametrize(
    "damage",
    [
        lambda record: record[:-9],
        lambda record: record[:40],
        lambda record: b"junk" + record,
        lambda record: record.replace(b"Content-Length", b"Size", 1),
        lambda record: record.replace(b"hello", b"jello"),
    ],
)
def test_rejects_corrupt_records(damage):
    record = build_page_record(1, None, b"hello, world", "2020-01-01T00:00:00Z", None)
    with pytest.raises(MalformedArchiveError):
        list(map(described, stream_records(io.BytesIO(damage(record)))))


def test_job_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        run_web_archive(spark, sample_dir), run_corpus_sql("web_archive", sample_dir)
    )
