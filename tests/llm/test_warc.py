"""WARC archives are complete, deterministic, and visible only after commit."""

import gzip
import hashlib

import pytest

from feeline.llm import jobs
from feeline.llm.jobs_sql import ARCHIVED_PAGES
from feeline.llm.warc import read_warc, write_warc
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_page_table,
    generate_text,
    write_tables,
)

# The last two pages attempt WARC header and record injection.
PAGES = [
    *((i, f"http://a.example/{i}", generate_text(i % 70, 300)) for i in range(200)),
    *((200 + i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *((300 + i, "http://b.example", "é" * 500) for i in range(40)),
    *((-i, "http://c.example", "x" * 999) for i in (1, 2)),
    (2**62, "http://d.example/é ü\r\nWARC-Type: revisit", "body"),
    (400, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
]
SMALL_FILE_OPTIONS = {"max_file_bytes": 20_000, "shard_bytes": 200_000}


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(make_page_table(PAGES))


def read_archive_files(path):
    return {file.name: file.read_bytes() for file in sorted(path.glob("*.warc.gz"))}


def test_archived_pages_match_reference_sql(spark, tmp_path, as_if_large):
    input_dir = write_tables(tmp_path, pages=make_page_table(PAGES))
    assert_matches_sql(jobs.archived_pages(spark, input_dir), ARCHIVED_PAGES, input_dir)


def test_files_roll_over_in_page_id_order_and_payloads_round_trip(
    spark, pages, tmp_path
):
    path = tmp_path / "with space"
    manifest = collect_sorted(
        write_warc(pages, str(path), **SMALL_FILE_OPTIONS), "file"
    )
    files = read_archive_files(path)
    assert len({name.split("-")[1] for name in files}) > 1
    for entry, (name, content) in zip(manifest, files.items(), strict=True):
        assert (entry["file"], entry["sha256"]) == (
            name,
            hashlib.sha256(content).hexdigest(),
        )
        assert (
            len(content) <= SMALL_FILE_OPTIONS["max_file_bytes"]
            or entry["n_records"] == 1
        )
        assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: re")
    id_bounds = [
        entry[column]
        for entry in manifest
        for column in ("first_page_id", "last_page_id")
    ]
    assert id_bounds == sorted(id_bounds)

    records = {
        row["page_id"]: row
        for row in collect_sorted(read_warc(spark, str(path)), "page_id")
    }
    for page_id, _, html in PAGES:
        payload_page_id = records[page_id]["refers_to"] or page_id
        assert records[payload_page_id]["payload"] == (html or "").encode()
    assert (
        records[2**62]["url"]
        == "http://d.example/%C3%A9%20%C3%BC%0D%0AWARC-Type:%20revisit"
    )
    assert records[200]["url"] is None


def test_retry_after_failed_commit_writes_identical_files(spark, pages, tmp_path):
    path = tmp_path / "archive"
    write_warc(pages, str(path), **SMALL_FILE_OPTIONS)
    files = read_archive_files(path)
    with pytest.raises(FileExistsError):
        write_warc(pages, str(path))

    (path / "manifest").rename(tmp_path / "lost")
    write_warc(pages.repartition(7), str(path), **SMALL_FILE_OPTIONS)
    assert read_archive_files(path) == files
    assert not list(path.glob(".*.open"))

    name, content = next(iter(files.items()))
    (path / name).write_bytes(content[: len(content) // 2])
    with pytest.raises(Exception, match="shorter than the manifest"):
        read_warc(spark, str(path)).collect()


def test_handles_duplicate_rows_and_null_page_ids(spark, tmp_path):
    rows = [(page_id, "http://a.example", "x" * 1000) for page_id in (1, 1, 2, 2, None)]
    write_warc(
        spark.createDataFrame(make_page_table([*rows, (1, None, "other")])),
        str(tmp_path),
    )
    records = collect_sorted(read_warc(spark, str(tmp_path)), "page_id")
    assert [row["refers_to"] for row in records] == [None, 2, 2, None, None, None]
    assert len({row["record_id"] for row in records}) == len(records)


def test_large_file_is_read_in_multiple_partitions(spark, tmp_path):
    pages_df = spark.range(5).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(id, 5000000) AS html"
    )
    write_warc(pages_df, str(tmp_path))
    records_df = read_warc(spark, str(tmp_path), payloads=False)
    assert records_df.rdd.getNumPartitions() == 3
    assert [row["payload_bytes"] for row in collect_sorted(records_df, "page_id")] == [
        5_000_000
    ] * 5
