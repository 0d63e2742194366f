"""Exact round-trip tests for WARC archives. Pages and URLs are synthetic, and files are corrupted on purpose."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.llm.support import random_text, table
from tests.support import LARGE_SCALE_CONF, collect_sorted_rows, session_settings
from trophylake.llm.warc import (
    ShardLayout,
    archived_pages,
    read_archive,
    read_manifest,
    resolve_revisits,
    write_archive,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILES_LAYOUT = ShardLayout(shard_bytes=1_000_000, min_shards=2, file_bytes=6_000)


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = Random(17)
    rows = [
        (page_id, f"http://{rng.randrange(9)}.example/{page_id}", random_text(rng, 80))
        for page_id in range(60)
    ]
    rows += [
        (page_id, f"http://copies.example/{page_id % 3}", "<p>é</p>")
        for page_id in range(100, 140)
    ] + [rows[0]] * 30
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    edge_cases = [
        (200, None, None),
        (201, "", ""),
        (None, "http://none.example/", "<p>é</p>"),
        (202, "a b\r\nX: é", nested_record),
    ]
    return [
        *rows,
        *edge_cases,
        (203, "http://5.example/long", random_text(rng, 400_000)),
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("the archive")
    write_archive(
        table(spark, PAGES_SCHEMA, pages, "digest shard position payload"),
        str(archive_dir),
        SMALL_FILES_LAYOUT,
    )
    return archive_dir


def test_round_trip_preserves_every_page_payload(spark, pages, archive):
    records = read_archive(spark, str(archive)).toArrow().to_pylist()
    payloads = {record["record_id"]: record["payload"] for record in records}
    assert len(payloads) == len(pages)
    restored = Counter(
        (record["page_id"], payloads[record["original_id"] or record["record_id"]])
        for record in records
    )
    assert restored == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    )
    assert {"about:blank", "a%20b%0D%0AX:%20%C3%A9", pages[1][1]} <= {
        record["url"] for record in records
    }


def test_duplicate_payloads_become_revisits_of_largest_page_id(spark, pages, archive):
    expected, original_ids = [], {}
    for page_id, _, html in sorted(
        pages, key=lambda page: -1 if page[0] is None else page[0], reverse=True
    ):
        payload = (html or "").encode()
        type_and_original = (
            ("revisit", original_ids[payload])
            if payload in original_ids
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_original,
            )
        )
        original_ids.setdefault(payload, page_id)
    assert Counter(
        collect_sorted_rows(resolve_revisits(read_archive(spark, str(archive))))
    ) == Counter(expected)


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = read_manifest(spark, str(archive)).collect()
    manifest_entries = {row.file: (row.bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert all(
        row.bytes <= SMALL_FILES_LAYOUT.file_bytes or row.records == 1
        for row in manifest
    )
    assert len(files) > len({row.shard for row in manifest}) > 1
    urls = re.findall(
        rb"\nWARC-Target-URI: (http.*)\r", gzip.decompress(b"".join(files.values()))
    )
    assert urls == sorted(urls)


def test_output_is_independent_of_row_order_partitioning_and_failed_writes(
    spark, pages, archive, tmp_path
):
    (tmp_path / "manifest-0").mkdir()
    (tmp_path / "manifest-0" / "part-0.json").write_text('{"file": "stale.warc.gz"}')
    (tmp_path / min(read_warc_files(archive))).write_text(
        "left by a write that broke off"
    )
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))

    with session_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "5"}
    ):
        manifest_df = write_archive(
            table(spark, PAGES_SCHEMA, pages[::-1]).repartition(4),
            str(tmp_path),
            SMALL_FILES_LAYOUT,
        )

    assert read_warc_files(tmp_path) == read_warc_files(archive)
    assert collect_sorted_rows(manifest_df) == collect_sorted_rows(
        read_manifest(spark, str(archive))
    )
    with pytest.raises(FileExistsError):
        write_archive(table(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_read_fails_on_corrupted_payload(spark, tmp_path):
    write_archive(
        table(spark, PAGES_SCHEMA, [(1, "http://a.example/", "right")]),
        str(tmp_path),
        SMALL_FILES_LAYOUT,
    )
    ((name, data),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"right", b"wrong"))
    )
    with pytest.raises(PySparkException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    table(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).isEmpty()
