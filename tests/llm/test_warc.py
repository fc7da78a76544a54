import base64
import gzip
import hashlib
import io
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import collect_by_key, make_dataframe, collect_records
from tillroll.llm import jobs, warc_records
from tillroll.llm.tables import read_table
from tillroll.llm.warc import ArchiveConfig, read_archive, read_manifest, write_archive

SMALL_FILES = ArchiveConfig(range_bytes=40_000, max_file_bytes=8_000)


def make_pages(spark, rows):
    return make_dataframe(spark, "page_id long, url string, html string", rows)


@pytest.fixture
def site(spark, writer):
    bodies = [writer.text() for _ in range(100)]
    return make_pages(
        spark,
        [
            (page_id, f"https://example.org/{page_id}", bodies[page_id % 100])
            for page_id in range(150)
        ],
    )


def read_archive_files(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


def assert_archive_matches_payloads(archive_df, payloads):
    max_id_by_payload = {
        payload or "": page_id for page_id, payload in sorted(payloads.items())
    }
    expected = {}
    for page_id, payload in payloads.items():
        content = (payload or "").encode()
        canonical_id = max_id_by_payload[payload or ""]
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected[page_id] = (
            len(content),
            base64.b32encode(hashlib.sha1(content).digest()).decode(),
            *type_and_ref,
        )
    assert (
        collect_by_key(
            archive_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_export_job_returns_metadata_for_every_page(spark, sample_dir):
    payloads = collect_by_key(read_table(spark, sample_dir, "pages"), "page_id", "html")
    assert_archive_matches_payloads(jobs.warc_export(spark, sample_dir), payloads)


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_pages_round_trip(spark, tmp_path):
    # Simulate WARC record injection in a payload and header injection in a URL.
    payloads = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n", "one"],
            -3,
        )
    )
    urls = [None, "", "http://example.org/é x\r\nPage-ID: 99"]
    rows = [
        (page_id, urls[page_id % 3], payload) for page_id, payload in payloads.items()
    ]
    write_archive(
        with_clashing_columns(
            make_pages(spark, [*rows, rows[4], (None, None, "no id")])
        ),
        str(tmp_path),
    )
    archive_df = read_archive(spark, str(tmp_path))
    assert_archive_matches_payloads(archive_df, payloads)
    stored = collect_by_key(archive_df, "page_id", "html", "refers_to")
    resolved = {
        page_id: html if refers_to is None else stored[refers_to][0]
        for page_id, (html, refers_to) in stored.items()
    }
    assert resolved == {page_id: payload or "" for page_id, payload in payloads.items()}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, None, html) for page_id, html in enumerate(["abc", "abc", "éé", "éé"])
    ]
    write_archive(
        make_pages(spark, rows), str(tmp_path), ArchiveConfig(min_revisit_bytes=4)
    )
    assert collect_by_key(
        read_archive(spark, str(tmp_path)), "page_id", "refers_to"
    ) == {0: None, 1: None, 2: 3, 3: None}


def test_files_roll_over_in_id_order_match_manifest_and_are_valid_gzip(
    spark, site, tmp_path
):
    write_archive(site, str(tmp_path), SMALL_FILES)
    archive_files = dict(sorted(read_archive_files(tmp_path).items()))
    assert len({name.split("-")[1] for name in archive_files}) > 1
    assert 7_000 < max(map(len, archive_files.values())) <= SMALL_FILES.max_file_bytes
    manifest = collect_by_key(
        read_manifest(spark, str(tmp_path)), "file", "n_bytes", "sha256"
    )
    assert manifest == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in archive_files.items()
    }

    text = gzip.decompress(b"".join(archive_files.values())).decode()
    assert [int(page_id) for page_id in re.findall(r"\nPage-ID: (\d+)", text)] == list(
        range(150)
    )
    response_ids = set(
        re.findall(r"WARC-Type: response\r\nWARC-Record-ID: (\S+)", text)
    )
    referenced_ids = set(re.findall(r"WARC-Refers-To: (\S+)", text))
    assert (len(response_ids), len(referenced_ids & response_ids)) == (100, 50)


def test_output_is_byte_identical_after_interruption_and_repartitioning(
    spark, site, tmp_path
):
    baseline_dir = tmp_path / "whole"
    interrupted_dir = tmp_path / "stopped"
    write_archive(site, str(baseline_dir), SMALL_FILES)
    name, content = read_archive_files(baseline_dir).popitem()
    interrupted_dir.mkdir()
    (interrupted_dir / name).write_bytes(content)
    (interrupted_dir / f".{name}.lost.open").write_bytes(content[:100])
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(interrupted_dir))

    write_archive(site.repartition(7), str(interrupted_dir), SMALL_FILES)
    assert read_archive_files(interrupted_dir) == read_archive_files(baseline_dir)
    with pytest.raises(FileExistsError):
        write_archive(site, str(interrupted_dir))


def test_detects_corrupt_and_missing_records(spark, site, tmp_path):
    # Simulate a corrupted payload, then a file with missing records.
    record = warc_records.build_page_record(
        warc_records.Page(1, None), b"payload", "2020-01-01T00:00:00Z"
    )
    with pytest.raises(warc_records.CorruptArchive):
        list(
            warc_records.read_records(
                io.BytesIO(record.replace(b"payload", b"pay1oad"))
            )
        )

    write_archive(site, str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    archive_path.write_bytes(gzip.compress(record))
    with pytest.raises(Exception, match="as many pages"):
        collect_records(read_archive(spark, str(tmp_path)))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(make_pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
