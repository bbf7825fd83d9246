import gzip
import zlib
from pathlib import Path

import pytest

from tests.helpers import assert_tables_equal, collect_sorted_rows
from tests.llm.corpus import documents, generate_text, run_sql_on_table, stored
from tillcast.llm import jobs, jobs_sql, warc

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages; some deliberately contain WARC syntax.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "é" * 500)
        for page_id in (1, 3, 2, 3, None)
    ),
    *((page_id, "http://example.org/short", "x" * 999) for page_id in (4, 5)),
    (6, None, None),
    (7, "", ""),
    (
        8,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ),
    (9, "http://example.org/日本", generate_text(9, 400_000)),
    (None, None, "\0😀\n"),
    *(
        (page_id, "http://example.org/hot", generate_text(1, 300))
        for page_id in range(100, 400)
    ),
]


def build_warc_record(record_id, payload):
    header_lines = [
        "WARC/1.0",
        "warc-type: resource",
        "WARC-Target-URI:",
        f" urn:{record_id}",
        f"Content-Length: {len(payload)}",
    ]
    return b"\r\n".join([*map(str.encode, header_lines), b"", payload, b"", b""])


RECORDS = [
    build_warc_record(0, b""),
    build_warc_record(1, bytes(range(256)) * 9000),
    build_warc_record(2, b"\r\n\r\nWARC/1.0\r\n"),
]


def test_job_matches_reference_sql(spark, medium_dir, tmp_path_factory):
    edge_case_dirs = [
        stored(
            tmp_path_factory.mktemp("pages"), pages=documents(spark, rows, PAGES_SCHEMA)
        )
        for rows in (EDGE_CASE_PAGES, [])
    ]
    for data_dir in (medium_dir, *edge_case_dirs):
        actual = jobs.archive_pages(spark, data_dir).toArrow()
        assert_tables_equal(
            actual, run_sql_on_table(data_dir, "pages", jobs_sql.ARCHIVE_PAGES)
        )


def test_each_record_is_written_as_an_indexed_gzip_member(spark, tmp_path):
    source_dir = tmp_path / "in 100%+é"
    target_dir = tmp_path / "out 100%+é"
    source_dir.mkdir()
    (source_dir / "whole.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    (source_dir / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    summary_df = warc.normalise_archives(spark, str(source_dir), str(target_dir))
    assert collect_sorted_rows(summary_df, "records", "damage") == [(3, None)] * 2
    index_df = warc.read_index(spark, str(target_dir))
    for archive, size in collect_sorted_rows(summary_df, "archive", "bytes"):
        data = (target_dir / Path(archive).name).read_bytes()
        entries = collect_sorted_rows(
            index_df.filter(index_df.archive.endswith(Path(archive).name)),
            "offset",
            "length",
        )
        assert [
            zlib.decompress(data[offset : offset + length], 31)
            for offset, length in entries
        ] == RECORDS
        assert gzip.decompress(data) == b"".join(RECORDS) and len(data) == size
    fetched_rows = warc.read_records(index_df.filter("url = 'urn:2'")).collect()
    assert [(row.headers["warc-type"], row.payload) for row in fetched_rows] == [
        ("resource", b"\r\n\r\nWARC/1.0\r\n")
    ] * 2
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source_dir), str(target_dir))


# These inputs are deliberately corrupt.
@pytest.mark.parametrize(
    ("data", "whole_records"),
    [
        (gzip.compress(b"".join(RECORDS))[:5000], 1),
        (gzip.compress(RECORDS[0] + RECORDS[2][:-6]), 1),
        (gzip.compress(RECORDS[0] + RECORDS[2][:20]), 1),
        (gzip.compress(RECORDS[0].replace(b"Length: 0", b"Length: -1")), 0),
        (gzip.compress(b"<html>\r\n\r\n"), 0),
        (RECORDS[0], 0),
    ],
    ids=["cut stream", "cut block", "cut head", "bad length", "no archive", "no gzip"],
)
def test_reports_corruption_and_keeps_preceding_records(tmp_path, data, whole_records):
    (tmp_path / "source.gz").write_bytes(data)
    summary = warc._normalise_archive(f"file:{tmp_path}/source.gz", f"file:{tmp_path}")
    assert summary["damage"] and summary["records"] == whole_records
    assert gzip.decompress(
        (tmp_path / Path(summary["archive"]).name).read_bytes()
    ) == b"".join(RECORDS[:whole_records])


def test_failed_task_leaves_no_output_and_retries_are_idempotent(tmp_path, monkeypatch):
    def read_output_files():
        return {path.name: path.read_bytes() for path in tmp_path.glob("source-*")}

    def fail_mid_stream(file):
        yield {}, b"half"
        raise OSError("lost")

    (tmp_path / "source.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    paths = f"file:{tmp_path}/source.gz", f"file:{tmp_path}"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(warc, "gzip_members", fail_mid_stream)
        warc._normalise_archive(*paths)
    assert [path.name for path in tmp_path.iterdir()] == ["source.gz"]
    attempts = [
        (warc._normalise_archive(*paths), read_output_files()) for _ in range(2)
    ]
    assert attempts[0] == attempts[1] and len(read_output_files()) == 2
