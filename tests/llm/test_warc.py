"""The archives in this file are synthetic, and some are deliberately corrupted."""

import base64
import hashlib
import io

import pytest
import zstandard

from namesift.llm import jobs
from namesift.llm.warc import read_archives, write_archives
from namesift.llm.warc_format import extract_payload, read_records
from tests.llm.support import create_pages_df, prose
from tests.support.compare import assert_same_rows

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:uuid:1>\r\n"
    b"WARC-Date: 2024-03-04T00:00:00Z\r\nNote: folded\r\n line\r\n"
    b"WARC-Block-Digest: sha1:"
    + base64.b32encode(hashlib.sha1(b"hello").digest())
    + b"\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)

frame = zstandard.ZstdCompressor(write_checksum=True).compress


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def read(archive: bytes) -> list:
    return list(read_records(io.BytesIO(archive)))


@pytest.mark.parametrize("store", [bytes, frame])
def test_loads_dictionary_from_leading_skippable_frame(store):
    samples = [RECORD + prose(n, 9).encode() for n in range(99)]
    dictionary = zstandard.train_dictionary(2000, samples)
    record_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dict_frame = build_skippable_frame(0x184D2A5D, store(dictionary.as_bytes()))
    first, second = read(
        dict_frame
        + record_frame
        + build_skippable_frame(0x184D2A50, b"extension")
        + record_frame
    )
    assert (first.offset, second.offset) == (
        len(dict_frame),
        len(dict_frame) + len(record_frame) + 17,
    )
    assert (extract_payload(second), second.headers["note"]) == (
        b"hello",
        "folded line",
    )
    assert "decompress" in read(record_frame)[0].error
    assert "dictionary" in read(dict_frame[:-1])[0].error


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (frame(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "version"),
        (frame(RECORD.replace(b"WARC-Date", b"Date")), "lacks warc-date"),
        (frame(RECORD.replace(b"Note:", b"Note")), "no name"),
        (frame(RECORD.replace(b"Length: 5", b"Length: 6")), "length"),
        (frame(RECORD.replace(b"Length: 5", b"Length: five")), "length"),
        (frame(RECORD + RECORD), "length"),
        (frame(RECORD[:-2]), "blank line"),
        (frame(RECORD.replace(b"hello", b"jello")), "digest"),
        (frame(RECORD)[:-1] + b"?", "decompress"),
        (b"stray bytes" * 2000, "no frame"),
    ],
    ids=range(10),
)
def test_reports_corrupt_record_and_resumes_reading(damaged, complaint):
    before, corrupt, after = read(frame(RECORD) + damaged + frame(RECORD))
    assert complaint in corrupt.error
    assert before.block == after.block == b"hello"


def test_recovers_complete_records_from_truncated_archive():
    record_frame = frame(RECORD)
    assert read(b"") == []
    for size in range(1, len(record_frame)):
        first, truncated = read(record_frame + record_frame[:size])
        assert first.error is None and truncated.error


def test_archives_round_trip_with_dictionaries(spark, tmp_path):
    rows = [(n, f"https://example.com/ü {n}\r\n", prose(n, 900)) for n in range(400)]
    output_dir = tmp_path / "100% a folder"
    write_archives(create_pages_df(spark, rows), str(output_dir), archive_bytes=1)
    files = sorted(output_dir.glob("*.warc.zst"))
    assert len(files) > 1 and files[0].read_bytes()[:4] == (0x184D2A5D).to_bytes(
        4, "little"
    )
    assert_same_rows(
        read_archives(spark, str(output_dir)).select("url", "payload", "error"),
        [
            (f"https://example.com/%C3%BC%20{n}%0D%0A", page.encode(), None)
            for n, _, page in rows
        ],
    )

    files[0].write_bytes(files[0].read_bytes()[:-9])
    assert (
        read_archives(spark, str(output_dir)).filter("error IS NOT NULL").count() == 1
    )
    with pytest.raises(Exception, match="ends inside a frame"):
        read_archives(spark, str(output_dir), strict=True).collect()


BODIES = [None, "", "x" * 99, "é" * 50, "\r\n\r\nWARC/1.1\r\n" * 20, prose(0, 200_000)]
EDGE_CASE_PAGES = [
    (n, None, BODIES[n % len(BODIES)]) for n in (*range(17, -1, -1), 3, 9)
]


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_PAGES, (None, "", BODIES[3]), (4, "u", "y" * 100)]]
)
def test_deduplicates_large_payloads_as_revisit_records(
    spark, tmp_path, as_on_a_cluster, rows
):
    create_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def build_expected_row(page_id: int | None, page: str | None) -> tuple:
        payload = (page or "").encode()
        first_id = min(n for n, _, other in rows if other == page and n is not None)
        is_revisit = len(payload) >= 100 and page_id not in (first_id, None)
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref

    result_df = jobs.page_archives(spark, str(tmp_path)).drop("url")
    assert_same_rows(
        result_df, [build_expected_row(page_id, page) for page_id, _, page in rows]
    )
