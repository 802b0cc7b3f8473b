"""Tests for WARC round trips and per-record error reporting on corrupt archives."""

import hashlib
import io
import random
import struct

import pytest
import zstandard

from formtrace.llm import warc, warc_format
from tests.llm.corpus import normalize_rows, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(body: bytes = b"hello", **header_overrides) -> bytes:
    """Build a synthetic WARC record. Keyword arguments override headers; None omits a header."""
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:test:1>",
        "WARC_Date": "2024-01-02T03:04:05Z",
        "Content_Length": len(body),
    } | header_overrides
    lines = [
        f"{name.replace('_', '-')}: {v}\r\n"
        for name, v in headers.items()
        if v is not None
    ]
    return f"WARC/1.0\r\n{''.join(lines)}\r\n".encode() + body + b"\r\n\r\n"


def read(data: bytes, limit: int = 1 << 20) -> list[dict]:
    return list(warc_format.read_archive(io.BytesIO(data), limit))


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, both_scales
):
    large_html = "é" * 500
    small_html = "x" * 999
    same_id_html = generate_text(1, 400)
    # The URLs are synthetic; one attempts CRLF header injection.
    rows = [
        *(
            (i, f"https://example.com/{i}", f"<p>{generate_text(i, 200)}</p>")
            for i in range(100, 200)
        ),
        *((i, "https://example.com/ä b", large_html) for i in (-1, 2, 3, None)),
        *(
            (i, "https://example.com/\r\nWARC-Type: metadata", small_html)
            for i in (4, 5)
        ),
        *[(6, None, same_id_html)] * 2,
        (7, "", None),
        (8, "", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (9, "", generate_text(9, 200_000)),
    ]
    output_dir = tmp_path / "web archives"
    warc.write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(output_dir), archive_bytes=3000
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 3
        record_fields = (
            ("revisit", 3, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                *record_fields,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                None,
            )
        )
    columns = [
        warc.page_id_expr("record_id"),
        "record_type",
        warc.page_id_expr("refers_to"),
        "payload",
    ]
    records_df = warc.read_warc(spark, str(output_dir), section_bytes=100_000)
    actual = records_df.selectExpr(
        *columns, "payload_bytes", "payload_digest", "error"
    ).collect()
    assert normalize_rows(actual) == normalize_rows(expected)
    archives = list(output_dir.glob("*.warc.zst"))
    assert len(archives) > 5
    assert all(path.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for path in archives)


@pytest.mark.parametrize("packed", [False, True])
def test_reads_dictionary_from_leading_frame(packed):
    bodies = [generate_text(i, 100).encode() for i in range(200)] + [b"\0" * 400_000]
    dictionary = zstandard.train_dictionary(
        4096, [make_warc_record(body) for body in bodies[:-1]]
    )
    content = (
        zstandard.compress(dictionary.as_bytes()) if packed else dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=packed
    )
    frames = [compressor.compress(make_warc_record(body)) for body in bodies]
    dictionary_frame = struct.pack("<II", 0x184D2A5D, len(content)) + content
    archive = dictionary_frame + (warc_format.build_skippable_header(2) + b"??").join(
        frames
    )
    records = read(archive)
    assert [row["payload"] for row in records] == bodies
    assert [archive[row["offset"] :][: row["length"]] for row in records] == frames
    assert "error" in read(frames[0])[0]


@pytest.mark.parametrize(
    "faulty, complaint",
    [
        (make_warc_record().replace(b"WARC/1.0", b"WARC/9.9"), "version"),
        (make_warc_record(WARC_Date=None), "missing header warc-date"),
        (make_warc_record(WARC_Date="yesterday"), "not a date"),
        (make_warc_record(Content_Length=4), "content-length"),
        (make_warc_record(Content_Length="-5"), "content-length"),
        (make_warc_record()[:-4], "content-length"),
        (make_warc_record() * 2, "content-length"),
        (make_warc_record(WARC_Payload_Digest=f"sha1:{'A' * 32}"), "digest"),
        (make_warc_record(b"x" * 2000), "longer than 1000"),
    ],
)
def test_reports_invalid_record_and_continues_reading(faulty, complaint):
    invalid_record, valid_record = read(
        zstandard.compress(faulty) + zstandard.compress(make_warc_record()), limit=1000
    )
    assert complaint in invalid_record["error"]
    assert valid_record["payload"] == b"hello"


def test_reports_corrupt_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(make_warc_record())
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    assert ["error" in row for row in read(corrupt_frame + frame + frame[:-9])] == [
        True,
        False,
        True,
    ]
    assert "not a Zstandard frame" in read(frame + b"junk")[1]["error"]
    assert read(b"") == []


def make_dictionary_compressed_archive(bodies: list[bytes], lang: str) -> bytes:
    """Build an archive of `bodies`, compressed with a dictionary trained on text in `lang`."""
    dictionary = zstandard.train_dictionary(
        4096,
        [make_warc_record(generate_text(i, 100, lang).encode()) for i in range(200)],
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    frames = (compressor.compress(make_warc_record(body)) for body in bodies)
    return warc_format.build_dictionary_frame(dictionary.as_bytes()) + b"".join(frames)


# The last three endings are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "ending",
    [
        b"",
        b"junk",
        zstandard.compress(make_warc_record())[:-9],
        warc_format.build_dictionary_frame(b"words")[:-1]
        + b"?"
        + zstandard.compress(make_warc_record()),
    ],
    ids=["intact", "junk", "cut short", "bad dictionary"],
)
@pytest.mark.parametrize("size", [1, 1500, 1 << 20])
def test_reading_file_splits_matches_reading_full_archive(ending, size):
    nested_frame_body = random.Random(0).randbytes(3000) + zstandard.compress(
        make_warc_record(generate_text(0, 300).encode())
    )
    bodies = [generate_text(i, 100).encode() for i in range(20)] + [nested_frame_body]
    archive = (
        make_dictionary_compressed_archive(bodies, "en")
        + make_dictionary_compressed_archive(bodies, "de")
        + ending
    )
    assert nested_frame_body in archive
    splits = list(warc_format.iter_file_splits(io.BytesIO(archive), size, 1 << 20))
    readers = (
        warc_format.read_archive(io.BytesIO(archive), 1 << 20, split)
        for split in splits
    )
    records = [row for reader in readers for row in reader]
    assert records == read(archive)
    assert [row.get("payload") for row in records] == bodies * 2 + [None] * bool(ending)
    assert (len(splits) > 5) == (size < len(archive))


def test_reads_large_archive_across_multiple_partitions(spark, tmp_path):
    bodies = [generate_text(i, 100).encode() for i in range(300)]
    (tmp_path / "crawl.warc.zst").write_bytes(
        make_dictionary_compressed_archive(bodies, "en")
    )
    records_df = warc.read_warc(spark, str(tmp_path), section_bytes=2000)
    actual = sorted(
        records_df.selectExpr("offset", "payload", "spark_partition_id()").collect()
    )
    assert [payload for _, payload, _ in actual] == bodies
    assert len({partition_id for *_, partition_id in actual}) > 1


def test_empty_input_round_trips_and_existing_directory_is_rejected(spark, tmp_path):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    output_dir = str(tmp_path / "archives")
    warc.write_warc(pages_df, output_dir)
    assert warc.read_warc(spark, output_dir).collect() == []
    with pytest.raises(Exception, match="already exists"):
        warc.write_warc(pages_df, output_dir)
