"""Read and write Zstandard-compressed web archives (WARC)."""

import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession

from formtrace.functions import aggregate, derive
from formtrace.llm import warc_format
from formtrace.llm.batches import (
    ddl_to_arrow_schema,
    map_partition_rows,
    batch_by_size,
    iter_rows,
)
from formtrace.llm.checkpoints import store
from formtrace.llm.frames import digest, utf8_bytes_expr
from formtrace.llm.warc_format import FileSplit
from formtrace.operators.joins import lookup_join
from formtrace.sources.files import Location

SUFFIX = ".warc.zst"

_RECORD_SCHEMA = """archive string, offset long, length long, record_type string, record_id string,
    refers_to string, url string, headers map<string, string>, payload binary, payload_bytes long,
    payload_digest string, error string"""
# WARC 1.1 profile for a revisit record whose payload duplicates an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# RFC 3986 reserved characters, plus the percent sign used for escaping.
_URL_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DICTIONARY_BYTES = 110 << 10
_SAMPLE_PAGE_BYTES = 32 << 10


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 30,
    section_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` archives at or under ``path``, returning one row per record.

    ``archive``, ``offset`` and ``length`` locate the record's frame. ``payload`` is the stored HTTP
    body, or null for a revisit; ``payload_bytes`` and ``payload_digest`` (hex SHA-1) always
    describe the full body. A record that is corrupt, lacks a mandatory header or has an incorrect
    length or digest yields a row with its location and an ``error``, and reading continues.

    Spark loads archives of up to ``section_bytes`` whole. Larger ones are divided at frame
    boundaries into splits of about that size, which are streamed and decoded in parallel. This
    requires a file system that pyarrow supports.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", f"*{SUFFIX}").load(path)
    small_files = files.filter(f"length <= {section_bytes}").selectExpr(
        "path", "content", "0L AS start"
    )
    large_file_splits = _plan_file_splits(
        files.filter(f"length > {section_bytes}"), section_bytes, max_record_bytes
    )
    schema = ddl_to_arrow_schema(_RECORD_SCHEMA)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, content, *offsets in iter_rows(batches):
            with _open(uri) if content is None else io.BytesIO(content) as stream:
                records = warc_format.read_archive(
                    stream, max_record_bytes, FileSplit(*offsets)
                )
                for batch in batch_by_size(
                    records, lambda r: 1000 + len(r.get("payload") or b"")
                ):
                    yield pa.RecordBatch.from_pylist(
                        [r | {"archive": uri} for r in batch], schema
                    )

    splits = small_files.unionByName(large_file_splits, allowMissingColumns=True)
    return splits.select("path", "content", *FileSplit._fields).mapInArrow(
        read_splits, _RECORD_SCHEMA
    )


def _plan_file_splits(files: DataFrame, size: int, max_record_bytes: int) -> DataFrame:
    """Return one row per file split, repartitioned to distribute the reads across tasks."""

    def list_splits(paths: Iterator[tuple]) -> Iterator[dict]:
        for (uri,) in paths:
            with _open(uri) as stream:
                splits = list(
                    warc_format.iter_file_splits(stream, size, max_record_bytes)
                )
            yield {
                "path": [uri] * len(splits),
                **dict(zip(FileSplit._fields, zip(*splits))),
            }

    ddl = "path string, start long, end long, dictionary_at long"
    # Rows are tiny but expensive to process, so Spark must not size the partitions by bytes.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_partition_rows(files.select("path"), list_splits, ddl).repartition(
        num_partitions, "path", "start"
    )


def _open(uri: str) -> io.BufferedReader:
    escaped_uri = quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    file_system, path = pyarrow.fs.FileSystem.from_uri(escaped_uri)
    return io.BufferedReader(file_system.open_input_file(path), buffer_size=1 << 20)


def page_id_expr(record_id: str) -> str:
    """Return SQL that extracts ``page_id`` from a ``write_warc`` record id (null if absent)."""
    return f"try_cast(regexp_extract({record_id}, '^<urn:page:(-?[0-9]*):', 1) AS LONG)"


def write_warc(
    pages: DataFrame,
    path: str,
    crawled_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 16 << 20,
    dictionary_pages: int = 1000,
) -> None:
    """Write one record per ``page_id, url, html`` row to archives in the new directory ``path``.

    The payload is the UTF-8 encoded html, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id is stored, and the others
    become revisit records that refer to it. Rows tied for that id, such as duplicate rows, are all
    stored; null ids sort lowest. A null url is written as ``about:blank``. The compression
    dictionary is trained on up to ``dictionary_pages`` small pages, and omitted if there are too
    few to train on.
    """
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr("page_id", "url", f"{utf8_bytes_expr('html')} AS payload")
    pages = derive(pages, content=digest("payload"))
    payload_counts = aggregate(
        pages.filter(f"length(payload) >= {min_revisit_bytes}"),
        ["content"],
        n="count(*)",
        original="max(page_id)",
    )
    originals = store(payload_counts.filter("n > 1").drop("n"))
    pages_with_original = derive(
        lookup_join(pages, originals, ["content"], "left"),
        original="nullif(original, page_id)",
    )
    dictionary = _train_dictionary(pages, dictionary_pages, date)
    archives = map_partition_rows(
        pages_with_original.select("page_id", "url", "payload", "original"),
        partial(_build_archives, dictionary=dictionary, date=date, size=archive_bytes),
        "data binary",
    )
    # Write each archive as a single-row text file. The text writer supports any file system and
    # commits the output exactly once, even if task attempts fail.
    archives.selectExpr("CAST(data AS STRING)").write.option(
        "maxRecordsPerFile", 1
    ).text(path)
    output_dir = Location(pages.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).rename(
                output_dir / (name.removesuffix(".txt") + SUFFIX)
            )


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    sha1 = hashlib.sha1(payload).digest()

    def format_record_id(record_page_id: int | None) -> str:
        return f"<urn:page:{'' if record_page_id is None else record_page_id}:{sha1.hex()}>"

    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": warc_format.format_digest_header(sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return warc_format.format_record(
            headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": format_record_id(original_id),
    }
    return warc_format.format_record(headers, _HTTP_HEADER_TEMPLATE % len(payload))


def _train_dictionary(pages: DataFrame, sample_size: int, date: str) -> bytes:
    small_pages = pages.filter(f"length(payload) <= {_SAMPLE_PAGE_BYTES}")
    sample = small_pages.select("page_id", "url", "payload").take(sample_size)
    records = [
        _build_record(page_id, url, bytes(payload), None, date)
        for page_id, url, payload in sample
    ]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_archives(
    pages: Iterator[tuple], dictionary: bytes, date: str, size: int
) -> Iterator[dict]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    header = warc_format.build_dictionary_frame(dictionary) if dictionary else b""
    # The text writer appends a newline to the archive, so wrap it in a skippable frame.
    trailer = warc_format.build_skippable_header(len("\n"))
    frames = (compressor.compress(_build_record(*page, date)) for page in pages)
    for batch in batch_by_size(frames, limit=size):
        yield {"data": [b"".join([header, *batch, trailer])]}
