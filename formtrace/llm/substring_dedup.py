"""Exact substring deduplication: find and remove long passages that repeat in a corpus.

A *window* is any ``min_length`` consecutive bytes of a text. A suffix array of the whole corpus
would not fit on one machine, so it is partitioned such that equal windows are always co-located:

1. A window's *bucket* is the minimum hash of its substrings of a fixed, shorter length (its
   minimizer). It depends only on the window's own bytes, and adjacent windows usually share it.
2. Consecutive windows in one bucket form a *piece*. Initially only piece metadata is shuffled.
   Pieces whose bucket occurs once, which make up most of a corpus, are never extracted.
3. Texts and pieces are deduplicated before the shuffle. A bucket that is still too large for a task
   is split again with longer minimizers, down to single windows if necessary.
4. Each task sorts the suffixes that start at its buckets' windows and finds the maximal repeats in
   their LCP interval tree. Hashes only partition the work; repeats are found by comparing bytes.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtrace import settings
from formtrace.functions import EARLIER, SO_FAR, aggregate, derive, over
from formtrace.llm.batches import (
    BATCH_BYTES,
    ddl_to_arrow_schema,
    map_partition_rows,
    batch_by_size,
)
from formtrace.llm.checkpoints import store, stores_result
from formtrace.llm.extension import extend_repeats
from formtrace.llm.frames import digest, unnest_row, utf8_bytes_expr, nest_row
from formtrace.llm.suffixes import longest_repeat_lengths, find_maximal_repeats
from formtrace.operators.joins import LookupTable

MIN_LENGTH = 200

_TEXT_ID = digest(utf8_bytes_expr())
_HASH_BASE = 0x9E3779B97F4A7C15
# Factor by which the piece width shrinks when an oversized bucket is split again.
_REFINEMENT_FACTOR = 6
# Memory used by one suffix during sorting, measured in ordinary rows.
_ROWS_PER_SUFFIX = 8


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, whole_characters: bool = False
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 ``text`` without those spans.

    A byte is removed if it lies in a ``min_length``-byte window that also occurs elsewhere, in the
    same text or another. Every occurrence is removed, so no tie-breaking is needed, and a duplicate
    row counts like any other copy. Spans are maximal and sorted, given as byte offsets ``start``
    and ``end`` (exclusive). With ``whole_characters`` they are widened so that the remaining bytes
    are valid UTF-8. Null, empty and short texts have no spans; a null text keeps no bytes.
    """
    repeats = _find_document_repeats(docs, min_length, each_group=False)
    spans = aggregate(
        repeats, ["id"], spans="sort_array(collect_set(struct(start, length)))"
    )
    # Spark can only split a skewed key (copies of one text) if no aggregate shares the shuffle.
    joined = nest_row(docs, id=_TEXT_ID).join(store(spans), "id", "left")
    result = _remove_spans(
        F.expr(utf8_bytes_expr("row.text")), F.col("spans"), whole_characters
    )
    return unnest_row(
        joined.select("row", F.inline(F.array(result))), ["removed_spans", "kept_bytes"]
    )


def find_repeat_groups(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return one row ``group_id, length, doc_id, start`` per occurrence of each maximal repeat.

    A group is a substring of at least ``min_length`` bytes together with all its occurrences, such
    that extending it in either direction would lose one of them. Its id is the substring's digest.

    Two kinds of repeats can outnumber the bytes of the corpus, so they are covered by groups but
    not fully enumerated: shifted matches within a run of one short pattern, and repeats whose every
    window also occurs at additional positions. Texts without repeats produce no rows; a duplicated
    input row produces its rows twice.
    """
    merged = store(
        _merge_overlapping_parts(
            _find_document_repeats(docs, min_length, each_group=True)
        )
    )
    keyed = docs.selectExpr(
        "doc_id", f"{_TEXT_ID} AS id", f"{utf8_bytes_expr()} AS data"
    )
    distinct = aggregate(keyed, ["id"], data="first(data)")
    texts = store(distinct.join(merged.select("id").distinct(), "id", "left_semi"))
    occurrences = extend_repeats(merged, texts).join(keyed, "id")
    return occurrences.selectExpr(
        "lower(hex(part)) AS group_id", "length", "doc_id", "start"
    )


def _merge_overlapping_parts(occurrences: DataFrame) -> DataFrame:
    """Merge each repeat's overlapping parts, returning occurrences ``part, length, id, start``."""
    parts = aggregate(occurrences, ["part", "length"], origin="min(struct(id, start))")
    # When a repeat spans several pieces, all its parts occur at the same relative offsets.
    parts = aggregate(
        occurrences.join(store(parts), ["part", "length"]),
        ["part", "length", "origin.id AS home", "origin.start AS offset"],
        pattern="bit_xor(xxhash64(id, start - origin.start))",
    )
    partition_by = ["home", "pattern"]
    order_by = "offset, length"
    parts = derive(
        parts, reach=f"max(offset + length) {over(partition_by, order_by, EARLIER)}"
    )
    parts = derive(
        parts, chain=f"count_if(offset > reach) {over(partition_by, order_by, SO_FAR)}"
    )
    groups = aggregate(
        parts,
        [*partition_by, "chain"],
        part="min_by(part, struct(offset, length))",
        length="max(offset + length) - min(offset)",
    )
    return occurrences.drop("length").join(
        store(groups.select("part", "length")), "part"
    )


def _find_document_repeats(
    docs: DataFrame, min_length: int, each_group: bool
) -> DataFrame:
    if min_length < 1:
        raise ValueError(f"min_length must be at least 1, not {min_length}")
    texts = docs.filter(f"octet_length(text) >= {min_length}").selectExpr(
        f"{_TEXT_ID} AS id", f"{utf8_bytes_expr()} AS data", "1L AS copies"
    )
    return _find_repeats(texts, min_length, min_length - min_length // 4, each_group)


@stores_result
def _find_repeats(
    texts: DataFrame, min_length: int, width: int, each_group: bool
) -> DataFrame:
    """Return the repeats ``id, start, length, part`` in texts with columns ``id, data, copies``.

    Pieces have at most ``width`` windows. With ``each_group`` there is one row per occurrence, and
    ``part`` is the digest of its bytes. Otherwise one row spans all occurrences in a piece.
    """
    pieces = _find_candidate_pieces(texts, min_length, width)
    distinct = store(
        aggregate(
            pieces, ["bucket", "piece AS id"], data="first(data)", copies="sum(copies)"
        )
    )
    bucket_sizes = aggregate(
        distinct,
        ["bucket"],
        n="count(*)",
        windows=f"sum(length(data) - {min_length - 1})",
    )
    max_windows = settings.task_rows(texts.sparkSession) // _ROWS_PER_SUFFIX
    oversized_buckets = store(
        bucket_sizes.filter(f"n > 1 AND windows > {max_windows}").select("bucket")
    )
    if width == 1 or oversized_buckets.isEmpty():
        repeats = _scan(distinct, min_length, each_group)
    else:
        lookup = LookupTable(oversized_buckets, ["bucket"])
        to_split = store(
            lookup.join(distinct, "left_semi").drop("bucket").hint("rebalance")
        )
        repeats = _scan(
            lookup.join(distinct, "left_anti"), min_length, each_group
        ).unionByName(
            _find_repeats(
                to_split, min_length, max(1, width // _REFINEMENT_FACTOR), each_group
            )
        )
    piece_repeats = repeats.withColumnsRenamed({"id": "piece", "start": "offset"})
    joined = pieces.select("id", "start", "piece").join(piece_repeats, "piece")
    return derive(joined, start="start + offset").drop("piece", "offset")


@stores_result
def _find_candidate_pieces(texts: DataFrame, min_length: int, width: int) -> DataFrame:
    """Return the pieces, with their bytes, whose minimizer occurs more than once."""

    def compute_metadata(rows: Iterator[tuple]) -> Iterator[dict]:
        for batch in batch_by_size(
            _split_with_overlap(rows, min_length), lambda chunk: len(chunk[1])
        ):
            ids, chunks, copies, offsets = zip(*batch)
            chunk_idx, start, length, bucket, minimizer_counts = (
                _compute_piece_metadata(chunks, min_length, width)
            )
            yield {
                "id": pa.array(ids).take(chunk_idx),
                "start": start + np.take(offsets, chunk_idx),
                "length": length,
                "bucket": bucket,
                "uses": minimizer_counts * np.take(copies, chunk_idx),
            }

    ddl = "id binary, start int, length int, bucket long, uses long"
    metadata = store(
        map_partition_rows(texts.select("id", "data", "copies"), compute_metadata, ddl)
    )
    shared_buckets = (
        aggregate(metadata, ["bucket"], uses="sum(uses)")
        .filter("uses > 1")
        .select("bucket")
    )
    candidate_spans = aggregate(
        metadata.join(store(shared_buckets), "bucket", "left_semi"),
        ["id"],
        cuts="sort_array(collect_set(struct(start, length, bucket)))",
    )
    distinct = aggregate(texts, ["id"], data="first(data)", copies="sum(copies)")
    to_extract = distinct.join(candidate_spans, "id").selectExpr(
        "id", "data", "copies", "cuts.start", "cuts.length", "cuts.bucket"
    )
    pieces = map_partition_rows(
        to_extract,
        _extract_pieces,
        "id binary, start int, bucket long, copies long, data binary",
    )
    return derive(pieces, piece=digest("data"))


def _split_with_overlap(rows: Iterator[tuple], min_length: int) -> Iterator[tuple]:
    """Split long texts into overlapping chunks so that each window lies in exactly one chunk."""
    for text_id, data, copies in rows:
        for offset in range(0, len(data) - min_length + 1, BATCH_BYTES):
            yield text_id, data[
                offset : offset + BATCH_BYTES + min_length - 1
            ], copies, offset


def _extract_pieces(rows: Iterator[tuple]) -> Iterator[dict]:
    pieces = (
        (text_id, start, bucket, copies, data[start : start + length])
        for text_id, data, copies, *span_columns in rows
        for start, length, bucket in zip(*span_columns)
    )
    for batch in batch_by_size(pieces, lambda piece: len(piece[-1])):
        yield dict(zip(("id", "start", "bucket", "copies", "data"), zip(*batch)))


def _compute_piece_metadata(
    texts: Sequence[bytes], min_length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's text index, start, length, bucket and minimizer occurrence count."""
    hashes = _rolling_hashes(b"".join(texts), min_length - width + 1)
    minimizer_pos = _minimizer_positions(hashes, width)
    ends = np.cumsum([len(text) for text in texts])
    starts = np.r_[0, ends[:-1]]
    pos_changes = np.flatnonzero(minimizer_pos[1:] != minimizer_pos[:-1]) + 1
    hash_changes = pos_changes[
        hashes[minimizer_pos[pos_changes]] != hashes[minimizer_pos[pos_changes - 1]]
    ]
    boundaries = np.unique(np.r_[starts, ends - min_length + 1, hash_changes])
    # A text that repeats a short pattern never changes bucket, so split it every `width` windows.
    long_runs = np.flatnonzero(np.diff(boundaries) > width)
    split_points = [
        np.arange(boundaries[run], boundaries[run + 1], width) for run in long_runs
    ]
    boundaries = np.unique(np.concatenate([boundaries, *split_points]))
    text_idx = np.searchsorted(ends, boundaries[:-1], side="right")
    in_bounds = boundaries[:-1] + min_length <= ends[text_idx]
    text_idx = text_idx[in_bounds]
    first = boundaries[:-1][in_bounds]
    last = boundaries[1:][in_bounds] - 1
    minimizer_counts = (
        1
        + np.searchsorted(pos_changes, last, "right")
        - np.searchsorted(pos_changes, first, "right")
    )
    bucket = hashes[minimizer_pos[first]].view(np.int64)
    return (
        text_idx,
        first - starts[text_idx],
        last - first + min_length,
        bucket,
        minimizer_counts,
    )


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Return the polynomial hash, modulo 2**64, of the ``length`` bytes at each position."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(data), pow(_HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    sums = np.cumulative_sum(
        np.frombuffer(data, np.uint8) * powers, include_initial=True
    )
    return (
        (sums[length:] - sums[:-length])
        * inverse_powers[: len(sums) - length]
        * np.uint64(_HASH_BASE)
    )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding argmin over ``width`` consecutive hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _scan(pieces: DataFrame, min_length: int, each_group: bool) -> DataFrame:
    """Find the repeats within and between distinct pieces, in batches of whole buckets."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        buckets = (
            [_Piece(*row[1:]) for row in group]
            for _, group in groupby(rows, itemgetter(0))
        )
        for bucket_batch in batch_by_size(
            buckets, lambda bucket: len(bucket) * min_length
        ):
            repeats = (_iter_occurrences if each_group else _iter_covered_spans)(
                bucket_batch, min_length
            )
            for output_batch in batched(repeats, BATCH_BYTES):
                yield dict(zip(("id", "start", "length", "part"), zip(*output_batch)))

    ordered = pieces.repartition("bucket").sortWithinPartitions("bucket")
    ddl = "id binary, start int, length int, part binary"
    return map_partition_rows(
        ordered.select("bucket", *_Piece._fields), scan_partition, ddl
    )


class _Piece(NamedTuple):
    id: bytes
    data: bytes
    copies: int

    def may_repeat_itself(self, min_length: int) -> bool:
        """Check if the middle bytes shared by all windows recur, as two equal windows require."""
        middle = self.data[len(self.data) - min_length : min_length]
        return self.data.find(middle) != self.data.rfind(middle)


class _SuffixIndex:
    """The maximal repeats in a batch of buckets, from one suffix array over all their windows."""

    def __init__(self, buckets: list[list[_Piece]], min_length: int):
        self.pieces = [
            piece
            for bucket in buckets
            if len(bucket) > 1 or bucket[0].may_repeat_itself(min_length)
            for piece in bucket
        ]
        texts = [piece.data for piece in self.pieces]
        lengths = np.array([len(text) for text in texts], np.int64)
        ends = np.cumsum(lengths + 1) - 1
        symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int32)
        symbols[ends] = -1 - np.arange(len(ends))
        piece_idx = np.repeat(np.arange(len(texts)), lengths + 1)
        windows = np.flatnonzero(
            ends[piece_idx] - np.arange(len(symbols)) >= min_length
        )
        suffixes = [
            text[pos:] for text in texts for pos in range(len(text) - min_length + 1)
        ]
        suffix_array = windows[sorted(range(len(suffixes)), key=suffixes.__getitem__)]
        starts, self.repeats = find_maximal_repeats(symbols, suffix_array, min_length)
        self.owners = piece_idx[starts]
        self.starts = starts - (ends - lengths)[self.owners]


def _iter_occurrences(buckets: list[list[_Piece]], min_length: int) -> Iterator[tuple]:
    """Yield every occurrence of every maximal repeat. A duplicated piece is itself a repeat."""
    index = _SuffixIndex(buckets, min_length)
    occurrences = list(
        zip(map(index.pieces.__getitem__, index.owners), index.starts.tolist())
    )
    duplicates = {piece.data: piece for piece in chain(*buckets) if piece.copies > 1}

    def iter_group_rows(
        data: bytes, members: list[tuple[_Piece, int]]
    ) -> Iterator[tuple]:
        part = hashlib.sha256(data).digest()[:16]
        return ((piece.id, start, len(data), part) for piece, start in members)

    for length, first, end in index.repeats:
        piece, start = occurrences[first]
        data = piece.data[start : start + length]
        duplicates.pop(data, None)
        yield from iter_group_rows(data, occurrences[first:end])
    for data, piece in duplicates.items():
        yield from iter_group_rows(data, [(piece, 0)])


def _iter_covered_spans(
    buckets: list[list[_Piece]], min_length: int
) -> Iterator[tuple]:
    """Yield the union of each piece's occurrences, a single span since all its windows overlap."""
    index = _SuffixIndex(buckets, min_length)
    longest = longest_repeat_lengths(index.starts, index.repeats)
    piece_idx, starts, lengths = (
        arr[longest > 0] for arr in (index.owners, index.starts, longest)
    )
    span_starts = np.full(len(index.pieces), min_length)
    span_ends = np.zeros(len(index.pieces), np.int64)
    np.minimum.at(span_starts, piece_idx, starts)
    np.maximum.at(span_ends, piece_idx, starts + lengths)
    spans = {
        piece.id: span
        for piece, *span in zip(index.pieces, span_starts.tolist(), span_ends.tolist())
    }
    spans |= {
        piece.id: (0, len(piece.data)) for piece in chain(*buckets) if piece.copies > 1
    }
    return (
        (piece_id, start, end - start, None)
        for piece_id, (start, end) in spans.items()
        if end
    )


def _remove_spans(data: Column, repeat_spans: Column, whole_characters: bool) -> Column:
    ddl = "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
    result_type = pa.struct(ddl_to_arrow_schema(ddl))

    def remove_from_text(text: bytes, repeats: list[dict] | None) -> tuple[list, bytes]:
        spans = _merge_spans(text, repeats or [], whole_characters)
        boundaries = [0, *chain(*spans), len(text)]
        return spans, b"".join(text[start:end] for start, end in batched(boundaries, 2))

    @F.arrow_udf(ddl)
    def remove_spans_udf(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_from_text(text.as_py(), spans.as_py())
                for text, spans in zip(texts, repeats)
            ],
            result_type,
        )

    return remove_spans_udf(data, repeat_spans)


def _merge_spans(
    text: bytes, repeats: list[dict], whole_characters: bool
) -> list[tuple[int, int]]:
    def splits_character(offset: int) -> bool:
        return (
            whole_characters and 0 < offset < len(text) and text[offset] & 0xC0 == 0x80
        )

    spans = []
    for repeat in repeats:
        start = repeat["start"]
        end = repeat["start"] + repeat["length"]
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans
