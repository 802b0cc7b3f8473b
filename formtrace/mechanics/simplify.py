"""Ramer-Douglas-Peucker simplification of recorded tool paths.

The pieces of a path on either side of a retained point can be simplified independently. A piece
that is too large for one task is split in distributed passes until every piece fits in memory.

On a path with many identical laps, each split removes only one lap, always at an end. Each pass
therefore speculatively proposes a series of splits from the piece's head and tail chunks alone. The
middle chunks then validate all proposals in parallel, pruning checks by bounding box. Splits are
accepted up to the first violation, and that split is corrected. Every pass thus makes at least one
split, and the result is exact.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace import settings
from formtrace.functions import EARLIER, aggregate, derive, over
from formtrace.functions.geometry import segment_distances
from formtrace.operators.groups import concat_with_offsets, pack, split_by_size, unpack
from formtrace.operators.joins import lookup_join
from formtrace.operators.series import with_chunk
from formtrace.schema import AXES, ROBOT_KEY
from formtrace.sources.scratch import materialize

_PIECE_KEY = [*ROBOT_KEY, "piece"]
_CHUNK_KEY = [*ROBOT_KEY, "chunk"]
_SAMPLE_COLUMNS = ["ts", *AXES]
# A pass proposes up to _BOLDNESS times the previous pass's accepted splits, capped at _MOST_GUESSES.
_BOLDNESS, _MOST_GUESSES = 16, 1024


def simplify_paths(positions: DataFrame, tolerance_mm: float = 2.0) -> DataFrame:
    """Return the position samples needed to approximate each robot's path within the tolerance."""

    @F.pandas_udf("ARRAY<BOOLEAN>")
    def compute_keep_mask(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        _, offsets, lengths = concat_with_offsets(x)
        points = np.stack([np.concatenate(axis.to_list()) for axis in (x, y, z)])
        keep_mask = _simplify_in_memory(
            points, offsets, offsets + lengths - 1, tolerance_mm
        )
        return pd.Series(np.split(keep_mask, offsets[1:]))

    small_paths, oversized_paths = split_by_size(positions, ROBOT_KEY)
    rows = derive(small_paths, piece="0L")
    if oversized_paths is not None:
        rows = rows.unionByName(
            _split_oversized_pieces(with_chunk(oversized_paths), tolerance_mm)
        )
    pieces = pack(rows, _PIECE_KEY, _SAMPLE_COLUMNS).withColumn(
        "kept", compute_keep_mask(*AXES)
    )
    simplified = (
        unpack(pieces, ROBOT_KEY, [*_SAMPLE_COLUMNS, "kept"]).where("kept").drop("kept")
    )
    # Deduplicate split points, which end one piece and also start the next.
    return simplified if oversized_paths is None else simplified.distinct()


def _split_oversized_pieces(rows: DataFrame, tolerance_mm: float) -> DataFrame:
    """Assign samples to a ``piece``, keeping only the endpoints of pieces within tolerance.

    Iterations rewrite only the state, never the samples. The state has one row per piece and time
    chunk that it overlaps. A piece spans the timestamps from ``piece`` to ``last``.
    """
    blocks = materialize(pack(rows, _CHUNK_KEY, _SAMPLE_COLUMNS))
    spans = blocks.selectExpr(
        *_CHUNK_KEY,
        "size(ts) AS n",
        f"min(ts[0]) {over(ROBOT_KEY)} AS piece",
        f"max(element_at(ts, -1)) {over(ROBOT_KEY)} AS last",
        f"{_BOLDNESS} AS guesses",
        "false AS straight",
    )
    while (
        not (spans := materialize(_flag_middle_chunks(spans)))
        .where("is_open")
        .isEmpty()
    ):
        spans = _cut_once(blocks, spans, tolerance_mm)
    piece_samples = lookup_join(rows, spans, _CHUNK_KEY).where(
        "IF(straight, ts IN (piece, last), ts BETWEEN piece AND last)"
    )
    return piece_samples.select(*ROBOT_KEY, *_SAMPLE_COLUMNS, "piece")


def _flag_middle_chunks(spans: DataFrame) -> DataFrame:
    """Flag the chunks that do not fit in one task together with their piece's head and tail."""
    half_limit = settings.task_rows(spans.sparkSession) / 2
    before, after = (
        f"sum(n) {over(_PIECE_KEY, order, EARLIER)}"
        for order in ("chunk", "chunk DESC")
    )
    flagged = derive(
        spans,
        is_middle=f"({before} >= {half_limit} AND {after} >= {half_limit}) IS TRUE",
    )
    flagged = derive(flagged, gap=f"min(IF(is_middle, chunk, NULL)) {over(_PIECE_KEY)}")
    return derive(flagged, is_open="NOT straight AND gap IS NOT NULL")


def _cut_once(blocks: DataFrame, spans: DataFrame, tolerance_mm: float) -> DataFrame:
    """Run one pass that proposes, validates and applies splits for each open piece."""
    samples = lookup_join(blocks, spans.where("is_open"), _CHUNK_KEY)

    def propose_piece_splits(end_chunks: pd.DataFrame) -> pd.DataFrame:
        end_chunks = end_chunks.sort_values("chunk")
        ts, *axes = (
            np.concatenate(end_chunks[name].to_list()) for name in _SAMPLE_COLUMNS
        )
        span = end_chunks.iloc[0]
        after_gap = np.repeat(
            end_chunks.chunk > end_chunks.gap, end_chunks.n
        ).to_numpy()
        in_piece = (ts >= span.piece) & (ts <= span["last"])
        points = np.stack(axes)[:, in_piece]
        gap = (~after_gap[in_piece]).sum()
        splits, claims = _propose_splits(points, gap, span.guesses, tolerance_mm)
        return end_chunks[_PIECE_KEY][:1].assign(
            cuts=[ts[in_piece][splits]], claims=[claims.ravel()]
        )

    @F.pandas_udf("step INT, nearness DOUBLE, at INT")
    def find_violations(
        x: pd.Series, y: pd.Series, z: pd.Series, claims: pd.Series
    ) -> pd.DataFrame:
        violations = map(_find_first_violation, map(np.stack, zip(x, y, z)), claims)
        return pd.DataFrame(violations, columns=["step", "nearness", "at"])

    key_schema = ", ".join(f"{name} BIGINT" for name in _PIECE_KEY)
    end_chunks = samples.where("NOT is_middle").groupBy(*_PIECE_KEY)
    proposals = end_chunks.applyInPandas(
        propose_piece_splits, f"{key_schema}, cuts ARRAY<BIGINT>, claims ARRAY<DOUBLE>"
    )
    proposals = materialize(proposals)
    middle_chunks = lookup_join(
        samples.where("is_middle"), proposals.drop("cuts"), _PIECE_KEY
    )
    checked = middle_chunks.withColumn("found", find_violations(*AXES, "claims"))
    first_violation = "min(struct(found.step, found.nearness, ts[found.at] AS ts))"
    accepted_splits = proposals.join(
        aggregate(checked, _PIECE_KEY, first=first_violation), _PIECE_KEY
    ).selectExpr(
        *_PIECE_KEY,
        "first.nearness IS NULL AND size(cuts) < first.step AS ends_straight",
        """IF(first.nearness IS NULL, cuts, array_append(slice(cuts, 1, first.step), first.ts))
           AS cuts""",
    )
    with_bounds = derive(
        lookup_join(spans, materialize(accepted_splits), _PIECE_KEY, "left"),
        bounds="array_sort(concat(array(piece, last), coalesce(cuts, array())))",
    )
    overlapping_parts = f"""filter(
        zip_with(bounds, slice(bounds, 2, size(bounds)), (a, b) -> struct(a AS a, b AS b)),
        part -> part.b >= chunk AND part.a < chunk + {settings.chunk_ms(blocks.sparkSession)})"""
    return derive(with_bounds, part=f"explode({overlapping_parts})").selectExpr(
        *_CHUNK_KEY,
        "n",
        "part.a AS piece",
        "part.b AS last",
        f"least({_BOLDNESS} * greatest(size(cuts), 1), {_MOST_GUESSES}) AS guesses",
        "straight OR (ends_straight AND part.a < gap AND part.b > gap) IS TRUE AS straight",
    )


def _propose_splits(
    points: np.ndarray, gap: int, max_splits: int, tolerance: float
) -> tuple[list[int], np.ndarray]:
    """Propose splits that narrow in on the middle chunks, using only the head and tail points.

    The omitted middle points belong just before index ``gap``. Each split comes with a claim to
    validate: the segment's endpoints and an upper bound on any omitted point's distance from it.
    A final claim without a split asserts that the remainder is within tolerance.
    """
    first = 0
    last = points.shape[1] - 1
    splits = []
    claims = []
    while len(splits) < max_splits:
        endpoints = points[:, [first]], points[:, [last]]
        distances = np.fmax(segment_distances(points[:, first:last], *endpoints), 0)
        split = first + distances.argmax()
        max_distance = distances.max()
        if max_distance <= tolerance:
            claims.append(np.append(endpoints, tolerance))
            break
        # Ties go to the earliest point, so tighten the bound if omitted points precede the split.
        claims.append(
            np.append(
                endpoints,
                max_distance if split < gap else np.nextafter(max_distance, 0),
            )
        )
        splits.append(split)
        first, last = (split, last) if split < gap else (first, split)
    return splits, np.array(claims)


def _find_first_violation(
    points: np.ndarray, claims: np.ndarray
) -> tuple[int, float | None, int]:
    """Find the first claim whose distance bound is exceeded by a point in the chunk.

    Return the claim's index with the farthest point's negated distance and index, or
    ``(number of claims, None, 0)`` if every bound holds.
    """
    claims = claims.reshape(-1, 7)
    starts = claims.T[:3, :, None]
    ends = claims.T[3:6, :, None]
    limits = claims[:, 6]
    corners = np.array([*product(*zip(points.min(axis=1), points.max(axis=1)))]).T
    # Distance to a segment is greatest at a bounding box corner. The margin covers rounding error.
    margin = 1e-9 * max(np.abs(corners).max(), np.abs(claims[:, :6]).max())
    upper_bounds = (
        segment_distances(corners[:, None], starts, ends).max(axis=1) + margin
    )
    for step in np.flatnonzero(~(upper_bounds <= limits)):
        distances = np.fmax(
            segment_distances(points, starts[:, step], ends[:, step]), 0
        )
        if distances.max() > limits[step]:
            return step, -distances.max(), distances.argmax()
    return len(claims), None, 0


def _simplify_in_memory(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep. Each pass is vectorized over all paths' open pieces."""
    keep_mask = np.zeros(points.shape[1], dtype=bool)
    keep_mask[starts] = keep_mask[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts, ends = starts[has_interior], ends[has_interior]
        sizes = ends - starts - 1
        offsets = np.cumsum(sizes) - sizes
        interior = np.arange(sizes.sum()) + (starts + 1 - offsets).repeat(sizes)
        endpoints = (
            points.take(indices, axis=1).repeat(sizes, axis=1)
            for indices in (starts, ends)
        )
        distances = segment_distances(points.take(interior, axis=1), *endpoints)
        max_distances = np.fmax.reduceat(distances, offsets)
        candidates = np.where(
            distances == max_distances.repeat(sizes), interior, len(keep_mask)
        )
        splits = np.minimum.reduceat(candidates, offsets)
        needs_split = max_distances > tolerance
        keep_mask[splits[needs_split]] = True
        starts, ends = np.append(starts[needs_split], splits[needs_split]), np.append(
            splits[needs_split], ends[needs_split]
        )
    return keep_mask
