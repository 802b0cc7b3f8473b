"""Connected regions of high-force grid cells on a design's force map.

Connected components are first labelled within tiles of bounded size. Components that touch across
tile borders form a much smaller graph, usually an empty one, and are merged by label propagation.
"""

from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate, derive, double, stack
from formtrace.operators.groups import pack, unpack
from formtrace.operators.joins import lookup_join
from formtrace.sources.scratch import materialize

_SQUARE_KEY = ["design_id", "grid_x", "grid_y"]
_REGION_KEY = ["design_id", "region"]
_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=2) if offset != (0, 0)
]


def find_hotspot_regions(
    cells: DataFrame, force_ratio: float = 1.1, tile_bits: int = 8
) -> DataFrame:
    """Return each grid cell above ``force_ratio`` times its design's mean force, with its region.

    Cells are connected if they share a side or a corner (8-connectivity). A region is identified by
    its smallest ``(grid_x, grid_y)``.
    """
    cells = materialize(cells)
    design_means = aggregate(
        cells, ["design_id"], usual="sum(mean_force * samples) / sum(samples)"
    )
    with_means = lookup_join(cells, materialize(design_means), ["design_id"])
    hotspot_cells = with_means.where(f"mean_force > {double(force_ratio)} * usual")
    labelled = materialize(_label_within_tiles(hotspot_cells, tile_bits))
    edges = materialize(_find_cross_tile_edges(labelled, tile_bits))
    if not edges.isEmpty():
        relabelled = lookup_join(
            labelled, _propagate_min_labels(edges), _REGION_KEY, "left"
        )
        labelled = derive(relabelled, region="coalesce(label, region)")
    region_stats = aggregate(
        labelled,
        _REGION_KEY,
        region_squares="count(*)",
        region_peak_force="max(peak_force)",
    )
    return lookup_join(labelled, materialize(region_stats), _REGION_KEY).select(
        *_SQUARE_KEY, "region.*", "region_squares", "region_peak_force"
    )


def _label_within_tiles(cells: DataFrame, tile_bits: int) -> DataFrame:
    tiled = derive(
        cells,
        **{f"tile_{axis}": f"shiftright(grid_{axis}, {tile_bits})" for axis in "xy"},
    )
    columns = ["grid_x", "grid_y", "peak_force"]
    tiles = pack(tiled, ["design_id", "tile_x", "tile_y"], columns)
    tiles = tiles.withColumn(
        "seed", F.pandas_udf(_flood_fill_tiles, "ARRAY<INT>")("grid_x", "grid_y")
    )
    labelled = derive(
        tiles,
        region="transform(seed, i -> struct(grid_x[i] AS region_x, grid_y[i] AS region_y))",
    )
    return unpack(labelled, ["design_id"], [*columns, "region"])


def _flood_fill_tiles(grid_x: pd.Series, grid_y: pd.Series) -> pd.Series:
    """For each cell in a tile, return the index of the first cell in its connected component."""

    def flood_fill(cells: list[tuple[int, int]]) -> list[int]:
        unvisited, seeds = set(cells), {}
        for seed, start in enumerate(cells):
            pending = [start]
            while pending:
                if (cell := pending.pop()) in unvisited:
                    unvisited.remove(cell)
                    seeds[cell] = seed
                    pending += [
                        (cell[0] + dx, cell[1] + dy) for dx, dy in _NEIGHBOUR_OFFSETS
                    ]
        return [seeds[cell] for cell in cells]

    return pd.Series(
        [flood_fill(list(zip(x.tolist(), y.tolist()))) for x, y in zip(grid_x, grid_y)]
    )


def _find_cross_tile_edges(labelled: DataFrame, tile_bits: int) -> DataFrame:
    """Return ``design_id, region, other`` edges between adjacent regions, in both directions."""
    tile_size = 2**tile_bits
    border = labelled.where(
        " OR ".join(
            f"pmod(grid_{axis}, {tile_size}) IN (0, {tile_size - 1})" for axis in "xy"
        )
    )
    neighbour_exprs = (
        {"grid_x": f"try_add(grid_x, {dx})", "grid_y": f"try_add(grid_y, {dy})"}
        for dx, dy in _NEIGHBOUR_OFFSETS
    )
    neighbours = stack(border, ["design_id", "region AS other"], neighbour_exprs)
    return (
        border.join(neighbours, _SQUARE_KEY)
        .where("region != other")
        .select(*_REGION_KEY, "other")
        .distinct()
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return each region in ``edges`` with the smallest region in its component as ``label``.

    In each iteration, a region takes the minimum label of its neighbours and of the region its
    current label points to. The latter (pointer jumping) halves long chains on every iteration.
    """
    labels = materialize(
        aggregate(edges, _REGION_KEY, label="least(region, min(other))")
    )
    while True:
        all_edges = edges.unionByName(labels.selectExpr(*_REGION_KEY, "label AS other"))
        neighbour_labels = labels.selectExpr(
            "design_id", "region AS other", "label AS offer"
        )
        candidates = lookup_join(all_edges, neighbour_labels, ["design_id", "other"])
        min_labels = aggregate(candidates, _REGION_KEY, best="min(offer)")
        updated = materialize(labels.join(min_labels, _REGION_KEY))
        if updated.where("best < label").isEmpty():
            return labels
        labels = updated.selectExpr(*_REGION_KEY, "best AS label")
