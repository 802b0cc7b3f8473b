"""Split a corpus into shards that are balanced by bytes, tokens and row count simultaneously.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for vector
bin packing", 2011): groups are processed in descending size order, and each goes to the shard whose
residual capacity has the highest dot product with the group's demand. Identical texts form a group.

Groups are hash-partitioned into batches that fit in a task, and each batch fills its proportional
share of the shards. Groups too heavy for such a share are assigned first, recursively, and the
batches then fill the remaining capacity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, double
from formtrace.llm.batches import ddl_to_arrow_schema
from formtrace.llm.checkpoints import store
from formtrace.llm.frames import digest, unnest_row, utf8_bytes_expr, nest_row
from formtrace.operators.joins import lookup_join
from formtrace.operators.ranks import with_rank

_MEASURES = ("bytes", "tokens", "n_rows")
_SUM_EXPRS = {name: f"sum({name})" for name in _MEASURES}
_ASSIGNMENT_SCHEMA = "unit binary, bytes long, tokens long, n_rows long, shard int"
# A group is heavy if it exceeds this fraction of its batch's capacity in one shard.
_HEAVY_GROUP_FRACTION = 1 / 4


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    keep_text: bool = True,
    batch_groups: int = 50_000,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (a contiguous 0-based index in the shard).

    ``docs`` has ``doc_id``, ``text`` and ``n_tokens``. The size is the text's UTF-8 length plus 1
    for a separator. Null texts count as empty and null token counts as 0. Identical texts, and thus
    duplicate rows, share a shard. The exception is a text with more copies than there are shards
    and more total bytes than one shard holds: its copies are assigned individually. Bytes take
    precedence when the three measures conflict. Ties are broken by text digest, and slots are
    ordered by id. If ``keep_text`` is false, ``text`` is dropped and never shuffled.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    rows = nest_row(
        docs,
        doc_id="doc_id",
        unit=digest(utf8_bytes_expr()),
        bytes=f"length({utf8_bytes_expr()}) + 1L",
        tokens="greatest(n_tokens, 0L)",
        n_rows="1L",
        number="monotonically_increasing_id()",
    )
    rows = store(
        rows if keep_text else rows.withColumn("row", rows["row"].dropFields("text"))
    )
    bytes_per_shard = _compute_totals(rows)[0] / shards
    groups = aggregate(rows, ["unit"], **_SUM_EXPRS)
    oversized = groups.filter(
        f"bytes > {double(bytes_per_shard)} AND n_rows > {shards}"
    )
    to_split = store(oversized.selectExpr("unit", "true AS apart"))
    flagged = lookup_join(rows, to_split, ["unit"], "left")
    rows = derive(
        flagged, unit="IF(apart, CAST(CAST(number AS STRING) AS BINARY), unit)"
    )

    # Each level of recursion must leave fewer heavy groups than it received.
    batch_groups = max(
        batch_groups, round(4 * len(_MEASURES) * shards / _HEAVY_GROUP_FRACTION)
    )
    assignments = _assign_groups_to_shards(
        store(aggregate(rows, ["unit"], **_SUM_EXPRS)), shards, batch_groups
    )
    assigned = store(rows.join(assignments.select("unit", "shard"), "unit"))
    ranked = with_rank(assigned, ["shard"], ["doc_id", "unit", "number"])
    return unnest_row(
        derive(ranked, size="bytes", slot="rank"), ["size", "shard", "slot"]
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_totals(df: DataFrame) -> np.ndarray:
    return np.array(
        [total or 0 for total in aggregate(df, [], **_SUM_EXPRS).first()], float
    )


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, batch_groups: int
) -> DataFrame:
    """Add a ``shard`` column to ``groups``, which must already be materialized."""
    totals = _compute_totals(groups)
    num_batches = groups.count() // batch_groups + 1
    loads = np.zeros((shards, len(_MEASURES)))
    heavy_groups = None
    if num_batches > 1:
        limits = _HEAVY_GROUP_FRACTION * totals / (num_batches * shards)
        is_heavy = " OR ".join(
            f"{name} > {double(limit)}" for name, limit in zip(_MEASURES, limits)
        )
        heavy_groups = _assign_groups_to_shards(
            store(groups.filter(is_heavy)), shards, batch_groups
        )
        groups = groups.filter(f"NOT ({is_heavy})")
        for shard, *load in aggregate(heavy_groups, ["shard"], **_SUM_EXPRS).collect():
            loads[shard] = load
    residual = np.maximum(totals / shards - loads, 0)
    shares = residual / np.maximum(residual.sum(axis=0), 1)
    schema = ddl_to_arrow_schema(_ASSIGNMENT_SCHEMA)

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("unit")
        demands = np.column_stack([batch[name].to_numpy() for name in _MEASURES])
        # Rotate the shard order per batch so that ties do not always favor the same shard.
        offset = batch["batch"][0].as_py()
        bins = dot_product_fit(
            demands, np.roll(shares, -offset, axis=0) * demands.sum(axis=0)
        )
        input_columns = batch.select(["unit", *_MEASURES]).columns
        return pa.table(
            [*input_columns, ((bins + offset) % shards).astype(np.int32)], schema=schema
        )

    batches = derive(groups, batch=f"pmod(xxhash64(unit), {num_batches})").groupBy(
        "batch"
    )
    light_groups = batches.applyInArrow(pack_batch, _ASSIGNMENT_SCHEMA)
    return store(
        light_groups if heavy_groups is None else light_groups.unionByName(heavy_groups)
    )


def dot_product_fit(demands: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Return the bin index of each item, given one row of measures per item and per bin.

    Each measure is normalized by its total residual capacity across bins, and each bin's residual
    is scaled to unit length. Otherwise a bin with many free rows would be preferred for items that
    exhaust its remaining bytes. Only bins that fit an item's first measure are considered; if there
    are none, the item goes to the bin where that measure overflows least.
    """
    residual = capacities.astype(float)
    assignments = np.empty(len(demands), np.int64)
    for item in np.argsort(-demands[:, 0], stable=True):
        demand = demands[item]
        available = np.maximum(residual, 1e-9)
        total_available = available.sum(axis=0)
        available /= total_available
        alignment = (
            available
            @ (demand / total_available)
            / np.sqrt(np.vecdot(available, available))
        )
        slack = residual[:, 0] - demand[0]
        assignments[item] = best_bin = np.where(slack >= 0, alignment, slack).argmax()
        residual[best_bin] -= demand
        if slack[best_bin] < 0:
            # Deduct this bin's overflow proportionally from the other bins' residual capacity.
            residual[best_bin, 0] = 0
            residual[:, 0] *= 1 + slack[best_bin] / max(
                residual[:, 0].sum(), -slack[best_bin]
            )
    return assignments
