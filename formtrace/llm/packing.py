"""Pack documents into training sequences of several allowed lengths.

Best-fit decreasing never splits a document that fits in a sequence (Ding et al., "Fewer truncations
improve language modeling", 2024). With variable-sized bins, it also chooses which size to open and
finally resizes each bin to the cheapest size that fits its contents (Friesen and Langston, 1986).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive, join_null_safe
from formtrace.llm.batches import ddl_to_arrow_schema
from formtrace.llm.checkpoints import store
from formtrace.operators.ranks import with_rank

_PLACEMENT_SCHEMA = """doc_id long, token_start long, n_tokens long,
    sequence_id long, sequence_offset int, capacity int"""
_PIECE_IDS_EXPR = "slice(ids, int(token_start) + 1, int(n_tokens))"


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 64,
    attention_break_even: float = 65_536,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in token equivalents.

    The cost is the token count plus a fixed ``overhead`` and a quadratic attention term, which
    equals the token count at length ``attention_break_even``.
    """
    return {
        length: overhead + length + length**2 / attention_break_even
        for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    batch_pieces: int = 50_000,
) -> DataFrame:
    """Assign all ``n_tokens`` of each document to sequences whose lengths are keys of ``costs``.

    Returns one row per piece: its source (``doc_id``, ``token_start``, ``n_tokens``) and its
    placement (``sequence_id``, ``sequence_offset``, ``capacity``). A document is split only if it
    exceeds the maximum sequence length. A zero or null token count yields a row with 0 tokens and
    a null placement. Duplicate rows are packed separately. Ties between pieces are broken by id,
    and ties between bins by creation order.

    Pieces are ranked by length and distributed round-robin into batches of at most
    ``batch_pieces``, so every batch reflects the corpus's length distribution. Each batch is
    packed independently.
    """
    costs = dict(costs or training_costs())
    if min(costs) < 1:
        raise ValueError(f"Sequence lengths must be positive, not {min(costs)}")
    max_length = max(costs)
    lengths = docs.selectExpr("CAST(doc_id AS LONG)", "greatest(n_tokens, 0L) AS total")
    # `number` only breaks ties between duplicate rows, so any number can be ranked in parallel.
    lengths = store(derive(lengths, number="monotonically_increasing_id()"))
    starts = derive(
        lengths,
        token_start=f"explode(sequence(0, greatest(total - 1, 0), {max_length}))",
    )
    pieces = derive(starts, n_tokens=f"least(total - token_start, {max_length})").drop(
        "total"
    )
    non_empty = pieces.filter("n_tokens > 0")
    empty = pieces.filter("n_tokens = 0").drop("number")
    num_batches = non_empty.count() // batch_pieces + 1
    with_sort_key = derive(non_empty, shortfall=f"{max_length} - n_tokens")
    ranked = with_rank(
        with_sort_key, [], ["shortfall", "doc_id", "token_start", "number"]
    )
    schema = ddl_to_arrow_schema(_PLACEMENT_SCHEMA)

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("rank")
        bin_ids, offsets, capacities = best_fit_decreasing(
            batch["n_tokens"].to_pylist(), costs
        )
        sequence_ids = np.array(bin_ids) * num_batches + batch["batch"].to_numpy()
        source_columns = (batch[name] for name in ("doc_id", "token_start", "n_tokens"))
        return pa.table(
            [
                *source_columns,
                sequence_ids,
                offsets,
                [capacities[bin_id] for bin_id in bin_ids],
            ],
            schema=schema,
        )

    batches = derive(ranked, batch=f"rank % {num_batches}").groupBy("batch")
    return batches.applyInArrow(pack_batch, _PLACEMENT_SCHEMA).unionByName(
        empty, allowMissingColumns=True
    )


def pack_tokens(
    encoded: DataFrame, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Run ``pack_sequences`` on ``doc_id, ids`` rows and attach each piece's token ``ids``.

    Every row keeps its own tokens, even if its ``doc_id`` is null or not unique.
    """
    docs = store(
        encoded.selectExpr(
            "CAST(doc_id AS LONG)",
            "ids",
            "size(ids) AS n_tokens",
            "monotonically_increasing_id() AS number",
        )
    )
    # Use the rank as a unique surrogate key that breaks ties in the same order as doc_id.
    ranks = with_rank(docs.drop("ids"), [], ["doc_id", "number"])
    placements = pack_sequences(ranks.selectExpr("rank AS doc_id", "n_tokens"), costs)
    keyed_placements = placements.withColumnRenamed("doc_id", "rank").join(
        ranks.select("rank", "number"), "rank"
    )
    # Force a shuffle join: tokens compress too well to judge a broadcast by their stored size.
    pieces = (
        store(keyed_placements)
        .hint("shuffle_hash")
        .join(docs.drop("n_tokens"), "number")
    )
    return derive(pieces, ids=_PIECE_IDS_EXPR).select(*placements.columns, "ids")


def materialize_sequences(
    placements: DataFrame, encoded: DataFrame, pad_id: int
) -> DataFrame:
    """Build padded sequences from a packing plan and a DataFrame of ``doc_id, ids``.

    Each row has ``sequence_id``, ``input_ids`` padded to capacity, and the ``doc_ids`` and
    ``piece_lengths`` needed to mask attention across pieces. Tokens are joined on ``doc_id``, so
    the job fails if one id (including null) maps to different token arrays.
    """
    validated_ids_expr = "IF(min(ids) = max(ids), min(ids), raise_error('Different texts have the same doc_id'))"
    pieces = join_null_safe(
        placements.filter("n_tokens > 0"),
        aggregate(encoded, ["doc_id"], ids=validated_ids_expr),
        ["doc_id"],
        "inner",
    )
    return concat_packed_pieces(derive(pieces, ids=_PIECE_IDS_EXPR), pad_id)


def concat_packed_pieces(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Concatenate ``pack_tokens`` output into sequences in the ``materialize_sequences`` format."""
    sequences = aggregate(
        pieces.filter("n_tokens > 0"),
        ["sequence_id", "capacity"],
        parts="sort_array(collect_list(struct(sequence_offset, doc_id, n_tokens, ids)))",
        padding=f"array_repeat({pad_id}, int(capacity - sum(n_tokens)))",
    )
    return sequences.selectExpr(
        "sequence_id",
        "concat(flatten(parts.ids), padding) AS input_ids",
        "parts.doc_id AS doc_ids",
        "parts.n_tokens AS piece_lengths",
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items sorted by descending size; return their bins and offsets, and the bin capacities.

    Each item goes in the bin where it leaves the least free space. If it fits in none, a new bin
    is opened at the size with the lowest cost per token, counting at most the tokens left to pack.
    """
    bin_ids, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    capacities, remaining_tokens = sorted(costs), sum(sizes)

    def get_feasible_capacities(n_tokens: int) -> list[int]:
        return capacities[bisect_left(capacities, n_tokens) :]

    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (costs[n] / min(n, remaining_tokens), n)
                for n in get_feasible_capacities(size)
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        [min(get_feasible_capacities(load), key=costs.get) for load in loads],
    )
