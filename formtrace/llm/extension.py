"""Extend repeats left and right for as long as all of their occurrences match.

The longest common prefix of a set of strings equals that of its lexicographic min and max. Each
task therefore shuffles only two contexts per side, however many occurrences a repeat has.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive
from formtrace.llm.batches import map_partition_rows, batch_by_size
from formtrace.llm.checkpoints import store, stores_result

# Bytes of context compared on each side in the first iteration, and the growth per iteration.
_INITIAL_CONTEXT_BYTES = 16
_CONTEXT_GROWTH_FACTOR = 16


@stores_result
def extend_repeats(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each occurrence (``part, length, id, start``) to the maximal repeat containing it.

    ``texts`` holds the binary ``data`` for each distinct ``id``. Both inputs must be checkpointed.
    In the result, ``part`` is the repeat's digest, so parts that extend to the same repeat merge.
    """
    converged_dfs = []
    context_bytes = _INITIAL_CONTEXT_BYTES
    while True:
        extended = occurrences.join(
            store(_shared_context_lengths(occurrences, texts, context_bytes)), "part"
        )
        extended = store(
            derive(extended, start="start - before", length="before + length + after")
        )
        needs_more_context = f"greatest(before, after) = {context_bytes}"
        converged_dfs.append(
            extended.filter(f"NOT {needs_more_context}").drop("before", "after")
        )
        occurrences = extended.filter(needs_more_context).drop("before", "after")
        context_bytes = context_bytes * _CONTEXT_GROWTH_FACTOR
        if occurrences.isEmpty():
            return _merge_identical_parts(
                reduce(DataFrame.unionByName, converged_dfs), texts
            )


def _apply_per_part_and_text(
    occurrences: DataFrame,
    texts: DataFrame,
    func: Callable[[bytes, list[int], int], Sequence[bytes]],
    *columns: str,
) -> DataFrame:
    """Apply ``func(data, starts, length)`` per part and text; return ``part`` and ``columns``."""
    output_columns = ("part", *columns)

    def process_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        results = (
            (part, *func(data, [start for *_, start in group], length))
            for data, *occurrence_arrays in rows
            for (part, length), group in groupby(
                zip(*occurrence_arrays), itemgetter(0, 1)
            )
        )
        for batch in batch_by_size(results, lambda result: sum(map(len, result))):
            yield dict(zip(output_columns, zip(*batch)))

    sorted_occurrences_expr = "sort_array(collect_list(struct(part, length, start)))"
    joined = texts.join(
        aggregate(occurrences, ["id"], places=sorted_occurrences_expr), "id"
    )
    inputs = joined.select("data", "places.part", "places.length", "places.start")
    return map_partition_rows(
        inputs,
        process_partition,
        ", ".join(f"{name} binary" for name in output_columns),
    )


def _shared_context_lengths(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Count the bytes ``before`` and ``after`` each part that all of its occurrences share."""

    def get_min_max_contexts(
        data: bytes, starts: list[int], length: int
    ) -> list[bytes]:
        def get_left_context(start: int) -> bytes:
            return data[max(start - context_bytes, 0) : start][::-1]

        def get_right_context(start: int) -> bytes:
            return data[start + length : start + length + context_bytes]

        return [
            agg(map(get_context, starts))
            for get_context in (get_left_context, get_right_context)
            for agg in (min, max)
        ]

    columns = "least_behind", "greatest_behind", "least_ahead", "greatest_ahead"
    return aggregate(
        _apply_per_part_and_text(occurrences, texts, get_min_max_contexts, *columns),
        ["part"],
        before=_common_prefix_length_expr("min(least_behind)", "max(greatest_behind)"),
        after=_common_prefix_length_expr("min(least_ahead)", "max(greatest_ahead)"),
    )


def _common_prefix_length_expr(left: str, right: str) -> str:
    """Build SQL that binary-searches for the byte length of two values' common prefix."""
    candidate_length = "n + shiftleft(1, bit)"
    prefixes_match = f"substr({left}, 1, {candidate_length}) = substr({right}, 1, {candidate_length})"
    step = f"IF({candidate_length} <= length({left}) AND {prefixes_match}, {candidate_length}, n)"
    return f"aggregate(sequence(30, 0), 0, (n, bit) -> {step})"


def _merge_identical_parts(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    def hash_repeat(data: bytes, starts: list[int], length: int) -> list[bytes]:
        return [hashlib.sha256(data[starts[0] : starts[0] + length]).digest()[:16]]

    first_occurrences = aggregate(
        occurrences, ["part"], first="min(struct(id, start, length))"
    )
    digests = store(
        _apply_per_part_and_text(
            first_occurrences.select("part", "first.*"), texts, hash_repeat, "name"
        )
    )
    rekeyed = occurrences.join(digests, "part").selectExpr(
        "name AS part", "length", "id", "start"
    )
    return rekeyed.distinct()
