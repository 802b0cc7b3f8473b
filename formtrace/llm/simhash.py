"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are compared tile by tile using exact Hamming distance (XOR and popcount). All
fingerprints in a tile have the same popcount. The difference in popcounts is a lower bound on the
distance, so tile pairs whose popcounts differ by more than the radius are skipped.

That alone would still be quadratic, so the fingerprints are first hashed into LSH buckets (the
``shelf`` column) of bounded expected size, once for each of a few bit masks. Any two fingerprints
within the radius agree under some mask and therefore share a bucket. Tiles are compared only within
their bucket, with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count, repeat
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from formtrace.functions import aggregate, derive
from formtrace.llm.batches import ddl_to_arrow_schema, apply_text_udf
from formtrace.llm.checkpoints import store, stores_result
from formtrace.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from formtrace.llm.frames import (
    digest,
    unnest_row,
    utf8_bytes_expr,
    with_struct_fields,
    nest_row,
)
from formtrace.operators.joins import LookupTable

_SEED = 42
_BUCKET_KEY = ("mask", "shelf", "ones")
# Number of tile rows compared at a time, so that the XOR results stay in the CPU cache.
_STRIP_SIZE = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria. The two sizes, in fingerprints, only affect performance."""

    shingle_words: int = 3
    radius: int = 3
    shelf_size: int = 16_384
    tile_size: int = 2_048


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the SimHash of ``text`` as a long.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, so a tie leaves it clear. A text with fewer words than a
    shingle counts as one shingle; a null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> dict:
        return {"fingerprint": [_fingerprint(text, shingle_words) for text in texts]}

    return with_struct_fields(
        docs, apply_text_udf(compute_fingerprints, "fingerprint long")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bits = np.unpackbits(np.fromiter(digests, np.uint64).view(np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return np.packbits(majority).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each input row, including duplicates.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, so all those
    without words share a component. ``component_id`` is the smallest id in the connected component;
    it is null only if all of the component's ids are null.
    """
    members = _assign_duplicate_groups(docs.select("doc_id", "text"), method)
    component_ids = store(aggregate(members, ["root"], component_id="min(doc_id)"))
    return members.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept. Ties between different texts are broken by digest; among
    rows with the same id and text, an arbitrary one is kept.
    """
    row_key = digest(
        f"concat(CAST(concat_ws('', doc_id, ' ') AS BINARY), {utf8_bytes_expr()})"
    )
    members = _assign_duplicate_groups(
        docs.selectExpr("doc_id", "text", f"{row_key} AS key"), method
    )
    canonical_key_expr = "min(struct(doc_id IS NULL, doc_id, key)).key"
    canonical_keys = store(aggregate(members, ["root"], key=canonical_key_expr))
    distinct = aggregate(nest_row(docs, key=row_key), ["key"], row="first(row)")
    return unnest_row(distinct.join(canonical_keys, "key", "left_semi"))


@stores_result
def _assign_duplicate_groups(docs: DataFrame, method: SimHashConfig) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and ``root``, the group's smallest fingerprint."""
    members = store(with_fingerprints(docs, method.shingle_words).drop("text"))
    edges = link_near_fingerprints(
        store(members.select("fingerprint").distinct()), method
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    return derive(
        members.join(roots, "fingerprint", "left"), root="coalesce(root, fingerprint)"
    )


def link_near_fingerprints(
    fingerprints: DataFrame, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``node, parent`` with the same connectivity as all pairs within the radius.

    ``fingerprints`` must be materialized and distinct. A pair of tiles yields fewer edges than it
    has fingerprints, regardless of how many are within the radius of each other.
    """
    masks, num_buckets = _plan_lsh_buckets(fingerprints.count(), method)
    masked = derive(
        fingerprints, mask=f"explode(array({', '.join(f'{m}L' for m in masks)}))"
    )
    bucketed = derive(
        masked,
        shelf=f"pmod(xxhash64(fingerprint & mask), {num_buckets})",
        ones="bit_count(fingerprint)",
    )
    tile_counts = aggregate(
        bucketed, _BUCKET_KEY, tiles=f"ceil(count(*) / {method.tile_size})"
    )
    tile_count_lookup = LookupTable(store(tile_counts), _BUCKET_KEY)
    tiled = derive(
        tile_count_lookup.join(bucketed), tile="pmod(hash(fingerprint), tiles)"
    )
    tiles = store(
        aggregate(tiled, [*_BUCKET_KEY, "tile"], members="collect_list(fingerprint)")
    )
    within_radius = tiles.selectExpr(
        "mask",
        "shelf",
        "struct(ones, tile) AS own",
        "members AS visitors",
        f"explode(sequence(ones, ones + {method.radius})) AS ones",
    )
    probes = derive(
        tile_count_lookup.join(within_radius), tile="explode(sequence(0L, tiles - 1))"
    )
    pairs = probes.filter("own <= struct(ones, tile)").join(
        tiles, [*_BUCKET_KEY, "tile"]
    )
    schema = ddl_to_arrow_schema(EDGE_SCHEMA)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                edges = _link_tile_pair(
                    left.values.to_numpy(), right.values.to_numpy(), method.radius
                )
                yield pa.record_batch(edges, schema=schema)

    return pairs.select("visitors", "members").mapInArrow(compare_tiles, EDGE_SCHEMA)


def _plan_lsh_buckets(
    num_fingerprints: int, method: SimHashConfig
) -> tuple[list[int], int]:
    """Return the bit masks, as signed longs, and the number of buckets per mask.

    The bits are split into ``radius + num_matching`` blocks, so fingerprints within the radius
    agree on at least ``num_matching`` of them. Each mask is one combination of that many blocks,
    with enough bits to address all buckets.
    """
    num_buckets = ceil(num_fingerprints / method.shelf_size)
    for num_matching in count(1):
        num_blocks = method.radius + num_matching
        if comb(num_blocks, num_matching) >= num_buckets:
            return [0], 1
        if num_matching * (64 // num_blocks) >= log2(num_buckets) + 1:
            block_masks = [
                sum(1 << bit for bit in range(block, 64, num_blocks))
                for block in range(num_blocks)
            ]
            masks = np.array(
                [sum(subset) for subset in combinations(block_masks, num_matching)],
                np.uint64,
            )
            return masks.view(np.int64).tolist(), num_buckets


def _link_tile_pair(
    left: np.ndarray, right: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Return star edges connecting the fingerprint pairs of two tiles within the radius."""
    nodes = parents = left[:0]
    for start in range(0, len(left), _STRIP_SIZE):
        strip = left[start : start + _STRIP_SIZE]
        distances = np.bitwise_count((strip[:, None] ^ right).view(np.uint64))
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        if rows.size:
            nodes, parents = compute_star_edges(
                np.r_[nodes, strip[rows]], np.r_[parents, right[columns]]
            )
    return [nodes, parents]
