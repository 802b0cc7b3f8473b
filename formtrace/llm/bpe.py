"""Distributed byte-level BPE tokenization that encodes each distinct word in a corpus only once.

A *word* is a pre-token: one match of the vocabulary's split pattern.

1. Texts are split into words in blocks of several megabytes. Each block is dictionary-encoded: it
   stores its distinct words and a word index for every position in its texts. A word is therefore
   shuffled only once per block, regardless of its frequency.
2. Words are hash-partitioned into shards. Each shard encodes its distinct words once and looks up
   the token ids for the requests from all blocks.
3. The token ids are shuffled back to their blocks and reassembled into documents by position.
   Blocks are stored in a bucketed table, so the positions, most of the data, are never shuffled.
"""

import json
from array import array
from base64 import b64encode
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtrace import settings
from formtrace.functions import derive
from formtrace.llm.batches import (
    ddl_to_arrow_schema,
    map_partition_rows,
    batch_by_size,
    slice_by_size,
)
from formtrace.llm.checkpoints import store_bucketed
from formtrace.llm.frames import utf8_bytes_expr, with_struct_fields
from formtrace.llm.vocabulary import Vocabulary, word_splitter

BLOCK_BYTES = 16 << 20

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_BLOCK_SCHEMA = (
    "doc_ids array<long>, ends array<int>, positions binary, words binary, n_words int"
)
# Words are serialized into one byte string, each terminated by a byte that never occurs in UTF-8.
_WORD_TERMINATOR = b"\xff"


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize documents, returning one ``doc_id, ids`` row per input row, including duplicates.

    No special tokens are added or recognised. Merges of equal rank are applied leftmost first.
    A null or empty ``text`` produces no ids, and invalid UTF-8 is replaced with U+FFFD.
    """
    texts = docs.selectExpr("CAST(doc_id AS LONG)", utf8_bytes_expr())
    pretokenize = partial(
        _pretokenize_blocks, pattern=vocabulary.pattern, block_bytes=block_bytes
    )
    with_block_id = derive(
        map_partition_rows(texts, pretokenize, _BLOCK_SCHEMA),
        block="monotonically_increasing_id()",
    )
    blocks = store_bucketed(with_block_id, "block")
    (n_words,) = blocks.selectExpr("coalesce(sum(n_words), 0)").first()
    shards = n_words // settings.task_rows(docs.sparkSession) + 1
    # Serialize ids with the narrowest dtype that leaves room for an end-of-word sentinel.
    id_type = np.min_scalar_type(vocabulary.first_free_id())

    ddl = "block long, shard int, data binary"
    requests = map_partition_rows(
        blocks.select("block", "words"),
        partial(_build_shard_requests, shards=shards),
        ddl,
    )
    sharded = requests.repartition(shards, "shard").sortWithinPartitions("shard")
    responses = map_partition_rows(
        sharded,
        partial(_encode_shard_requests, vocabulary=vocabulary, id_type=id_type),
        ddl,
    )
    schema = ddl_to_arrow_schema(_ENCODED_SCHEMA)

    def reassemble(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        ids = _reassemble_token_ids(block, block_responses, shards, id_type)
        batch = pa.record_batch([block["doc_ids"][0].values, ids], schema=schema)
        return pa.Table.from_batches(slice_by_size(batch), schema)

    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(reassemble, _ENCODED_SCHEMA)


def _pretokenize_blocks(
    rows: Iterator[tuple], pattern: str, block_bytes: int
) -> Iterator[dict]:
    split_words = word_splitter(pattern)
    for block in batch_by_size(rows, lambda row: len(row[1]) + 16, block_bytes):
        word_to_index = defaultdict(count().__next__)
        word_indices = array("I")
        end_offsets = []
        for _, text in block:
            word_indices.extend(
                map(
                    word_to_index.__getitem__,
                    split_words(text.decode(errors="replace")),
                )
            )
            end_offsets.append(len(word_indices))
        # Byte-shuffle the indices (group bytes by significance) for much better compression.
        byte_planes = np.frombuffer(word_indices, np.uint8).reshape(-1, 4).T
        yield {
            "doc_ids": [[doc_id for doc_id, _ in block]],
            "ends": [end_offsets],
            "positions": [byte_planes.tobytes()],
            "words": [_WORD_TERMINATOR.join([*map(str.encode, word_to_index), b""])],
            "n_words": [len(word_to_index)],
        }


def _hash_to_shards(words: list[bytes], shards: int) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words)) % shards


def _build_shard_requests(blocks: Iterator[tuple], shards: int) -> Iterator[dict]:
    """Group each block's words into one request per shard, preserving their order in the block."""
    for block_id, data in blocks:
        words, words_by_shard = data.split(_WORD_TERMINATOR)[:-1], defaultdict(list)
        for word, shard_id in zip(words, _hash_to_shards(words, shards).tolist()):
            words_by_shard[shard_id].append(word)
        payloads = [
            _WORD_TERMINATOR.join([*shard_words, b""])
            for shard_words in words_by_shard.values()
        ]
        yield {
            "block": [block_id] * len(words_by_shard),
            "shard": list(words_by_shard),
            "data": payloads,
        }


def _encode_shard_requests(
    requests: Iterator[tuple], vocabulary: Vocabulary, id_type: np.dtype
) -> Iterator[dict]:
    """Encode each request's words as token ids, caching only one shard's words at a time."""
    sentinel = np.iinfo(id_type).max
    for _, shard_requests in groupby(requests, itemgetter(1)):
        cache = {}
        for batch in batch_by_size(shard_requests, lambda request: len(request[2])):
            block_ids, shard_ids, payloads = zip(*batch)
            words_per_request = [
                payload.split(_WORD_TERMINATOR)[:-1] for payload in payloads
            ]
            for word in set().union(*words_per_request).difference(cache):
                cache[word] = array(
                    id_type.char, [*vocabulary.encode_word(word), sentinel]
                ).tobytes()
            encoded_payloads = [
                b"".join(map(cache.get, words)) for words in words_per_request
            ]
            yield {"block": block_ids, "shard": shard_ids, "data": encoded_payloads}


def _reassemble_token_ids(
    block: pa.Table, responses: pa.Table, shards: int, id_type: np.dtype
) -> pa.Array:
    """Reassemble the token ids of each document in a block from the shard responses."""
    flat_ids = np.frombuffer(
        b"".join(responses.sort_by("shard")["data"].to_pylist()), id_type
    )
    word_ends = np.flatnonzero(flat_ids == np.iinfo(id_type).max)
    ids_in_shard_order = pa.ListArray.from_arrays(
        np.r_[0, word_ends - np.arange(len(word_ends))],
        np.delete(flat_ids, word_ends).astype(np.int32),
    )
    words = block["words"][0].as_py().split(_WORD_TERMINATOR)[:-1]
    ids_by_word_index = ids_in_shard_order.take(
        np.argsort(np.argsort(_hash_to_shards(words, shards), stable=True))
    )
    byte_planes = np.frombuffer(block["positions"][0].as_py(), np.uint8).reshape(4, -1)
    ids_by_position = ids_by_word_index.take(byte_planes.T.ravel().view(np.uint32))
    doc_offsets = np.r_[0, block["ends"][0].values.to_numpy()]
    return pa.ListArray.from_arrays(
        ids_by_position.offsets.take(doc_offsets), ids_by_position.values
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into the binary column ``decoded``.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is sent to every task and
    applied within each row, avoiding an explode and join. Empty ``ids`` decode to empty bytes.
    Null ``ids``, or any id missing from the vocabulary, decode to null.
    """
    tokens_by_id = {
        rank: b64encode(token).decode() for token, rank in vocabulary.ranks.items()
    }
    tokens_json = json.dumps(
        [tokens_by_id.get(rank) for rank in range(vocabulary.first_free_id())]
    )
    token_lookup = F.from_json(F.lit(tokens_json), "array<binary>").cast(
        "array<string>"
    )

    def concat_tokens(tokens: Column) -> Column:
        has_no_nulls = F.array_contains(tokens, "").isNotNull()
        return F.when(has_no_nulls, F.array_join(tokens, "").cast("binary"))

    matched_tokens = F.transform("ids", lambda token_id: F.get(token_lookup, token_id))
    decoded = F.transform(F.array(matched_tokens), concat_tokens)[0]
    return with_struct_fields(encoded, F.struct(decoded.alias("decoded")))
