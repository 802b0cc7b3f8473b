"""Byte-level BPE vocabularies loaded from rank files."""

import base64
import os
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.llm.frames import utf8_bytes_expr, with_struct_fields

# Pre-tokenizer used to train the rank files: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# tiktoken's regex engine overflows its stack on a million consecutive spaces.
_MAX_TIKTOKEN_LENGTH = 300_000
# A code point that is unassigned in every Unicode version.
_NONCHARACTER_CODE_POINT = 0xFFFF


@cache
def word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a pre-tokenizer that finds matches of ``pattern`` exactly as tiktoken does.

    The ``regex`` module may use a newer Unicode version than tiktoken. Characters added since
    tiktoken's version are treated as unassigned, so they match neither letters nor digits.
    """
    compiled = regex.compile(pattern)
    new_chars = _find_tiktoken_unassigned_chars()
    translation_table = dict.fromkeys(map(ord, new_chars), _NONCHARACTER_CODE_POINT)
    # A single range for all supplementary planes matches much faster than listing their additions.
    bmp_chars = "".join(char for char in new_chars if ord(char) <= 0xFFFF)
    candidate_pattern = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def split(text: str) -> list[str]:
        if text.isascii() or new_chars.isdisjoint(candidate_pattern.findall(text)):
            return compiled.findall(text)
        matches = compiled.finditer(text.translate(translation_table))
        return [text[match.start() : match.end()] for match in matches]

    return split


def _find_tiktoken_unassigned_chars() -> frozenset[str]:
    """Return the characters that are assigned in ``regex`` but unassigned in tiktoken."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    assigned_chars = regex.sub(r"\p{Cn}+", "", all_chars)
    return frozenset(
        probe_encoding.decode(probe_encoding.encode_ordinary(assigned_chars))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), with a pre-tokenization pattern.

    It is about as large as its rank file and is serialized to the executors with their tasks.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte"
            )

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def first_free_id(self) -> int:
        """Return the first id available for special tokens."""
        return max(self.ranks.values()) + 1

    def text_encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes one text. Expensive to build, so call once per task."""
        encoding = tiktoken.Encoding(
            "vocabulary",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def encode(text: str) -> list[int]:
            if len(text) <= _MAX_TIKTOKEN_LENGTH:
                return encoding.encode_ordinary(text)
            words = word_splitter(self.pattern)(text)
            ids_by_word = {word: self.encode_word(word.encode()) for word in set(words)}
            return list(chain.from_iterable(map(ids_by_word.get, words)))

        return encode

    def encode_word(self, word: bytes) -> list[int]:
        """BPE-encode a word by repeatedly merging the lowest-ranked pair, leftmost first."""
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        # Parts form a linked list indexed by byte offset; an end of 0 marks a merged-away part.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = ((get_rank(word[i : i + 2]), i, i + 2) for i in range(size - 1))
        merge_heap = [pair for pair in pairs if pair[0] is not None]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, ends[end]))
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` (0 for null or empty text)."""

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = vocabulary.text_encoder()
        for texts in batches:
            decoded = (text.as_py().decode(errors="replace") for text in texts)
            yield pa.array([len(encode(text)) for text in decoded], pa.int64())

    return with_struct_fields(
        docs, F.struct(count_tokens(F.expr(utf8_bytes_expr())).alias("n_tokens"))
    )


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` (an empty array for null or empty text)."""

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = vocabulary.text_encoder()
        for texts in batches:
            decoded = (text.as_py().decode(errors="replace") for text in texts)
            token_ids = [np.array(encode(text), np.int32) for text in decoded]
            yield pa.array(token_ids, pa.list_(pa.int32()))

    return with_struct_fields(
        docs, F.struct(tokenize(F.expr(utf8_bytes_expr())).alias("ids"))
    )
