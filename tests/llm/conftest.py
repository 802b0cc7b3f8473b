"""Shared vocabulary and tokenizer fixtures for the text operator tests."""

import pytest
import tiktoken

from formtrace.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> tiktoken.Encoding:
    first_special_id = vocabulary.first_free_id()
    return tiktoken.Encoding(
        "expected",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={
            "<|im_start|>": first_special_id,
            "<|im_end|>": first_special_id + 1,
        },
    )
