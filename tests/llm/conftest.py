import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from tillwise.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from tillwise.llm.queries import (
    BYTE_PAIR_RANKS,
    SENTENCEPIECE_MODEL,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_tokenizer_path(BYTE_PAIR_RANKS))


@pytest.fixture(scope="session")
def encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "whole texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
