"""Two-step tokenizers: split texts into pre-tokens, then count the tokens in each pre-token.

Tokens never cross pre-token boundaries, so the counts from the second step can be cached instead of recomputed. Every
pre-token is stored with one leading space, regardless of the tokenizer.
"""

from __future__ import annotations

import re
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.llm.arrays import sizes_to_offsets, to_string_array
from tillwise.llm.words import concatenate_texts

WORD_MARK = "▁"
# Unicode noncharacter prefixed to a pre-token that holds an entire unsplit text.
_NO_SPLIT_MARKER = "\uffff"


class PreTokens(NamedTuple):
    """The pre-tokens of a batch of texts.

    ``data`` holds the concatenated bytes, ``offsets`` the byte offsets of the pre-tokens, and ``text_offsets`` the
    index of each text's first pre-token.
    """

    data: bytes
    offsets: np.ndarray
    text_offsets: np.ndarray

    def strings(self) -> pa.StringArray:
        return to_string_array(self.data, self.offsets)


class Vocabulary(Protocol):
    def split(self, texts: pa.Array) -> PreTokens:
        """Split non-null texts into pre-tokens. Callers must ignore any pre-tokens produced for an empty text."""

    def lengths(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the token count of each pre-token."""


class SentencePieceVocabulary:
    """A SentencePiece BPE model. Each pre-token is a run of spaces plus the word that follows."""

    def __init__(self, contents: bytes):
        self._processor = SentencePieceProcessor(model_proto=contents)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        sample_text = " A  ﬁ\t\n é "
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in pieces):
            raise ValueError("The model has tokens that span several words.")
        if self._processor.normalize(sample_text) != f" {sample_text}".replace(
            " ", WORD_MARK
        ):
            raise ValueError(
                "The model has to mark the start of a text as that of a word, and change nothing else."
            )

    def split(self, texts: pa.Array) -> PreTokens:
        data, text_offsets = concatenate_texts(
            pc.replace_substring(texts, WORD_MARK, " ")
        )
        is_boundary = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary[1:] &= ~is_boundary[:-1]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return PreTokens(data, offsets, np.searchsorted(offsets, text_offsets))

    def lengths(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the token count of each pre-token.

        The model adds the leading space itself, except for empty input. A lone space counts as one token.
        """
        words = [pre_token[1:] for pre_token in pre_tokens]
        encoded = self._processor.encode(words, num_threads=1) if words else []
        return np.maximum(np.fromiter(map(len, encoded), np.int32), 1)


class JsonVocabulary:
    """A Hugging Face ``tokenizers`` JSON file. Texts are split with its own normalizer and pre-tokenizer.

    An added token, such as an end-of-text marker, can change how the surrounding text is split. A text that contains
    one is therefore kept as a single pre-token and encoded with the full tokenizer pipeline.
    """

    def __init__(self, contents: bytes):
        self._tokenizer = Tokenizer.from_buffer(contents)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        no_split_tokens = {
            _NO_SPLIT_MARKER,
            *added_tokens,
            *map(self._normalized, added_tokens),
        } - {""}
        self._added = re.compile("|".join(map(re.escape, no_split_tokens)))

    def split(self, texts: pa.Array) -> PreTokens:
        words = [self._words(text) for text in texts.to_pylist()]
        data, offsets = concatenate_texts(
            pa.array(chain.from_iterable(words), pa.string())
        )
        return PreTokens(data, offsets, sizes_to_offsets(list(map(len, words))))

    def lengths(self, pre_tokens: list[str]) -> np.ndarray:
        return np.fromiter(
            (self._length(pre_token[1:]) for pre_token in pre_tokens), np.int32
        )

    def _normalized(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _words(self, text: str) -> list[str]:
        normalized = self._normalized(text)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            pre_tokenizer is None
            or self._added.search(text)
            or self._added.search(normalized)
        ):
            return [_NO_SPLIT_MARKER + text]
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if normalized
            else []
        )

    def _length(self, word: str) -> int:
        if word.startswith(_NO_SPLIT_MARKER):
            return len(self._tokenizer.encode(word[1:], add_special_tokens=False))
        return len(self._tokenizer.model.tokenize(word))


_VOCABULARY_BY_SUFFIX = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}


class BroadcastVocabulary:
    """A vocabulary file that is read on the driver, broadcast, and loaded once per worker.

    Raises ``ValueError`` if the file type is unsupported or the model's token counts are not additive over pre-tokens.
    """

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).suffix not in _VOCABULARY_BY_SUFFIX:
            raise ValueError(
                f"A vocabulary is a {' or '.join(_VOCABULARY_BY_SUFFIX)} file, not {path}."
            )
        self._kind = _VOCABULARY_BY_SUFFIX[Path(path).suffix]
        self._file = spark.sparkContext.broadcast({"contents": Path(path).read_bytes()})
        self.open()

    def open(self) -> Vocabulary:
        cache = self._file.value
        if "opened" not in cache:
            cache["opened"] = self._kind(cache["contents"])
        return cache["opened"]
