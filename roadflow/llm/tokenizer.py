"""Spark column functions for tiktoken, Hugging Face and SentencePiece tokenizers."""

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.columns import null_to_empty

Encode = Callable[[str], list[int]]

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's built-in pre-tokenizer overflows its stack on runs of about a million characters.
_SAFE_CHARS = 200_000


class Tokenizer:
    """A tokenizer loaded from a ``.tiktoken``, ``.json`` or ``.model`` file, by default in ``TOKENIZER_DIR``.

    The file is a few megabytes regardless of corpus size and is broadcast, so only the driver needs it. No
    special tokens are added, and any in the input are encoded as ordinary text. A null text has no tokens.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        loaders = {
            ".tiktoken": _load_tiktoken,
            ".json": _load_huggingface,
            ".model": _load_sentencepiece,
        }
        if file.suffix not in loaders:
            raise ValueError(f"{file} is not one of {', '.join(loaders)}")
        self._load = loaders[file.suffix]
        self._content = spark.sparkContext.broadcast(file.read_bytes())

    def length(self, text: Column | str) -> Column:
        """Return the token count of the text, without truncation."""
        return self._apply(text, len, "long")

    def ids(self, text: Column | str) -> Column:
        """Return the token IDs of the text, without truncation."""
        return self._apply(text, list, "array<int>")

    def _apply(
        self, text: Column | str, postprocess: Callable, result_type: str
    ) -> Column:
        load, content = self._load, self._content

        def encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encode = load(content.value)
            for texts in batches:
                yield texts.map(lambda x: postprocess(encode(x)))

        return F.pandas_udf(encode_batches, result_type)(
            F.make_valid_utf8(null_to_empty(text))
        )


def _load_tiktoken(content: bytes) -> Encode:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    def build_encoder(pattern: str) -> Encode:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    default_encoder = build_encoder(SPLIT_PATTERN)

    def encode(text: str) -> list[int]:
        if len(text) <= _SAFE_CHARS:
            return default_encoder(text)
        piece_encoder = build_encoder(r"(?s).+")
        return [
            token
            for piece in regex.finditer(SPLIT_PATTERN, text)
            for token in piece_encoder(piece[0])
        ]

    return encode


def _load_huggingface(content: bytes) -> Encode:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece(content: bytes) -> Encode:
    return sentencepiece.SentencePieceProcessor(model_proto=content).encode
