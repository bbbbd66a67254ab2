"""Word counts and byte-pair encoding (BPE) tokenization for text columns."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.names import ColumnOrName
from featureloom.llm.rows import named
from featureloom.llm.text_arrays import (
    find_words,
    non_whitespace_mask,
    concat_text_bytes,
    text_chunks,
)

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that public byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so texts are encoded in chunks.
_MAX_CHUNK_CHARS = 8192
_UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[\t-\r ])", re.DOTALL)


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""

    @F.arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [np.zeros(0, np.int64)]
        for chunk in text_chunks([pa.record_batch({"text": texts})]):
            data, offsets = concat_text_bytes(chunk["text"])
            counts.append(np.diff(find_words(non_whitespace_mask(data), offsets).first))
        return pa.array(np.concatenate(counts))

    return count_words(named(text))


@dataclass(frozen=True)
class BytePairTokenizer:
    """A tokenizer for a pretrained byte-level BPE vocabulary, loaded on the driver.

    A null text has no tokens. A run of over 8,192 characters without a word ending is split at
    that length; all other texts match the vocabulary's reference encoding exactly.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str | None = None) -> Self:
        """Load a ``.tiktoken`` file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
        rank_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def count(self, text: ColumnOrName) -> Column:
        """Count the tokens in each text."""
        encode = partial(_encode, self.ranks, self.pattern)

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in encode(batches):
                yield pa.array(map(len, encoded), pa.int64())

        return count_tokens(named(text))

    def token_ids(self, text: ColumnOrName) -> Column:
        """Encode each text as an array of token ids."""
        encode = partial(_encode, self.ranks, self.pattern)

        @F.arrow_udf("array<int>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in encode(batches):
                yield pa.array(
                    [np.array(ids, np.int32) for ids in encoded], pa.list_(pa.int32())
                )

        return tokenize(named(text))


def _encode(
    ranks: dict[bytes, int], pattern: str, batches: Iterator[pa.Array]
) -> Iterator[Iterator[list[int]]]:
    encoding = tiktoken.Encoding(
        "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_text(raw: pa.Scalar) -> list[int]:
        ids = []
        for chunk in _split_at_word_boundaries(
            (raw.as_py() or b"").decode(errors="replace")
        ):
            ids += encoding.encode_ordinary(chunk)
        return ids

    return (map(encode_text, texts.cast(pa.large_binary())) for texts in batches)


def _split_at_word_boundaries(text: str) -> Iterator[str]:
    """Split a long text into chunks at word endings, which tokens never cross."""
    start = 0
    while len(text) - start > _MAX_CHUNK_CHARS:
        match = _UP_TO_LAST_WORD_END.match(text, start, start + _MAX_CHUNK_CHARS)
        end = match.end() if match else start + _MAX_CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]
