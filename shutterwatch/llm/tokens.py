"""Column functions for public tokenizers, loaded from their vocabulary files."""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shutterwatch.llm.arrays import iter_text_chunks
from shutterwatch.llm.corpus import encode_utf8

Encoder = Callable[[str], Sequence[int]]

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the byte-level BPE vocabularies distributed as rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine stores a backtracking point for each character in a whitespace run and fails at one million. This
# slower pattern consumes such runs in atomic groups and produces exactly the same matches.
_LONG_TEXT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?>\s{1024}(?=\s\s))*+\s+(?!\S)"
)
_LONG_TEXT_CHARS = 1 << 18


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    @cache
    def get_encoder(pattern: str) -> Encoder:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    return lambda text: get_encoder(
        _LONG_TEXT_PATTERN if len(text) > _LONG_TEXT_CHARS else SPLIT_PATTERN
    )(text)


def _load_huggingface_encoder(content: bytes) -> Encoder:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


# Each loader imports its library lazily, so only the one in use has to be installed.
_ENCODER_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose vocabulary is serialized with the tasks, so executors do not need the vocabulary file.

    Texts are encoded without truncation. No special tokens are added, and special token strings in the input are
    treated as ordinary text. Nulls produce no tokens, and invalid UTF-8 is decoded as U+FFFD. Runtime is roughly
    linear in text length, even for a very long text that is a single run of whitespace.
    """

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | os.PathLike | None = None) -> "Tokenizer":
        """Load a ``.tiktoken``, ``.json`` or ``.model`` file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if path.suffix not in _ENCODER_LOADERS:
            raise ValueError(
                f"Unknown kind of vocabulary in {path.name!r}; use one of: {', '.join(_ENCODER_LOADERS)}"
            )
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Encoder:
        """Build a function that encodes a text as token ids."""
        return _ENCODER_LOADERS[self.suffix](self.content)

    def count(self, text: Column | str = "text") -> Column:
        """Return the token count of each text."""
        return self._apply(len, pa.int64(), "long", text)

    def encode(self, text: Column | str = "text") -> Column:
        """Return the token ids of each text."""
        return self._apply(
            lambda ids: pa.array(ids, pa.int32()).to_numpy(),
            pa.list_(pa.int32()),
            "array<int>",
            text,
        )

    def _apply(
        self,
        postprocess: Callable,
        arrow_type: pa.DataType,
        spark_type: str,
        text: Column | str,
    ) -> Column:
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # A reused worker still holds Arrow buffers from earlier tasks; the vocabulary cannot reuse that memory.
            pa.default_memory_pool().release_unused()
            encode = self.encoder()
            for chunk in iter_text_chunks(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                texts = (
                    value.as_py().decode(errors="replace") for value in chunk["text"]
                )
                yield pa.array(
                    [postprocess(encode(value)) for value in texts], arrow_type
                )

        return arrow_udf(tokenize, spark_type)(encode_utf8(text))
