"""Generate fill-in-the-middle (FIM) examples (Bavarian et al. 2022) using a secondary sort.

Each text is split at two unit boundaries into prefix, middle and suffix. A unit is a run of ASCII letters or any other
single code point. Segments are shuffled as pieces with a bounded number of units, keyed by document and output
position. Spark partitions them by document and sorts them by position, which is the DataFrame equivalent of
``repartitionAndSortWithinPartitions``. A task can therefore stream each output and hash it without buffering it.
To restore a text, the same stream is parsed for sentinels and sorted again, which needs no second shuffle.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shutterwatch.llm.corpus import encode_utf8

PLAIN, PSM, SPM = "plain", "psm", "spm"

_PREFIX, _MIDDLE, _SUFFIX, _END = range(4)
# The sentinel that starts each segment (in original text order), and the output segment order for each FIM format.
_SENTINELS = (b"<P>", b"<M>", b"<S>")
_SEGMENT_ORDERS = {PSM: (_PREFIX, _SUFFIX, _MIDDLE), SPM: (_SUFFIX, _PREFIX, _MIDDLE)}
_SENTINEL_PATTERN = re.compile(b"(" + b"|".join(_SENTINELS) + b")")

_METADATA_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string"
_PIECE_SCHEMA = f"route long, document long, segment int, chunk long, content binary, facts struct<{_METADATA_SCHEMA}>"
_MAX_BATCH_BYTES = 1 << 21
_MAX_BATCH_ROWS = 1 << 12


class _Piece(NamedTuple):
    """A text fragment at position ``(segment, chunk)`` of a ``document``; ``route`` is the partition key.

    ``facts`` holds the document metadata. It is set on the first piece, or on the last piece after restoration.
    """

    route: int
    document: int
    segment: int
    chunk: int
    content: bytes
    facts: dict | None


def _to_single_pieces(documents: DataFrame, *metadata_cols: Column | str) -> DataFrame:
    """Convert each row to one piece. The partition key depends only on content, so it is stable across task retries."""
    return documents.select(
        xxhash64("doc_id", "text").alias("route"),
        monotonically_increasing_id().alias("document"),
        lit(0).alias("segment"),
        lit(0).alias("chunk"),
        encode_utf8().alias("content"),
        struct(col("doc_id").cast("long").alias("doc_id"), *metadata_cols).alias(
            "facts"
        ),
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer = []
    buffered_bytes = 0
    content_index = schema.get_field_index("content")
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[content_index])
        if buffered_bytes >= _MAX_BATCH_BYTES or len(buffer) >= _MAX_BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)


def _map_document_pieces(
    pieces: DataFrame, func: Callable[[Iterator[_Piece]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each document's consecutive pieces, in their existing order, and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(
            map(_Piece, *batch_slice.to_pydict().values())
            for batch_slice in batch_slices
        )
        documents = (group for _, group in groupby(rows, attrgetter("document")))
        return _to_record_batches(
            chain.from_iterable(map(func, documents)), arrow_schema
        )

    return pieces.mapInArrow(map_partition, schema)


def _unit_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each unit, followed by the text length."""
    data = np.frombuffer(text, dtype=np.uint8)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = ((data[1:] & 0xC0) != 0x80) & ~(is_letter[1:] & is_letter[:-1])
    return np.flatnonzero(is_boundary)


def _parse_output_pieces(pieces: Iterator[_Piece]) -> Iterator[_Piece]:
    """Hash an output and key each fragment by its preceding sentinel, using only the output text and its format."""
    first_piece = next(pieces)
    digest = hashlib.sha256()
    segment = _PREFIX
    chunk_ids = count()
    for piece in chain([first_piece], pieces):
        digest.update(piece.content)
        parts = (
            [piece.content]
            if first_piece.facts["form"] == PLAIN
            else _SENTINEL_PATTERN.split(piece.content)
        )
        for i, part in enumerate(parts):
            if i % 2:
                segment = _SENTINELS.index(part)
            elif part:
                yield _Piece(
                    first_piece.route,
                    first_piece.document,
                    segment,
                    next(chunk_ids),
                    part,
                    None,
                )
    yield _Piece(
        first_piece.route,
        first_piece.document,
        _END,
        0,
        b"",
        first_piece.facts | {"output_sha256": digest.hexdigest()},
    )


def _concat_pieces(pieces: Iterator[_Piece]) -> Iterator[tuple]:
    metadata, text = None, bytearray()
    for piece in pieces:
        metadata = piece.facts or metadata
        text += piece.content
    yield metadata, text


def _hash_pieces(pieces: Iterator[_Piece]) -> Iterator[tuple]:
    metadata, digest = None, hashlib.sha256()
    for piece in pieces:
        metadata = piece.facts or metadata
        digest.update(piece.content)
    yield metadata, digest.hexdigest()


def _sort_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.sortWithinPartitions("document", "segment", "chunk")


def _restore_pieces(pieces: DataFrame) -> DataFrame:
    return _sort_pieces(
        _map_document_pieces(pieces, _parse_output_pieces, _PIECE_SCHEMA)
    )


def _aggregate_per_document(
    pieces: DataFrame,
    func: Callable[[Iterator[_Piece]], Iterable[tuple]],
    output_col: str,
) -> DataFrame:
    aggregated = _map_document_pieces(
        pieces, func, f"facts struct<{_METADATA_SCHEMA}>, content binary"
    )
    return aggregated.select("facts.*", col("content").cast("string").alias(output_col))


@dataclass(frozen=True)
class Examples:
    """FIM examples, held as ``pieces`` that are partitioned by document and sorted by output position.

    Both views return one row per document with ``doc_id``, the unit count ``n``, the format ``form``, and the prefix
    and middle lengths in code points, ``prefix_chars`` and ``middle_chars``, which are null for the plain format.
    """

    pieces: DataFrame

    def texts(self) -> DataFrame:
        """Return each document's metadata and training ``text``."""
        return _aggregate_per_document(self.pieces, _concat_pieces, "text").drop(
            "output_sha256"
        )

    def digests(self) -> DataFrame:
        """Return the metadata with ``output_sha256`` (training text) and ``restored_sha256`` (restored text)."""
        return _aggregate_per_document(
            _restore_pieces(self.pieces), _hash_pieces, "restored_sha256"
        )


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the documents; ``spm_percent`` of those use the suffix-first (SPM) format.

    Split points and format are derived from the SHA-256 of ``<seed>:<doc_id>``, so any tool can reproduce them.
    ``chunk_units`` limits the number of units per piece and does not affect the result.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    chunk_units: int = 4096

    def rearrange(self, documents: DataFrame) -> Examples:
        """Format texts as ``<P>prefix<S>suffix<M>middle`` (psm), ``<S>suffix<P>prefix<M>middle`` (spm) or plain.

        Null is treated as empty text. Empty texts, texts that already contain a sentinel and rows with a null id stay
        plain. Equal split points give an empty middle. Each input row produces one example, including duplicate rows
        and ids, and empty input produces none. Other columns are ignored. Runtime is linear in the text length.
        """
        pieces = _map_document_pieces(
            _to_single_pieces(documents), self._cut, _PIECE_SCHEMA
        )
        return Examples(_sort_pieces(pieces.repartition("route")))

    def _choose(
        self, doc_id: int | None, text: bytes, num_units: int
    ) -> tuple[str, int, int]:
        """Return the format and the end offsets of the prefix and middle, in units."""
        digest = hashlib.sha256(f"{self.seed}:{doc_id}".encode()).digest()
        split_a, split_b, fim_draw, spm_draw = (
            int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)
        )
        if (
            doc_id is None
            or not text
            or fim_draw % 100 >= self.percent
            or _SENTINEL_PATTERN.search(text)
        ):
            return PLAIN, num_units, num_units
        return SPM if spm_draw % 100 < self.spm_percent else PSM, *sorted(
            [split_a % (num_units + 1), split_b % (num_units + 1)]
        )

    def _cut(self, pieces: Iterator[_Piece]) -> Iterator[_Piece]:
        partition_key, document, _, _, text, metadata = next(pieces)
        offsets = _unit_offsets(text)
        form, *split_points = self._choose(
            metadata["doc_id"], text, num_units := len(offsets) - 1
        )
        boundaries = [0, *split_points, num_units]
        metadata = metadata | {"n": num_units, "form": form}

        def slice_units(start: int, end: int) -> bytes:
            return text[offsets[start] : offsets[end]]

        if form != PLAIN:
            for name, segment in (("prefix_chars", _PREFIX), ("middle_chars", _MIDDLE)):
                metadata[name] = len(
                    slice_units(*boundaries[segment : segment + 2]).decode(
                        errors="replace"
                    )
                )
        for position, segment in enumerate(_SEGMENT_ORDERS.get(form, [_PREFIX])):
            (start, end), sentinel = boundaries[segment : segment + 2], (
                b"" if form == PLAIN else _SENTINELS[segment]
            )
            for chunk, chunk_start in enumerate(
                range(start, max(end, start + 1), self.chunk_units)
            ):
                content = sentinel + slice_units(
                    chunk_start, min(chunk_start + self.chunk_units, end)
                )
                yield _Piece(
                    partition_key, document, position, chunk, content, metadata
                )
                sentinel, metadata = b"", None


def restore_texts(examples: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the original ``text`` of stored examples, rebuilt from only ``text`` and ``form``."""
    return _aggregate_per_document(
        _restore_pieces(_to_single_pieces(examples, "form")), _concat_pieces, "text"
    ).select("doc_id", "text")
