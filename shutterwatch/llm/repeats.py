"""Deduplicate passages across documents with sparse suffix arrays, keeping the earliest occurrence.

1. Each text is reduced to its anchors (see :mod:`shutterwatch.llm.suffixes`), about one word in twenty.
2. The words around an anchor are shuffled only if its n-gram recurs, partitioned by that n-gram. Identical
   context windows that a task reads together are combined map-side and sent once.
3. Each task sorts its suffixes, compares neighbours and extends their matches to the left and right.
4. A skewed n-gram with too many suffixes is salted into blocks. Each block marks all but its earliest occurrence
   of a passage as duplicates, and the remaining occurrences are compared across blocks by fingerprint.

Overlapping or adjacent spans in a document are merged at each stage, so a long repeat is not reported once per anchor.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from shutterwatch.functions.expressions import named
from shutterwatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_text_chunks,
    rebatch_by_group,
)
from shutterwatch.llm.corpus import (
    select_encoded_texts,
    deduplicate_by_id,
    make_unique_column_name,
)
from shutterwatch.llm.joins import broadcast_if_small, join_summary
from shutterwatch.llm.suffixes import Anchors, SparseSuffixArray, find_anchors
from shutterwatch.llm.words import Words, split_words
from shutterwatch.runtime.checkpoints import as_parquet, materialize
from shutterwatch.runtime.hashing import mix64

_SUFFIX_SCHEMA = """seed long, blocks int, doc_id long, position int, before int, codes array<int>,
    copy_ids array<long>, copy_starts array<int>, copy_ends array<int>"""
_MATCH_SCHEMA = "fingerprint long, doc_id long, start int, end int"
_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_WHITESPACE = re.compile(rf"({_WORD}[\x20\x09-\x0D]*)".encode())


def _iter_anchored_chunks(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[tuple[pa.RecordBatch, Words, Anchors, np.ndarray]]:
    """Yield each chunk of texts with its words, its anchors and the row index of each anchor."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        anchors = find_anchors(words, min_words)
        yield chunk, words, anchors, np.searchsorted(
            words.offsets, anchors.positions, "right"
        ) - 1


def _find_recurring_seeds(
    texts: DataFrame, min_words: int, within_documents: bool, suffixes_per_block: int
) -> DataFrame:
    """Return each document's anchor indices (``numbers``), one per recurring n-gram, and their ``blocks`` counts."""

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, anchors, rows in _iter_anchored_chunks(batches, min_words):
            indices = (np.arange(len(rows)) - np.searchsorted(rows, rows)).astype(
                np.int32
            )
            occurrences = pa.table(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "seed": anchors.seeds,
                    "number": indices,
                }
            )
            by_seed = occurrences.group_by(["doc_id", "seed"], use_threads=False)
            counts = by_seed.aggregate([("number", "min"), ([], "count_all")])
            yield from counts.rename_columns(
                {"number_min": "number", "count_all": "suffixes"}
            ).to_batches()

    doc_seeds = materialize(
        texts.mapInArrow(
            count_seeds, "doc_id long, seed long, number int, suffixes long"
        )
    )
    seeds = doc_seeds.groupBy("seed").agg(
        count("*").alias("count"), F.sum("suffixes").alias("total")
    )
    seeds = seeds.where("total > 1" if within_documents else "count > 1")
    anchor = struct(
        "number", ceil(col("total") / suffixes_per_block).cast("int").alias("blocks")
    )
    recurring = join_summary(doc_seeds.drop("suffixes"), seeds, ["seed"], ["doc_id"])
    anchors_by_doc = recurring.groupBy("doc_id").agg(
        collect_list(anchor).alias("anchors")
    )
    return anchors_by_doc.selectExpr(
        "doc_id", "anchors.number AS numbers", "anchors.blocks"
    )


def _are_repeats(
    first_rows: np.ndarray, rows: np.ndarray, ids: np.ndarray, within_documents: bool
) -> np.ndarray:
    """Flag the ``rows`` that count as repeats of their first occurrence. Rows must be in corpus order."""
    return first_rows < rows if within_documents else ids[first_rows] < ids[rows]


def _merge_intervals(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document. Return each group's first span index and its end."""
    order = np.lexsort((starts, ids))
    doc_offsets = np.searchsorted(ids[order], ids[order]) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + ends[order])
    group_starts = np.flatnonzero(
        doc_offsets + starts[order] > np.append(-1, running_max_end)[:-1]
    )
    return order[group_starts], np.maximum.reduceat(ends[order], group_starts)


def _combine_chunk_suffixes(
    words: Words, anchors: Anchors, locations: pa.RecordBatch, within_documents: bool
) -> pa.RecordBatch:
    """Deduplicate the suffixes of one chunk before the shuffle.

    Exact duplicates within the chunk are resolved locally and merged into spans. Each span is attached to the
    retained suffix that its beginning duplicates.
    """
    context_hashes = words.hashes[concat_ranges(anchors.starts, anchors.lengths)]
    offsets = lengths_to_offsets(anchors.lengths)[:-1]
    digests = np.add.reduceat(
        mix64(context_hashes + concat_ranges(0, anchors.lengths).view(np.uint64)),
        offsets,
    )
    order = np.lexsort((locations["doc_id"].to_numpy(), digests))
    first_rows = np.searchsorted(digests[order], digests[order])
    ids = locations["doc_id"].to_numpy()[order]
    is_duplicate = _are_repeats(
        first_rows, np.arange(len(order)), ids, within_documents
    )
    retained = order[~is_duplicate]
    duplicates = order[is_duplicate]
    words_before = anchors.positions - anchors.starts
    starts = (locations["position"].to_numpy() - words_before)[duplicates]
    spans, ends = _merge_intervals(
        ids[is_duplicate], starts, starts + anchors.lengths[duplicates]
    )
    spans, ends = np.sort(spans), ends[np.argsort(spans)]
    span_offsets = lengths_to_offsets(
        np.bincount(first_rows[is_duplicate][spans], minlength=len(order))[
            ~is_duplicate
        ]
    )
    codes = context_hashes[
        concat_ranges(offsets[retained], anchors.lengths[retained])
    ].astype(np.int32)
    return pa.record_batch(
        {
            "seed": anchors.seeds[retained],
            **{name: locations[name].take(retained) for name in locations.column_names},
            "before": words_before[retained].astype(np.int32),
            "codes": to_list_array(
                codes, lengths_to_offsets(anchors.lengths[retained])
            ),
            "copy_ids": to_list_array(ids[is_duplicate][spans], span_offsets),
            "copy_starts": to_list_array(starts[spans].astype(np.int32), span_offsets),
            "copy_ends": to_list_array(ends.astype(np.int32), span_offsets),
        }
    )


def _extract_suffixes(
    texts: DataFrame, min_words: int, within_documents: bool
) -> DataFrame:
    """Extract the suffixes at each text's recurring n-grams, as 32-bit codes of the words that their passages cover."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, anchors, rows in _iter_anchored_chunks(batches, min_words):
            first_anchors = np.searchsorted(
                rows, chunk["numbers"].value_parent_indices()
            )
            seed_indices = pc.index_in(
                anchors.seeds,
                pa.array(anchors.seeds[first_anchors + chunk["numbers"].flatten()]),
            )
            is_recurring = seed_indices.is_valid().to_numpy(zero_copy_only=False)
            anchors, rows = (
                Anchors(*(values[is_recurring] for values in anchors)),
                rows[is_recurring],
            )
            locations = {
                "blocks": chunk["blocks"].flatten().take(seed_indices.drop_null()),
                "doc_id": chunk["doc_id"].take(rows),
                "position": (anchors.positions - words.offsets[rows]).astype(np.int32),
            }
            yield _combine_chunk_suffixes(
                words, anchors, pa.record_batch(locations), within_documents
            )

    return texts.mapInArrow(extract, _SUFFIX_SCHEMA)


def _find_block_matches(
    suffixes: pa.Table, min_words: int, within_documents: bool
) -> pa.RecordBatch:
    """Find duplicate spans and cross-block candidates in a batch of complete blocks.

    Spans that repeat within their block have fingerprint 0. Other rows are passages that may occur in another block.
    """
    seeds, block_ids, block_counts, ids, positions, words_before = (
        suffixes[name].to_numpy()
        for name in ("seed", "block", "blocks", "doc_id", "position", "before")
    )
    codes = suffixes["codes"].combine_chunks()
    groups = np.searchsorted(
        find_run_starts(seeds, block_ids), np.arange(len(ids)), "right"
    )
    suffix_array = SparseSuffixArray(
        groups,
        codes.flatten().to_numpy(),
        codes.value_lengths().to_numpy(),
        words_before,
        min_words,
    )
    # All passages of a suffix contain its anchor, so the repeated ones form one contiguous span.
    min_offsets = np.full(len(ids), min_words)
    max_offsets = np.full(len(ids), -1)
    records = []
    for offset, rows, first_rows in suffix_array.passages():
        is_duplicate = _are_repeats(first_rows, rows, ids, within_documents)
        duplicates = rows[is_duplicate]
        candidates = rows[~is_duplicate & (block_counts[rows] > 1)]
        min_offsets[duplicates], max_offsets[duplicates] = (
            np.minimum(min_offsets[duplicates], offset),
            offset,
        )
        starts = positions[candidates] - offset
        records.append(
            [
                suffix_array.fingerprints(candidates, offset) | 1,
                ids[candidates],
                starts,
                starts + min_words,
            ]
        )
    spans = np.array(
        [ids, positions - max_offsets, positions - min_offsets + min_words]
    )[:, max_offsets >= 0]
    map_side_spans = [
        pc.list_flatten(suffixes[name]).to_numpy()
        for name in ("copy_ids", "copy_starts", "copy_ends")
    ]
    ids, starts, ends = np.hstack([spans, map_side_spans])
    first_rows, ends = _merge_intervals(ids, starts, ends)
    records.append([np.zeros_like(ends), ids[first_rows], starts[first_rows], ends])
    fingerprints, ids, starts, ends = np.hstack(records)
    return pa.record_batch(
        {
            "fingerprint": fingerprints,
            "doc_id": ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _resolve_matches(matches: DataFrame, within_documents: bool) -> DataFrame:
    """Return the confirmed duplicate spans, plus the candidates that match an earlier passage in another block."""
    matches = as_parquet(matches, "passages")
    candidates = matches.where("fingerprint != 0")
    location = struct("doc_id", "start")
    first_occurrences = candidates.groupBy("fingerprint").agg(
        F.min(location).alias("first"), count("*").alias("count")
    )
    joined = join_summary(
        candidates,
        first_occurrences.where("count > 1"),
        ["fingerprint"],
        ["doc_id", "start"],
    )
    is_duplicate = (
        location > col("first")
        if within_documents
        else col("doc_id") > col("first.doc_id")
    )
    return matches.where("fingerprint = 0").union(
        joined.where(is_duplicate).select(matches.columns)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        coalesce(col("start") > previous_max_end, lit(True)), col("start")
    )
    spans = spans.withColumn("opens", group_start).withColumn(
        "start", F.max("opens").over(window)
    )
    merged = spans.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def repeated_spans(
    documents: DataFrame,
    min_words: int = 50,
    within_documents: bool = False,
    suffixes_per_block: int = 1024,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that repeats a passage of at least ``min_words`` words.

    A word is in a span if and only if it lies in such a passage that also occurs in a document with a smaller id or,
    with ``within_documents``, earlier in the same text. Spans are sorted, disjoint ranges of 0-based word indices
    from ``start`` to ``end`` (exclusive). Words are compared by hash, ignoring whitespace and ASCII case.
    ``suffixes_per_block`` bounds the work per task and has no effect on the result.

    Null and short texts produce no spans. Ids are made unique by :func:`deduplicate_by_id`, other columns are
    ignored, and an empty table gives an empty result. A very long text is read in full by one task, in time and
    memory proportional to its length, and its suffixes are distributed across all tasks.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    texts = select_encoded_texts(deduplicate_by_id(documents.select("doc_id", "text")))
    seeds = broadcast_if_small(
        _find_recurring_seeds(texts, min_words, within_documents, suffixes_per_block)
    )
    suffixes = _extract_suffixes(
        texts.join(seeds, "doc_id"), min_words, within_documents
    )
    suffixes = suffixes.withColumn(
        "block", pmod(F.hash("doc_id", "position"), col("blocks"))
    )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_block_matches(blocks, min_words, within_documents)
            for blocks in rebatch_by_group(batches, ["seed", "block"])
        )

    partitioned = suffixes.repartition("seed", "block").sortWithinPartitions(
        "seed", "block", "doc_id", "position"
    )
    return _merge_spans(
        _resolve_matches(
            partitioned.mapInArrow(find_matches, _MATCH_SCHEMA), within_documents
        )
    )


def _cut(text: bytes, spans: list[dict]) -> bytes:
    # The split yields the leading whitespace first, then the words at odd indices.
    parts = _WORD_AND_WHITESPACE.split(text)
    for span in reversed(spans):
        del parts[2 * span["start"] + 1 : 2 * span["end"] + 1]
    return b"".join(parts)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [_cut(text, row_spans) if row_spans else None for text, row_spans in rows],
        pa.binary(),
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` and their trailing whitespace. The text is unchanged if ``spans`` is null."""
    affected_text = when(spans.isNotNull(), text.cast("binary"))
    return coalesce(
        arrow_udf(_remove_spans_batch, "binary")(affected_text, spans).cast("string"),
        text,
    )


def cut_repeats(
    documents: DataFrame, min_words: int = 50, within_documents: bool = False
) -> DataFrame:
    """Return ``spans`` from :func:`repeated_spans`, ``removed_words`` and the remaining ``text`` per ``doc_id``."""
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    spans_by_doc = broadcast_if_small(
        repeated_spans(documents, min_words, within_documents)
    )
    spans = coalesce("spans", array())
    return documents.join(spans_by_doc, "doc_id", "left").select(
        "doc_id",
        spans.alias("spans"),
        aggregate(
            spans, lit(0), lambda total, span: total + span["end"] - span["start"]
        ).alias("removed_words"),
        remove_spans(col("text"), col("spans")).alias("text"),
    )


def drop_repeats(
    documents: DataFrame, min_words: int = 50, within_documents: bool = False
) -> DataFrame:
    """Remove repeated passages from ``text``, keeping all columns. Drop documents whose words are all removed."""
    documents, spans_col = deduplicate_by_id(documents), make_unique_column_name(
        documents, "spans"
    )
    spans_by_doc = broadcast_if_small(
        repeated_spans(documents, min_words, within_documents).toDF("doc_id", spans_col)
    )
    # Filter by exploding an array of zero or one texts, so that the optimiser cannot evaluate the UDF twice.
    remaining_text = F.filter(
        array(remove_spans(col("text"), col(spans_col))),
        lambda text: col(spans_col).isNull() | text.rlike(_WORD),
    )
    columns = [
        explode(remaining_text).alias(column) if column == "text" else named(column)
        for column in documents.columns
    ]
    return documents.join(spans_by_doc, "doc_id", "left").select(columns)
