"""Near-duplicate detection with SimHash (Charikar 2002): documents match if their fingerprints differ in few bits.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so any number of exact
duplicates takes up a single index entry.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from shutterwatch.llm.components import connected_components
from shutterwatch.llm.corpus import deduplicate_by_id, encode_utf8, exclude_documents
from shutterwatch.llm.gray_index import BLOCK_ROWS, GrayIndex
from shutterwatch.llm.joins import join_summary
from shutterwatch.runtime.checkpoints import materialize

# Use the same seed as Spark's ``xxhash64`` so that shingle hashes can be verified in SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str = "text", shingle_words: int = 5) -> Column:
    """Compute the SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including repeats.
    Words are split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all words if there are fewer. Nulls and texts without words return 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_simhash(value.as_py(), shingle_words) for value in texts
                ),
                "<i8",
            )
        )

    return arrow_udf(compute_fingerprints, "long")(encode_utf8(text))


def simhash_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    radius: int = 3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most ``radius``. The search is exact; ``block_rows`` only
    controls task size. Null and empty texts have fingerprint 0 and are matched like any other. A tied bit is 0.
    Rows with a null id are dropped, the greatest text is used for duplicate ids, and empty input returns no rows.
    Other columns are ignored. Very long texts are hashed in full, in time and memory linear in their length.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        deduplicate_by_id(documents).select(col("doc_id").cast("long"), fingerprint)
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), count("*").alias("count")
        )
    )
    components = connected_components(
        GrayIndex(distinct, block_rows).links(radius)
    ).withColumnRenamed("node", "id")
    clusters = distinct.join(components, "id", "left").withColumn(
        "component_id", coalesce("component", "id")
    )
    members = join_summary(
        fingerprints,
        clusters.select("fingerprint", "count", "component_id"),
        ["fingerprint"],
        ["doc_id"],
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_simhash_duplicates(
    documents: DataFrame, shingle_words: int = 5, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`simhash_classes` component, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_documents(
        documents,
        simhash_classes(documents, shingle_words, radius).where(
            "doc_id != component_id"
        ),
    )
