"""Synthetic text generators and reference implementations of the operators."""

import random
import re
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

Texts = dict[int, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "count",
    "size",
    "score",
    "spans",
    "key",
    "row",
    "words",
    "start",
    "label",
    "n_tokens",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "ONE\x0b two",
    "Ünï çödé spaces 漢字 😀",
    "x" * 70_000,
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    syllables = ("ta", "ren", "mo", "li", "ques", "an", "ther", "o", "vin", "del")
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace randomly chosen words in the text with new tokens."""
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMN_NAMES})


def create_documents_df(spark: SparkSession, texts: Texts | list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with colliding column names."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return with_colliding_columns(
        create_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def create_dirty_documents_df(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create a documents DataFrame that also has a duplicate row, a duplicate ID with null text, and a null ID."""
    first_row = next(iter(texts.items()))
    return create_documents_df(
        spark, [*texts.items(), first_row, (first_row[0], None), (None, first_row[1])]
    )


def words_of(text: str | None) -> list[bytes]:
    """Tokenise text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def brute_force_jaccard_clusters(
    texts: Texts, width: int, threshold: str
) -> list[tuple]:
    """Return (ID, distinct shingle count, cluster ID, neighbour count) for each text by comparing all pairs."""
    shingles = {}
    for doc_id, words in zip(texts, map(words_of, texts.values()), strict=True):
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, min(len(words), 1)))
        }
    min_jaccard = Fraction(threshold)
    neighbours = {
        doc_id: [
            other
            for other, b in shingles.items()
            if other != doc_id and a and len(a & b) >= min_jaccard * len(a | b)
        ]
        for doc_id, a in shingles.items()
    }
    clusters = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in clusters:
                clusters[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), clusters[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(shingles)
    ]


def find_repeated_word_positions(
    texts: Texts, length: int, within_documents: bool = False
) -> dict[int, set[int]]:
    """Return each text's word positions covered by a previously seen n-gram, using an exhaustive lookup."""
    first_occurrences = {}
    repeated = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        for start in range(len(words) - length + 1):
            first_seen = first_occurrences.setdefault(
                tuple(words[start : start + length]), (doc_id, start)
            )
            if first_seen < (doc_id, start if within_documents else 0):
                repeated[doc_id].update(range(start, start + length))
    return repeated
