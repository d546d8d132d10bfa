"""Normalisation and correction of free text.

Spark has no Unicode normalisation, so these steps run in an Arrow UDF. Each batch is dictionary-encoded and Arrow
kernels transform its distinct values. Only non-ASCII values are processed individually in Python.
"""

import re
import unicodedata
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    initcap,
    regexp_replace,
    split,
    transform,
    translate,
)

Corrections = Sequence[tuple[str, str]]

# Accented letters that text correction maps to their ASCII equivalents.
_ACCENT_TRANSLATION = str.maketrans("àáâãäèéëìíïñòóöùúü", "aaaaaeeeiiinooouuu")
# Unicode whitespace and the four ASCII separators, matching Python's str.strip.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def _map_distinct_values(
    func: Callable[[pa.Array], pa.Array], text: Column | str
) -> Column:
    def apply(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return func(encoded.dictionary).take(encoded.indices)

    return arrow_udf(apply, "string")(text)


def _map_non_ascii(
    values: pa.Array, func: Callable[[str], str], ascii_results: pa.Array
) -> pa.Array:
    is_non_ascii = pc.invert(pc.string_is_ascii(values))
    results = [
        func(value)
        for value in values.filter(is_non_ascii).to_numpy(zero_copy_only=False)
    ]
    return pc.replace_with_mask(
        ascii_results, is_non_ascii, pa.array(results, values.type)
    )


def _to_ascii(values: pa.Array) -> pa.Array:
    def decompose(value: str) -> str:
        return (
            unicodedata.normalize("NFKD", value.strip().lower())
            .encode("ascii", "ignore")
            .decode()
        )

    return _map_non_ascii(
        values, decompose, pc.ascii_lower(pc.utf8_trim_whitespace(values))
    )


def _apply_corrections(
    values: pa.Array, corrections: Corrections, whole_words: bool
) -> pa.Array:
    values = _map_non_ascii(
        values,
        lambda value: value.lower().translate(_ACCENT_TRANSLATION),
        pc.ascii_lower(values),
    )
    values = pc.replace_substring(values, "0", "o")
    for typo, replacement in corrections:
        if whole_words:
            values = pc.replace_substring_regex(
                values, rf"\b{re.escape(typo)}\b", replacement.replace("\\", r"\\")
            )
        else:
            values = pc.replace_substring(values, typo, replacement)
    return pc.binary_join(
        pc.utf8_split_whitespace(pc.utf8_trim_whitespace(values)),
        pa.scalar(" ", values.type),
    )


def normalize_text(text: Column | str) -> Column:
    """Strip, lower-case, decompose (NFKD) and remove non-ASCII characters, in that order."""
    return _map_distinct_values(_to_ascii, text)


def correct_text(
    text: Column | str, corrections: Corrections, whole_words: bool = False
) -> Column:
    """Lower-case, strip accents, replace ``0`` with ``o``, apply the corrections and normalise whitespace.

    Corrections are applied sequentially, each to the previous result. They match substrings unless
    ``whole_words`` is set, in which case they require ASCII word boundaries.
    """
    return _map_distinct_values(
        lambda values: _apply_corrections(values, corrections, whole_words), text
    )


def clean_text(
    text: Column | str, corrections: Corrections, whole_words: bool = False
) -> Column:
    """Apply :func:`normalize_text` and then :func:`correct_text` in a single UDF."""
    return _map_distinct_values(
        lambda values: _apply_corrections(_to_ascii(values), corrections, whole_words),
        text,
    )


def strip_blanks(value: Column) -> Column:
    """Cast to string and strip surrounding whitespace. Unlike ``trim``, this includes tabs and non-breaking spaces."""
    return regexp_replace(
        value.cast("string"),
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def display_name(name: Column | str) -> Column:
    """Replace underscores with spaces and capitalise each run of letters: ``random_forest`` to ``Random Forest``."""
    tokens = split(translate(name, "_", " "), r"(?<=\P{L})(?=\p{L})")
    return array_join(transform(tokens, lambda token: initcap(token)), "")
