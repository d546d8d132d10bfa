"""Match every spelling variant that cleans to a given word, without cleaning the text.

Cleaning needs a Python UDF for Unicode normalisation. Because it works character by character, the inputs that
clean to a given word can be described by a regular expression, which Spark evaluates natively.
"""

import itertools
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import length, octet_length, when

from shutterwatch.functions.text import Corrections, clean_text

_MAX_ASCII_CODE_POINT = 0x7F


@cache
def _group_code_points_by_cleaned_text(last: int) -> dict[str, list[int]]:
    """Group code points up to ``last`` by cleaned text, skipping deleted ones and mapping whitespace to a space."""
    groups = defaultdict(list)
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(_MAX_ASCII_CODE_POINT + 1, last + 1))
    )
    for character in itertools.chain(
        map(chr, range(_MAX_ASCII_CODE_POINT + 1)), decomposable
    ):
        ascii_text = (
            unicodedata.normalize("NFKD", character.lower())
            .encode("ascii", "ignore")
            .decode()
        )
        if ascii_text:
            groups[
                " " if ascii_text.isspace() else ascii_text.lower().replace("0", "o")
            ].append(ord(character))
    return dict(groups)


def _format_char_ranges(code_points: Iterable[int]) -> str:
    """Format code points as ranges for a regex character class, without the brackets."""
    runs = itertools.groupby(
        enumerate(sorted(code_points)), lambda pair: pair[1] - pair[0]
    )
    runs = ([code_point for _, code_point in run] for _, run in runs)
    return "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)


def _build_spelling_pattern(word: str, last: int) -> str:
    """Build a regex matching strings that clean to exactly ``word``, for code points up to ``last``."""
    variants = _group_code_points_by_cleaned_text(last)
    deleted_char = (
        rf"(?!\p{{ASCII}})[^{_format_char_ranges(itertools.chain(*variants.values()))}]"
    )
    ignored = "" if last == _MAX_ASCII_CODE_POINT else f"(?:{deleted_char})*+"
    padding = f"(?:{ignored}[{_format_char_ranges(variants[' '])}])*+{ignored}"

    def build_pattern(suffix: str) -> str:
        # Try every prefix length, because a ligature expands to several letters.
        ends = (end for end in range(1, len(suffix) + 1) if suffix[:end] in variants)
        return (
            "(?:"
            + "|".join(
                f"[{_format_char_ranges(variants[suffix[:end]])}]{ignored}{build_pattern(suffix[end:])}"
                for end in ends
            )
            + ")"
        )

    return rf"\A{padding}{build_pattern(word)}{padding}\z"


def matches_after_cleaning(text: Column, word: str, corrections: Corrections) -> Column:
    """Check whether :func:`clean_text` would return exactly ``word``; null stays null.

    Avoids the Python UDF if the word has only lower-case ASCII letters and no correction can produce or change it.
    """
    overlaps_correction = any(
        part.strip() in word for correction in corrections for part in correction
    )
    if overlaps_correction or not re.fullmatch("[a-z]+", word):
        return clean_text(text, corrections) == word
    ascii_match, unicode_match = (
        text.rlike(_build_spelling_pattern(word, last))
        for last in (_MAX_ASCII_CODE_POINT, sys.maxunicode)
    )
    return when(octet_length(text) == length(text), ascii_match).otherwise(
        unicode_match
    )
