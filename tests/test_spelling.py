"""Tests that native Spark word matching is equivalent to cleaning the text and comparing it."""

import random
import sys
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shutterwatch import census, cleaning
from shutterwatch.functions.spelling import matches_after_cleaning
from tests.helpers import evaluate

CHARACTERS = [
    *map(chr, range(0x500)),
    *filter(unicodedata.decomposition, map(chr, range(0x500, sys.maxunicode + 1))),
]


def get_mismatches_and_match_count(
    spark, texts: list[str | None], word: str
) -> tuple[list[str], int]:
    text_col = col("text")
    actual = matches_after_cleaning(text_col, word, census.TEXT_CORRECTIONS)
    expected = cleaning.cleaned(text_col) == word
    df = spark.createDataFrame(pa.table({"text": texts})).select(
        text_col, actual.alias("found"), expected.alias("right")
    )
    return tuple(
        df.selectExpr(
            "collect_list(text) FILTER (WHERE NOT found <=> right)", "count_if(found)"
        ).first()
    )


def test_matching_handles_unicode_prefixes_insertions_and_substitutions(spark):
    # The misspellings are synthetic test data.
    templates = ["{}oficio", "ofi{}cio", "ofici{}", "o{}cio"]
    texts = [
        template.format(character) for template in templates for character in CHARACTERS
    ]
    mismatches, match_count = get_mismatches_and_match_count(spark, texts, "oficio")
    assert mismatches == [] and 0 < match_count < len(texts)


@pytest.mark.parametrize(
    "word", ["abierto", "rotulo", "en obras"], ids=["plain", "corrected", "two words"]
)
def test_matching_handles_random_misspellings_and_long_strings(spark, word):
    # The misspellings are synthetic test data.
    rng = random.Random(0)
    noise = [""] * 30 + [
        *" \t\x1cx0店´\N{NO-BREAK SPACE}\N{ZERO WIDTH SPACE}\N{LINE SEPARATOR}\N{GRINNING FACE}"
    ]

    def generate_misspelling() -> str:
        letters = (
            rng.choice([letter, letter.upper(), letter.replace("o", "0")])
            for letter in ["", *word]
        )
        return "".join(letter + rng.choice(noise) for letter in letters)

    texts = [
        *(generate_misspelling() for _ in range(500)),
        None,
        "",
        "RATULO",
        " 店" * 50_000 + word,
        word + "店" * 100_000 + "x",
    ]
    mismatches, match_count = get_mismatches_and_match_count(spark, texts, word)
    assert mismatches == [] and match_count > 20


def test_is_active_evaluates_without_python_udf(spark, capsys):
    assert evaluate(
        spark, cleaning.is_active, [" ABIERT0\t", "Abiérto", "cerrado", None]
    ) == [True, True, False, False]
    spark.range(1).select(cleaning.is_active(col("id").cast("string"))).explain()
    assert "Python" not in capsys.readouterr().out
