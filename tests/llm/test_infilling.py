"""Tests that fill-in-the-middle examples match a string-slicing reference and round-trip to the original texts."""

import hashlib
import re

import pytest

from shutterwatch.llm.infilling import FillInMiddle, restore_texts
from shutterwatch.llm.queries import infilling_examples
from shutterwatch.llm.queries_sql import INFILLING_EXAMPLES
from tests.helpers import (
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

SENTINEL_EDGE_CASES = (
    "<<P<S<M<",
    "P>S>M>",
    "<p><s><m>",
    "has <S> inside",
    "<M>",
    "é́😀a😀Zz\0[`{@",
)


def sliced(doc_id: int | None, text: str | None) -> tuple:
    """Return the expected ID, unit count, form, prefix and middle lengths (in code points), and output text."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text := text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if doc_id is None or not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 20:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def normalize_rows(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)


@pytest.mark.parametrize("chunk_units", [1, 7, 4096])
def test_edge_case_texts_and_digests_match_reference_and_round_trip(spark, chunk_units):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *SENTINEL_EDGE_CASES] * 12
            + [generate_text(1, 6000), " " * 20_000],
            -20,
        )
    )
    rows += [
        rows[4],
        (rows[4][0], "the same id with another text"),
        (None, "no id"),
        (None, None),
    ]
    expected = [sliced(*row) for row in rows]
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    examples = FillInMiddle(chunk_units=chunk_units).rearrange(
        create_documents_df(spark, rows)
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert normalize_rows(examples.texts().collect()) == normalize_rows(expected)
        expected_digests = [
            (*metadata, sha256(output), sha256(text))
            for (*metadata, output), (_, text) in zip(expected, rows, strict=True)
        ]
        assert normalize_rows(examples.digests().collect()) == normalize_rows(
            expected_digests
        )
        restored_df = restore_texts(examples.texts().select("form", "text", "doc_id"))
        assert normalize_rows(restored_df.collect()) == normalize_rows(
            (doc_id, text or "") for doc_id, text in rows
        )


def test_long_text_uses_bounded_chunks_and_single_shuffle(spark):
    text = "word, é " * 400_000
    examples = FillInMiddle().rearrange(
        spark.createDataFrame([(3, text)], "doc_id int, text string")
    )
    assert examples.pieces.selectExpr("max(length(content))").first()[0] < 10_000
    assert collect_sorted_rows(examples.digests()) == [
        (*sliced(3, text)[:-1], sha256(sliced(3, text)[-1]), sha256(text))
    ]
    assert get_physical_plan(examples.digests()).count("Exchange") == 1


def test_percentages_and_seed_are_configurable(spark):
    documents_df = create_documents_df(
        spark, dict.fromkeys(range(30), generate_text(2, 50))
    )
    seed_1_df, seed_2_df = (
        FillInMiddle(seed, percent=100, spm_percent=100).rearrange(documents_df).texts()
        for seed in (1, 2)
    )
    assert set(collect_sorted_rows(seed_1_df, "form")) == {
        ("spm",)
    } and collect_sorted_rows(seed_1_df) != collect_sorted_rows(seed_2_df)


def test_empty_input_returns_no_examples(spark):
    examples = FillInMiddle().rearrange(create_documents_df(spark, {}))
    assert (
        collect_sorted_rows(examples.digests())
        == collect_sorted_rows(restore_texts(examples.texts()))
        == []
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        infilling_examples(spark, corpus_dir).toArrow(),
        run_sql(corpus_dir, INFILLING_EXAMPLES),
    )
