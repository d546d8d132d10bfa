"""End-to-end pipeline tests that validate each stage's output against its input."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    replace_random_words,
    find_repeated_word_positions,
)


def run_pipeline(
    spark, corpus_dir, work_dir, documents: pa.Table
) -> list[pd.DataFrame]:
    pq.write_table(documents, work_dir / "documents.parquet")
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet"), work_dir / f"{name}.parquet"
        )
    corpus_pipeline.run(spark, str(work_dir), str(work_dir / "out"))
    return [
        pd.read_parquet(work_dir / "out" / name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]


@pytest.fixture(scope="module")
def documents(corpus_dir) -> pa.Table:
    return pq.read_table(f"{corpus_dir}/documents.parquet")


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, corpus_dir, corpus, documents, tmp_path
):
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet").set_index("doc_id").quality
    benchmark_texts = pd.read_parquet(f"{corpus_dir}/benchmark.parquet").text
    high_quality_text = max(
        (corpus[doc_id] for doc_id in labels.index[labels == 1]), key=len
    )
    injected_rows = [
        (5000, replace_random_words(high_quality_text, 0, 3)),
        (5001, " ".join(high_quality_text.split()[:60])),
        (5001, None),
        (None, high_quality_text),
    ]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_rows, *enumerate(EDGE_CASE_TEXTS, 6000)]
    ]
    documents = pa.concat_tables(
        [documents, documents[:5], pa.Table.from_pylist(rows, documents.schema)]
    )
    for name in COLLIDING_COLUMN_NAMES:
        documents = documents.append_column(name, pa.repeat("extra", len(documents)))
    *filter_outputs, plan = run_pipeline(spark, corpus_dir, tmp_path, documents)
    assert all(
        output.columns.tolist() == documents.column_names for output in filter_outputs
    )
    quality_filtered, deduplicated, trimmed, decontaminated = (
        output.dropna(subset="doc_id").set_index("doc_id") for output in filter_outputs
    )

    retention_by_label = (
        labels.index.to_series().isin(quality_filtered.index).groupby(labels).mean()
    )
    assert retention_by_label[1] > 0.98 and retention_by_label[0] < 0.05
    assert (
        5000 in quality_filtered.index
        and 5000 not in deduplicated.index
        and len(deduplicated) > 0.8 * len(quality_filtered)
    )
    assert (
        deduplicated.index.is_unique
        and deduplicated.text[deduplicated.text.str.strip().str.len() > 0].is_unique
    )
    repeated_positions = find_repeated_word_positions(deduplicated.text.to_dict(), 50)
    assert 5001 in deduplicated.index and 5001 not in trimmed.index
    assert all(
        (trimmed.text[doc_id] == deduplicated.text[doc_id])
        != bool(repeated_positions[doc_id])
        for doc_id in trimmed.index
    )
    assert trimmed.n_chars.dropna().tolist() == trimmed.text.dropna().str.len().tolist()
    contaminated_ids = {
        doc_id
        for doc_id, text in trimmed.text.dropna().items()
        if any(benchmark_text in text for benchmark_text in benchmark_texts)
    }
    assert (
        contaminated_ids
        and not contaminated_ids & set(decontaminated.index)
        and len(decontaminated) >= len(trimmed) - len(contaminated_ids) - 2
    )
    assert set(plan.doc_id) == set(decontaminated.index)
    assert plan.input_ids.map(len).tolist() == plan.padded_length.tolist()


def test_every_stage_handles_empty_input(spark, corpus_dir, documents, tmp_path):
    assert [
        len(output)
        for output in run_pipeline(spark, corpus_dir, tmp_path, documents[:0])
    ] == [0] * 5
