"""Tests for the compression-based quality classifier."""

import math
import shutil
import zlib
from statistics import mean

import numpy as np
import pandas as pd
import pytest
import zstandard

from shutterwatch.llm.quality import CompressionClassifier
from shutterwatch.llm.queries import quality_scores
from tests.helpers import pairwise_auc, collect_sorted_rows, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(text: str) -> str:
    """Simulate low-quality text by uppercasing it and inserting exclamation marks."""
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        (
            doc_id,
            (
                generate_text(doc_id, 200)
                if doc_id % 2
                else make_low_quality_text(generate_text(doc_id, 200))
            ),
        )
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(130)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (7, 1),
    ]
    edge_case_rows = [(120, None), (121, ""), (None, "no id"), texts[0]]
    return CompressionClassifier.fit(
        create_documents_df(spark, texts + edge_case_rows),
        create_df(spark, labels, LABEL_SCHEMA),
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    scores = quality_scores(spark, str(data_root / "sf0.1")).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    assert pairwise_auc(held_out.quality, held_out.score) > 0.99
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.96
    assert np.mean((held_out.score - held_out.quality) ** 2) < 0.01


def reference_score(classifier: CompressionClassifier, text: str | None) -> float:
    data = (text or "").encode()

    def compressed_size(dictionary: bytes) -> int:
        options = {"write_content_size": False, "write_dict_id": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        return sum(
            len(compressor.compress(data[offset : offset + 1024]))
            for offset in range(0, len(data), 1024)
        )

    low_quality_size, high_quality_size = (
        mean(map(compressed_size, class_dictionaries))
        for class_dictionaries in zip(*classifier.dictionaries, strict=True)
    )
    margin_weight, savings_weight, short_text_weight, intercept = classifier.weights
    log_odds = intercept + (
        margin_weight * (low_quality_size - high_quality_size)
        + savings_weight * (len(data) - high_quality_size)
        + short_text_weight * 256
    ) / (len(data) + 256)
    return 1 / (1 + math.exp(-log_odds))


def test_scores_match_per_document_compression_reference(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(i, 40 * i)} {make_low_quality_text(generate_text(i, 400 - 40 * i))}"
            for i in range(11)
        ),
    ]
    scored_df = create_documents_df(spark, dict(enumerate(texts))).select(
        "doc_id", classifier.score()
    )
    assert [score for _, score in collect_sorted_rows(scored_df)] == pytest.approx(
        [reference_score(classifier, text) for text in texts]
    )


def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, tmp_path):
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    assert is_held_out.any()
    labels.assign(
        quality=labels.quality.mask(is_held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{corpus_dir}/documents.parquet", tmp_path)
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(quality_scores(spark, corpus_dir))


def test_score_uses_full_text_and_handles_edge_cases(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1000, 300),
        generate_text(1000, 300) + make_low_quality_text(generate_text(1001, 9000)),
    ]
    scored_df = create_documents_df(spark, dict(enumerate(texts))).select(
        "doc_id", classifier.score().alias("score")
    )
    scores = [score for _, score in collect_sorted_rows(scored_df)]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[-2] > 0.5 > scores[-1]


def test_filter_keeps_high_quality_rows_unchanged(spark, classifier):
    high_quality_text = generate_text(2000, 200)
    documents_df = create_documents_df(
        spark,
        [
            (1, high_quality_text),
            (1, high_quality_text),
            (None, high_quality_text),
            (2, make_low_quality_text(high_quality_text)),
        ],
    )
    filtered_df = classifier.keep_good(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0), (1, 1)], -1)]
)
def test_classifier_handles_insufficient_labels_and_empty_input(spark, labels, side):
    documents_df = create_documents_df(
        spark,
        {1: generate_text(1, 50), 2: generate_text(2, 50), 3: None, 4: "z" * 5000},
    )
    classifier = CompressionClassifier.fit(
        documents_df, create_df(spark, labels, LABEL_SCHEMA)
    )
    assert {
        np.sign(score - 0.5)
        for (score,) in documents_df.select(classifier.score()).collect()
    } == {side}
    assert classifier.keep_good(documents_df.limit(0)).count() == 0
