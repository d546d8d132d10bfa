"""A text quality classifier that compares compressed sizes under two dictionaries.

One Zstandard dictionary is trained on good texts and one on bad texts. The margin of a text is the number of
bytes that the good dictionary saves over the bad one, per byte of text. A logistic regression, fitted on
out-of-fold features, converts the margin into the probability that the text is good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from shutterwatch.llm.corpus import encode_utf8
from shutterwatch.runtime.batches import to_arrow, to_numpy
from shutterwatch.runtime.checkpoints import materialize

# Texts are compressed in blocks. Otherwise back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 1024
_DICTIONARY_BYTES = 110 << 10
_COMPRESSION_LEVEL = 3
_FOLDS = 3
# Smoothing term added to every length, so that a short text cannot produce a large margin.
_PRIOR_BYTES = 256
_BAD, _GOOD = 0, 1

# One dictionary per class, ordered (bad, good).
DictionaryPair = tuple[bytes, bytes]


def _build_dictionary(blocks: list[bytes]) -> bytes:
    """Train a dictionary, falling back to the raw content if there are too few blocks to train on."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:_DICTIONARY_BYTES]


def _compressed_sizes(texts: list[memoryview], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress

    def compressed_size(text: memoryview) -> int:
        return sum(
            len(compress(text[start : start + BLOCK_BYTES]))
            for start in range(0, len(text), BLOCK_BYTES)
        )

    return np.array([compressed_size(text) for text in texts], dtype=float)


def _extract_features(column: pa.Array, pairs: Sequence[DictionaryPair]) -> np.ndarray:
    """Compute each text's margin, plus two features that reduce it regardless of quality: repetition and shortness."""
    texts = [memoryview(text.as_buffer()) for text in column]
    bad_sizes, good_sizes = np.mean(
        [
            [_compressed_sizes(texts, dictionary) for dictionary in pair]
            for pair in pairs
        ],
        axis=0,
    )
    lengths = np.array([len(text) for text in texts])
    features = np.column_stack(
        [
            bad_sizes - good_sizes,
            lengths - good_sizes,
            np.full(len(texts), _PRIOR_BYTES),
        ]
    )
    return features / (lengths + _PRIOR_BYTES)[:, None]


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features @ weights[:-1] + weights[-1]) / 2)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights by Platt scaling. Targets are smoothed, so an optimum exists even if the classes are separable."""
    n_good = np.sum(labels == _GOOD)
    n_bad = np.sum(labels == _BAD)
    targets = np.where(labels == _GOOD, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.column_stack([features, np.ones(len(labels))])
    weights, ridge = np.zeros(design.shape[1]), 1e-6
    for _ in range(100):
        fitted = _predict_probabilities(features, weights)
        hessian = (design.T * fitted * (1 - fitted)) @ design + ridge * np.eye(
            len(weights)
        )
        weights += 0.5 * np.linalg.solve(
            hessian, design.T @ (targets - fitted) - ridge * weights
        )
    return weights


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, sample_rows: int
) -> DataFrame:
    """Sample the texts of the ``sample_rows`` labelled ids with the lowest hashes. Duplicate texts share a fold."""
    valid_labels = labels.where(col(label_col).isin(_BAD, _GOOD)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    candidates = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(xxhash64("doc_id"), "doc_id")
    texts = documents.select("doc_id", encode_utf8().alias("text")).join(
        broadcast(candidates.limit(sample_rows)), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return materialize(texts.withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS))))


def _fit_dictionaries(
    sample: DataFrame, blocks_per_class: int
) -> tuple[DictionaryPair, ...]:
    """Train a dictionary pair per fold on blocks sampled uniformly from the full texts of the other folds."""
    starts = explode(sequence(lit(1), length("text"), lit(BLOCK_BYTES)))
    blocks = sample.where(length("text") > 0).withColumn("start", starts)
    block = substring("text", col("start"), BLOCK_BYTES).alias("block")
    blocks = blocks.select(
        "label", "fold", xxhash64("doc_id", "start").alias("draw"), block
    )
    samples_by_class = [
        blocks.where(col("label") == label)
        .orderBy("draw")
        .limit(blocks_per_class)
        .toArrow()
        .to_pylist()
        for label in (_BAD, _GOOD)
    ]
    return tuple(
        tuple(
            _build_dictionary([row["block"] for row in rows if row["fold"] != fold])
            for rows in samples_by_class
        )
        for fold in range(_FOLDS)
    )


@dataclass(frozen=True)
class CompressionClassifier:
    """A logistic regression on compression features averaged over an ensemble of dictionary pairs."""

    dictionaries: tuple[DictionaryPair, ...]
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        sample_rows: int = 12_000,
        blocks_per_class: int = 8192,
    ) -> "CompressionClassifier":
        """Train on the documents labelled good (1) or bad (0) in the ``label_col`` column of ``labels``.

        At most ``sample_rows`` labelled documents are used, and at most ``blocks_per_class`` text blocks of 1 KiB
        per class are collected to the driver. Other labels, null ids and labels without a document are ignored;
        an id with both labels is treated as bad. With no labels every text scores 0.5, and with only one class
        every text is assigned to that class.
        """
        sample = _sample_labelled_texts(documents, labels, label_col, sample_rows)
        dictionaries = _fit_dictionaries(sample, blocks_per_class)

        def extract_out_of_fold_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
            features = np.empty((len(texts), 3))
            for fold, pair in enumerate(dictionaries):
                held_out = folds.to_numpy() == fold
                features[held_out] = _extract_features(texts.filter(held_out), [pair])
            return to_arrow(features)

        features = arrow_udf(extract_out_of_fold_features, "array<double>")(
            "text", "fold"
        )
        calibration_set = (
            sample.select("doc_id", "label", features.alias("evidence"))
            .toArrow()
            .sort_by("doc_id")
        )
        weights = _calibrate(
            to_numpy(calibration_set["evidence"]).reshape(-1, 3),
            to_numpy(calibration_set["label"]),
        )
        return cls(dictionaries, tuple(weights.tolist()))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good. Scoring is deterministic and treats null as empty."""
        dictionaries = self.dictionaries
        weights = np.array(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _predict_probabilities(_extract_features(texts, dictionaries), weights)
            )

        return arrow_udf(score_batch, "double")(encode_utf8(text))

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged. Each score depends only on the row's text."""
        return documents.where(self.score() >= threshold)
