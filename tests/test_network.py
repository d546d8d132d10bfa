"""Tests for the amount of data collected to the driver during neural network training."""

import numpy as np

from shutterwatch.learning.network import NetworkLearner
from tests.helpers import fetched_bytes, training_set


def test_each_pass_collects_one_gradient_regardless_of_partition_count(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(600, 3))
    collected_bytes = []
    scores = []
    for num_partitions in (1, 6):
        monkeypatch.setattr(
            "shutterwatch.learning.training_set._MOST_PER_TASK", 600 // num_partitions
        )
        data = training_set(spark, vectors, vectors[:, 0] > vectors[:, 1])
        assert data.partitions == num_partitions
        with fetched_bytes(data.tallies) as fetch_sizes:
            scores.append(NetworkLearner(max_passes=3).train(data).kernel()(vectors))
        collected_bytes.append(sum(fetch_sizes))
    assert collected_bytes[1] == collected_bytes[0]
    np.testing.assert_allclose(*scores, atol=1e-9)
