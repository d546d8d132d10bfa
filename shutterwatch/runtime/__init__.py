"""Runtime utilities shared by all jobs: checkpoints, size limits, concurrency and Arrow batches."""
