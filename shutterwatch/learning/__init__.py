"""Binary classifiers as ``pyspark.ml`` stages, with hyperparameter tuning.

A study fits well over a thousand models across folds, candidates and selection steps. To reduce the cost,
Spark first aggregates rows into counts per distinct feature vector. Each later pass over those counts
serves a batch of models: tasks sum gradients or histograms over their partitions, and only the
sums are returned to the driver.
"""
