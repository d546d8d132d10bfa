"""Exact evaluation metrics and ROC curves for any number of models, folds or slices at once."""
