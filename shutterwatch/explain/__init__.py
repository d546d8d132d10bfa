"""Shapley values and partial dependence of fitted models, as DataFrames."""
