"""Five feature selection methods, and utilities for comparing the feature sets they select."""
