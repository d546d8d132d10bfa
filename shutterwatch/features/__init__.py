"""Build encoded, standardised feature vectors from a cleaned panel, with a time-based train/test split."""
