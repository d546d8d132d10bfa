"""Generic DataFrame operators with no census-specific logic: column names and rules are passed as arguments."""
