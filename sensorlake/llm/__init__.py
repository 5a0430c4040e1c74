"""Text operators for preparing training data: language, duplicates, quality, safety and tokens."""
