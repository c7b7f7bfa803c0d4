"""Training-data preparation: duplicates, repeats, leaks, scoring, formatting and mixing of text corpora."""
