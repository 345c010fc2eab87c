"""Training-data operators: deduplication, quality, secrets, tokens, packing and classifiers for text corpora."""
