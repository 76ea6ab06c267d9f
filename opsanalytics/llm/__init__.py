"""Preparation of text and vectors for training language models: cleaning, deduplication,
language, quality, privacy, encoding, retrieval and archive checks, each as a Spark job."""
