"""Preparation of training data for language models: de-duplication, filtering, mixing, packing and token files."""
