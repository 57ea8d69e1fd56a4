"""Corpus preparation for training language models: tokens, near copies, personal data, mixing."""
