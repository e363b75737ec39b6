"""Preparing text corpora for training: filters, de-duplication, tokens."""
