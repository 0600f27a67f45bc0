"""Preparing text corpora for language-model training: filters, dedup, search, mixing, tokens, shards."""
