"""Preparing text corpora for model training: language, quality, duplicates, licences, archives, mixing, sharding, tokens."""
