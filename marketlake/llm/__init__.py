"""Preparing text corpora for language-model training: fingerprints, sharding, cleaning and scoring."""
