"""Preparation of text corpora for language-model training: cleaning,
de-duplication, selection, mixing and sharding of document tables."""
