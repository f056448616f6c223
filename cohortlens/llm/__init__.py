"""Preparation of text corpora for language-model training: cleaning, deduplication,
mixing, tokenisation, archives and search. Nothing else in the library depends on it."""
