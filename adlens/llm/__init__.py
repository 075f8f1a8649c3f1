"""Preparing text corpora for language-model training: identify, deduplicate, mix, tokenise, search."""
