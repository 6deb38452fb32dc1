"""Preparing text corpora for language-model training: de-duplication, quality, decontamination, tokens, archives."""
