"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, extraction, scoring and packing of documents and web pages."""
