"""Corpus preparation for language-model training: sharding, deduplication,
quality filters, decontamination, packing, archives and token files."""
