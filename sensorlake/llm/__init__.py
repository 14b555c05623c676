"""Preparing text corpora for language-model training: extraction, duplicate
removal, filtering, decontamination, archives and sequence packing."""
