"""Preparing text corpora for language-model training: filtering, de-duplication, scanning,
counting, packing, classification and vector search over whole tables."""
