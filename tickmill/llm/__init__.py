"""Operators that prepare text corpora for model training: cleaning, de-duplication, packing."""
