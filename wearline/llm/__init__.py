"""Preparation of text corpora for training language models: filtering, deduplication, redaction and packing.

Operators take and return DataFrames. Added columns overwrite input columns of the same name, and all other
input columns pass through regardless of their names. Empty input produces an empty result.
"""
