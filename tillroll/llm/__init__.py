"""Text preparation for language model training: filtering, deduplication, decontamination, packing and output.

This package depends on the library's shared helpers. Nothing else in the library depends on it.
"""
