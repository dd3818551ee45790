"""Corpus preparation for language models: filtering, deduplication, mixing and packing.

The package is optional: it uses the library's shared helpers, and nothing else depends on it.
Operators read only the specified columns, so other input columns never collide with internal ones.
"""
