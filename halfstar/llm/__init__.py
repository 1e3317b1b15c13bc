"""Text corpus preparation for language model training: archives, filtering, deduplication and tokenisation.

Per-document operators are column functions and never shuffle. Operators that compare documents take
and return DataFrames, and shuffle only hashes and short excerpts. Nothing else in halfstar depends on
this package.
"""
