"""Preparing text corpora for language-model training: filtering, de-duplication, search, mixing, packing.

Every operator takes DataFrames and column names and runs as Spark jobs; nothing else in the
library depends on this package.
"""
