"""Preparing text corpora for language-model training.

One module per operation: url filters, secret scans, tokenizing, quality
rules, source mixing, near-duplicate groups, sharding, document fingerprints,
personal data and language identification.  Each offers a general operator on
DataFrames and a ``*_query(spark, folder)`` function that applies it to the
tables of a folder.
"""
